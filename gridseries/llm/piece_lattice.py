"""Optimal segmentation of words into SentencePiece pieces, implemented as a join and a fold in Spark.

The substrings of a word that match a piece form the edges of its lattice, and the Viterbi algorithm keeps the best
path to each position. For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks
and cannot be meaningfully summed, so a path's score is instead the list of all merges that build its pieces, in the
order BPE would apply them. Any path other than BPE's must skip a merge that BPE applies, so the path with the
lexicographically earliest list is the BPE segmentation.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.llm.piece_model import PieceModel

_POSITION_BITS, _RANK_BITS = 6, 20
_MERGE_BITS = _RANK_BITS + _POSITION_BITS
_PEAK_SHIFT = _MERGE_BITS + _POSITION_BITS

MAX_WORD_CHARS = 1 << _POSITION_BITS
MAX_PIECES = 1 << _RANK_BITS

# SentencePiece scores an out-of-vocabulary character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def _merge_keys(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return sort keys for the merges that build a piece, or None if the piece is unreachable by BPE.

    A merge is encoded as its rank and position. A merge that is only enabled by a later-ranked merge runs immediately
    after it, so each key is prefixed with the maximum merge so far and the number of steps since that merge.
    """
    bounds = list(range(len(piece) + 1))
    keys = []
    max_merge = -1
    steps = 0
    while len(bounds) > 2:
        pairs = (
            (piece[start:stop], start, mid)
            for start, mid, stop in zip(bounds, bounds[1:], bounds[2:])
        )
        candidates = [
            (ranks[pair] << _POSITION_BITS | start, mid)
            for pair, start, mid in pairs
            if pair in ranks
        ]
        if not candidates:
            return None
        merge, mid = min(candidates)
        bounds.remove(mid)
        max_merge, steps = (merge, 0) if merge > max_merge else (max_merge, steps + 1)
        keys.append(max_merge << _PEAK_SHIFT | steps << _MERGE_BITS | merge)
    return keys


class _UnigramScorer:
    """Scores lattice paths for a unigram model."""

    weight_type = pa.float64()

    def __init__(self, scores: dict[str, float]):
        self.weights = scores
        self.empty = [F.lit(0.0).alias("score"), F.lit(0).alias("tie")]
        self.edge = F.coalesce("weight", F.lit(min(scores.values()) - _UNKNOWN_PENALTY))

    @staticmethod
    def extend(path: Column, edge: Column) -> list[Column]:
        # Break ties by preferring the path with the longest last piece.
        return [
            (path["score"] + edge["score"]).alias("score"),
            (-edge["start"]).alias("tie"),
        ]


class _BpeScorer:
    """Scores lattice paths for a BPE model. Merge keys are negated so that the highest score wins, as for unigram."""

    weight_type = pa.list_(pa.int64())

    def __init__(self, scores: dict[str, float]):
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self.weights = {
            piece: keys
            for piece in ranks
            if (keys := _merge_keys(piece, ranks)) is not None
        }
        self.empty = [F.array().cast("array<bigint>").alias("score")]
        position_offset = F.col("start").cast("long") * (1 << _PEAK_SHIFT | 1)
        self.edge = F.when(
            F.size("weight") > 0,
            F.transform("weight", lambda key: -key - position_offset),
        )

    @staticmethod
    def extend(path: Column, edge: Column) -> list[Column]:
        # Within a fold, flatten is several times faster than concat.
        merged = F.sort_array(
            F.flatten(F.array(path["score"], edge["score"])), asc=False
        )
        return [F.nvl2(edge["score"], merged, path["score"]).alias("score")]


def segment_words(
    words: DataFrame, model: PieceModel, num_partitions: int
) -> DataFrame:
    """Add the piece ``ids`` to rows with a distinct, normalised ``word`` of 1 to ``MAX_WORD_CHARS`` characters.

    The words are repartitioned once. Their far more numerous edges are generated, grouped and folded within the same
    task. Edges are processed by end position, so the best path to an edge's start is final when the edge is relaxed.
    """
    if len(model.pieces) > MAX_PIECES:
        raise ValueError(f"The model has more than {MAX_PIECES} pieces")
    scores = dict(
        zip(model.pieces["piece"].to_pylist(), model.pieces["score"].to_pylist())
    )
    scorer = _BpeScorer(scores) if model.kind == "bpe" else _UnigramScorer(scores)
    weights = pa.array(map(scorer.weights.get, scores), scorer.weight_type)
    pieces = (
        model.pieces.select(["piece", "id"])
        .append_column("weight", weights)
        .drop_null()
    )

    length = F.length("word")
    start = F.col("start")
    stop = F.col("stop")
    substrings = (
        words.repartition(num_partitions, "word")
        .withColumn("stop", F.explode_outer(F.sequence(F.lit(1), length)))
        .withColumn(
            "start",
            F.explode_outer(
                F.sequence(F.greatest(stop - max(map(len, scores)), F.lit(0)), stop - 1)
            ),
        )
        .withColumn("piece", F.substring("word", start + 1, stop - start))
    )
    matched = substrings.join(
        F.broadcast(words.sparkSession.createDataFrame(pieces)), "piece", "left"
    )
    # An out-of-vocabulary character is also an edge. Its id is its negated position until the best path is known.
    edge = F.struct(
        stop, start, scorer.edge.alias("score"), F.coalesce("id", -stop).alias("id")
    )
    edges = matched.filter("id IS NOT NULL OR stop = start + 1").select(
        *words.columns, edge.alias("edge")
    )
    lattices = edges.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )

    def make_path(end: Column, score_fields: list[Column], ids: Column) -> Column:
        return F.struct(end.alias("end"), *score_fields, ids.alias("ids"))

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        """Insert the better path at the edge's end index. Paths shifted right end too early to be selected again."""
        end = edge["stop"]
        prefix = best_paths[edge["start"]]
        candidate = make_path(
            end, scorer.extend(prefix, edge), F.array_append(prefix["ids"], edge["id"])
        )
        return F.array_insert(
            best_paths, end + 1, F.greatest(F.get(best_paths, end), candidate)
        )

    initial_paths = F.array(
        make_path(F.lit(0), scorer.empty, F.array().cast("array<int>"))
    )
    best_ids = F.aggregate("edges", initial_paths, relax_edge)[length]["ids"]
    return lattices.select(*words.columns, best_ids.alias("ids")).withColumn(
        "ids", _apply_byte_fallback(model.first_byte_id)
    )


def _apply_byte_fallback(first_byte_id: int) -> Column:
    """Replace each placeholder in ``ids`` (a negated position in ``word``) with that character's UTF-8 byte ids."""
    hex_bytes = "regexp_extract_all(hex(substring(word, -id, 1)), '..', 0)"
    byte_ids = (
        f"transform({hex_bytes}, byte -> int(conv(byte, 16, 10)) + {first_byte_id})"
    )
    return F.expr(
        f"if(array_min(ids) >= 0, ids, flatten(transform(ids, id -> if(id >= 0, array(id), {byte_ids}))))"
    )
