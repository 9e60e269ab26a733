"""SentencePiece encoding and decoding of a corpus, producing the same ids as the SentencePiece library.

Each distinct word in the corpus is segmented once, in ``piece_lattice``. A bounded number of common words is then
broadcast, and only the rare words are joined back to their texts. This avoids hot keys and never shuffles the full
set of word occurrences, which outnumber the texts by a factor of several hundred.
"""

import io
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.batches import configure_arrow_batch_size, slice_texts
from gridseries.llm.piece_lattice import MAX_WORD_CHARS, segment_words
from gridseries.llm.piece_model import (
    PieceModel,
    supports_per_word_encoding,
    read_tokenizer_file,
)
from gridseries.llm.scratch import (
    session_setting,
    store_for_join,
    store_with_metrics,
    store_and_clean_up,
)
from gridseries.llm.tables import join_results, with_struct_fields

_IDS_TYPE = pa.list_(pa.int32())
_SLICES_PER_FLUSH = 6
# Small enough for a task's lattice edges to be aggregated in memory.
_WORDS_PER_TASK = 5_000
# By default, Spark falls back from hash to sort-based aggregation of the edges once a task has 128 words.
_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def _build_vocabulary(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count (``uses``) and its piece ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_arrays = (
            model.split(batch["text"][rows])[0]
            for batch in batches
            for rows in slice_texts(batch["text"])
        )
        slice_counts = (
            pa.table({"word": words.dictionary, "uses": np.bincount(words.indices)})
            for words in word_arrays
        )
        while counts := list(itertools.islice(slice_counts, _SLICES_PER_FLUSH)):
            totals = (
                pa.concat_tables(counts)
                .group_by("word", use_threads=False)
                .aggregate([("uses", "sum")])
            )
            yield from pa.table(
                {"word": totals["word"].cast(pa.string()), "uses": totals["uses_sum"]}
            ).to_batches()

    @F.arrow_udf("array<int>")
    def encode_with_sentencepiece(words: pa.Array) -> pa.Array:
        return pa.array(model.word_encoder()(words.to_pylist()), _IDS_TYPE)

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, uses bigint"
    )
    is_long = F.length("word") > MAX_WORD_CHARS
    words, metrics = store_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
        long=F.count_if(is_long),
    )
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["rows"] / _WORDS_PER_TASK),
    )
    segmented = segment_words(words.filter(~is_long), model, num_partitions)
    if not metrics["long"]:
        return segmented
    return segmented.unionByName(
        words.filter(is_long).withColumn("ids", encode_with_sentencepiece("word"))
    )


def _serialize_common_words(vocabulary: DataFrame, limit: int) -> bytes:
    """Serialize up to ``limit`` of the most frequent words as a compressed Arrow file.

    Words longer than ``MAX_WORD_CHARS`` are excluded. So are words that occur once, since only one task needs them.
    """
    eligible = vocabulary.filter(f"uses > 1 AND length(word) <= {MAX_WORD_CHARS}")
    tiered = eligible.withColumn("tier", F.floor(4 * F.log2("uses")))
    tier_counts = sorted(tiered.groupBy("tier").count().collect(), reverse=True)
    top_tiers = [
        tier
        for (tier, _), total in zip(tier_counts, np.cumsum([n for _, n in tier_counts]))
        if total <= limit
    ]
    common_table = (
        tiered.filter(F.col("tier").isin(top_tiers)).select("word", "ids").toArrow()
    )
    buffer = io.BytesIO()
    feather.write_feather(
        common_table.combine_chunks(), buffer, compression="zstd", chunksize=limit + 1
    )
    return buffer.getvalue()


class _WordLookup:
    """Looks up the words of a batch of texts in the common-word table and records the positions of misses."""

    def __init__(self, texts: pa.Array, model: PieceModel, common_table: pa.Table):
        self._texts, self._model = texts, model
        self._words, self._offsets = model.split(texts)
        self._indices = self._words.indices.to_numpy()
        # Build the hash table on the batch's words, which are far fewer than those in the common-word table.
        dict_indices = (
            pc.index_in(common_table["word"], self._words.dictionary.cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        common_indices = np.full(len(self._words.dictionary), -1)
        common_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        self._common = common_table
        self._entries = pa.array(common_indices, mask=common_indices < 0)
        self._gaps = np.flatnonzero((common_indices < 0)[self._indices])

    def rare_words(self) -> pa.Array:
        """Return the words of each text that are missing from the common-word table."""
        words = self._words.dictionary.take(self._indices[self._gaps]).cast(pa.string())
        return pa.ListArray.from_arrays(
            np.searchsorted(self._gaps, self._offsets), words
        )

    def encodings(self, rare_ids: pa.Array) -> pa.Array:
        """Return each text's ids and whether they decode back to the text, given the ids of its ``rare_words``."""
        common_ids = (
            self._common["ids"].take(self._entries).combine_chunks().cast(_IDS_TYPE)
        )
        indices = self._indices.copy()
        indices[self._gaps] = len(common_ids) + np.arange(len(self._gaps))
        ids_per_word = pa.concat_arrays(
            [common_ids, rare_ids.flatten().cast(_IDS_TYPE)]
        ).take(indices)
        ids = pa.ListArray.from_arrays(
            ids_per_word.offsets.take(self._offsets), ids_per_word.values
        )
        round_trips = pc.equal(
            self._model.decode(ids), self._texts.fill_null("").cast(pa.large_binary())
        )
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trip"])


def _make_lookup_udf(
    method: Callable[..., pa.Array],
    result_type: str,
    model: PieceModel,
    common_bc: Broadcast,
) -> Callable:
    """Wrap a ``_WordLookup`` method in a UDF that takes a struct of the text followed by the method's arguments."""

    @F.arrow_udf(result_type)
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common_table = feather.read_table(
            pa.BufferReader(common_bc.value), use_threads=False
        )
        for texts, *args in (batch.flatten() for batch in batches):
            for rows in slice_texts(texts):
                yield method(
                    _WordLookup(texts[rows], model, common_table),
                    *(arg[rows] for arg in args),
                )

    return look_up_words.asNondeterministic()


def _with_rare_word_ids(
    docs: DataFrame, vocabulary: DataFrame, rare_words_udf: Callable
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each rare word in the text, in order of occurrence."""
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rare_words = docs.select(
        join_key.alias("key"), rare_words_udf(F.struct("text")).alias("words")
    ).filter("size(words) > 0")
    exploded = rare_words.dropDuplicates(["key"]).select(
        "key", F.posexplode("words").alias("gap", "word")
    )
    joined = exploded.join(vocabulary, "word")
    rare_ids = joined.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("gap", "ids")))["ids"].alias("ids")
    )
    return join_results(
        docs,
        join_key,
        store_for_join(
            rare_ids, 96 + 24 * F.size("ids") + 4 * F.size(F.flatten("ids"))
        ),
    )


def encode_texts(
    docs: DataFrame, model_path: str, common_words: int = 1_000_000
) -> DataFrame:
    """Encode each row's full ``text``, adding the piece ``ids``, their count ``n_tokens`` and a ``round_trip`` flag.

    The model must be a unigram or BPE model with byte fallback and without user-defined pieces. No BOS or EOS tokens
    are added. ``common_words`` limits the broadcast size and does not affect the result. The Viterbi fold is quadratic
    in word length, so words longer than ``MAX_WORD_CHARS`` are segmented by the SentencePiece library. Null or empty
    text yields no ids, duplicate rows get identical ids, and empty input yields empty output.
    """
    spark = docs.sparkSession
    if not supports_per_word_encoding(proto := read_tokenizer_file(spark, model_path)):
        raise ValueError(
            f"{model_path} is not a unigram or BPE model with byte fallback and ordinary pieces only"
        )
    configure_arrow_batch_size(spark)
    model = PieceModel(proto)
    with session_setting(spark, _AGG_FALLBACK_THRESHOLD_KEY, 2 * _WORDS_PER_TASK):
        vocabulary = store_and_clean_up(spark, lambda: _build_vocabulary(docs, model))
    common_bc = spark.sparkContext.broadcast(
        _serialize_common_words(vocabulary, common_words)
    )
    rare_words_udf = _make_lookup_udf(
        _WordLookup.rare_words, "array<string>", model, common_bc
    )
    encode_udf = _make_lookup_udf(
        _WordLookup.encodings, "ids array<int>, round_trip boolean", model, common_bc
    )
    encoded = with_struct_fields(
        _with_rare_word_ids(docs, vocabulary, rare_words_udf),
        encode_udf(F.struct("text", "ids")),
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_ids(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    This restores an encoded text up to the model's normalisation, which turns ``▁`` into a space. Control pieces
    are dropped, unknown and null ids decode to ``⁇``, and invalid UTF-8 becomes U+FFFD. Null ``ids`` yield null.
    """
    model = PieceModel(read_tokenizer_file(spark, model_path))

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists).cast(pa.binary())

    return F.make_valid_utf8(decode_to_bytes(ids).cast("string"))
