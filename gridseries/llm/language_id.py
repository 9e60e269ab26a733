"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.llm.batches import configure_arrow_batch_size
from gridseries.llm.tables import with_struct_fields
from gridseries.operators.ordered import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_PREDICTION = "lang_pred string, score double, rejected boolean"
_EXCERPT_CHARS = 4096
# Compress in windows, since back-references within a long text would otherwise outweigh the dictionary.
_WINDOW_BYTES = 2048
# Without compressible padding, zstandard stores very short inputs uncompressed, regardless of the dictionary.
_TAIL = bytes(32)
_NEUTRAL = (string.digits + string.punctuation).encode()
_BLANK_NEUTRAL = bytes.maketrans(_NEUTRAL, b" " * len(_NEUTRAL))


def _normalize_text(text: str) -> bytes:
    """Return lowercase words surrounded by single spaces, dropping language-neutral digits and ASCII symbols."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_BLANK_NEUTRAL).split(), b""]
    )


def fit_dictionaries(
    labelled: DataFrame, sample_docs: int = 400, dictionary_bytes: int = 96 << 10
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from at most ``sample_docs`` of its documents.

    Sampling is hash-based over all rows, so it is deterministic. Rows with no language or no letters are ignored, and
    empty input gives no dictionaries. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def build_dictionary(key: tuple, sample: pa.Table) -> pa.Table:
        excerpts = sample.sort_by("position")["excerpt"].to_pylist()
        lines = dict.fromkeys(
            _normalize_text(line).rstrip()
            for excerpt in excerpts
            for line in excerpt.splitlines()
        )
        return pa.table(
            {"lang": [key[0].as_py()], "content": [b"".join(lines)[:dictionary_bytes]]}
        )

    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} different labels"
        )
    # Only the lowest hashes are sampled, so prefilter the scan to about twice the sample size, for any task count.
    sample_fraction = F.coalesce(
        *(
            F.when(F.col("lang") == lang, (2 * sample_docs + 20) / count)
            for lang, count in lang_counts
        ),
        F.lit(0),
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1) / 2.0**63
    hashed_excerpts = valid_docs.select(
        "lang",
        sample_hash.alias("lot"),
        F.substring("text", 1, _EXCERPT_CHARS).alias("excerpt"),
    )
    sample = top_n_per_group(
        hashed_excerpts.filter(F.col("lot") < sample_fraction),
        ["lang"],
        ["lot"],
        sample_docs,
    )
    dictionaries = sample.groupBy("lang").applyInArrow(
        build_dictionary, "lang string, content binary"
    )
    return {lang: bytes(content) for lang, content in sorted(dictionaries.collect())}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_WINDOW_BYTES, dict_size=max(len(content), 64 << 10), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    """Return the language with the smallest compressed size and its relative margin over the second best."""
    normalized = _normalize_text(text)
    windows = [
        normalized[start : start + _WINDOW_BYTES] + _TAIL
        for start in range(0, len(normalized), _WINDOW_BYTES)
    ]
    (best_size, best_lang), *rest = sorted(
        (sum(len(compressor.compress(window)) for window in windows), lang)
        for lang, compressor in compressors.items()
    )
    return best_lang, 1 - best_size / rest[0][0] if rest else 1.0


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, using its full ``text`` and without a shuffle.

    The score is the best language's margin, from 0 to 1, and rows scoring below ``min_margin`` are rejected. Ties go to
    the first language by code point, with score 0; if there is only one language, it scores 1. A text that is null or
    has no letters is ``und`` and rejected. Without dictionaries, all other texts are also ``und`` but are not rejected.
    Duplicate rows get identical results.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf(_PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dictionaries.value.items()
        }
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )

        def predict_text(text: str | None) -> tuple[str, float, bool]:
            has_letter = any(map(str.isalpha, text or ""))
            if not has_letter or not compressors:
                return UNDETERMINED, 0.0, not has_letter
            lang, margin = _predict_language(text, compressors)
            return lang, margin, margin < min_margin

        for texts in batches:
            yield pa.array([predict_text(text.as_py()) for text in texts], result_type)

    return with_struct_fields(docs, predict.asNondeterministic()("text"))
