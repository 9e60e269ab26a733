"""Token counting with a cache that avoids re-encoding the same text with the same tokenizer."""

import functools
import hashlib
import importlib.metadata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.batches import configure_arrow_batch_size, segment_sums, slice_texts
from gridseries.llm.piece_model import (
    PieceModel,
    supports_per_word_encoding,
    read_tokenizer_file,
)
from gridseries.llm.scratch import store, store_for_join
from gridseries.llm.tables import join_results
from gridseries.storage import filesystem
from gridseries.storage.sinks import read_parquet

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"

TokenCounter = Callable[[pa.Array], np.ndarray | list[int]]


def _make_json_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]


def _make_whole_text_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]


def _make_distinct_word_counter(model: PieceModel) -> TokenCounter:
    encode_words = model.word_encoder()

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        words, offsets = model.split(texts)
        tokens_per_word = np.fromiter(
            map(len, encode_words(words.dictionary.to_pylist())), np.int64
        )
        return segment_sums(tokens_per_word[words.indices.to_numpy()], offsets)

    return count_batch_tokens


class TokenCountCache:
    """An append-only Parquet cache of token counts, keyed by content digest and partitioned by tokenizer version.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file. The tokenizer version is a
    digest of that file and the library version, so changing either invalidates the cache.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer_path: str):
        self._spark, self._path = spark, path
        content = read_tokenizer_file(spark, tokenizer_path)
        if tokenizer_path.endswith(".json"):
            library = "tokenizers"
            self._new_counter = functools.partial(_make_json_counter, content)
        elif tokenizer_path.endswith(".model") and supports_per_word_encoding(content):
            library = "sentencepiece"
            self._new_counter = functools.partial(
                _make_distinct_word_counter, PieceModel(content)
            )
        elif tokenizer_path.endswith(".model"):
            library = "sentencepiece"
            self._new_counter = functools.partial(_make_whole_text_counter, content)
        else:
            raise ValueError(f"{tokenizer_path} is neither a .json nor a .model file")
        library_version = f"{library} {importlib.metadata.version(library)}\n".encode()
        self.tokenizer_digest = hashlib.sha256(library_version + content).hexdigest()

    def entries(self) -> DataFrame:
        """Return the cached counts for this tokenizer. Concurrent runs may have appended duplicate digests."""
        if not filesystem.exists(self._spark, self._path):
            return self._spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
        entries_df = read_parquet(self._spark, self._path, _CACHE_SCHEMA)
        return entries_df.filter(F.col("tokenizer_digest") == self.tokenizer_digest)

    def add(self, contents_df: DataFrame) -> None:
        """Encode each row's ``content``, without special tokens or truncation, and append its count to the cache."""
        configure_arrow_batch_size(self._spark)
        make_counter = self._new_counter

        @F.arrow_udf("bigint")
        def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = make_counter()
            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [counter(texts[chunk]) for chunk in slice_texts(texts)]
                    ),
                    pa.int64(),
                )

        version_col = F.lit(self.tokenizer_digest).alias("tokenizer_digest")
        counts_df = contents_df.select(
            "content_digest", count_tokens_udf("content").alias("n_tokens"), version_col
        )
        counts_df.write.partitionBy("tokenizer_digest").mode("append").parquet(
            self._path
        )


def unify_line_ends(text: Column) -> Column:
    """Convert line endings to LF and strip a leading byte-order mark, for corpora used in that form for training."""
    return F.regexp_replace(F.regexp_replace(text, r"^\uFEFF", ""), "\r\n?", "\n")


def count_tokens(
    docs_df: DataFrame,
    cache: TokenCountCache,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, encoding only distinct uncached texts.

    Digests and counts use the full UTF-8 text after replacing null with an empty string and applying ``normalise``.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields empty output.
    Cache hits and duplicates are detected by digest alone. Texts are shuffled at most once, and not at all when there
    are few cache misses.
    """
    content = normalise(F.coalesce("text", F.lit("")))
    contents_df = docs_df.select("doc_id", content.alias("content"))
    contents_df = contents_df.withColumn(
        "content_digest", F.unhex(F.sha2("content", 256))
    )
    digests_df = store(
        contents_df.selectExpr(
            "doc_id", "content_digest", "bigint(octet_length(content)) AS n_bytes"
        )
    )

    # Fetch each uncached text from one representative document to avoid shuffling all its duplicates to one task.
    doc_hash = F.xxhash64("doc_id", "content_digest")
    representatives_df = digests_df.groupBy("content_digest").agg(
        F.min(doc_hash).alias("holder")
    )
    misses_df = store_for_join(
        representatives_df.join(cache.entries(), "content_digest", "left_anti")
    )
    keys = ["holder", "content_digest"]
    cache.add(
        contents_df.withColumn("holder", doc_hash)
        .join(misses_df, keys, "left_semi")
        .dropDuplicates(keys)
    )

    counts_df = (
        cache.entries()
        .groupBy("content_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    join_key = F.struct("content_digest")
    return join_results(
        digests_df, join_key, counts_df.select(join_key.alias("key"), "n_tokens")
    ).drop("content_digest")
