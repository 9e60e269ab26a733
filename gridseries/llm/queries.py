"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies an operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm import curriculum, language_id, secret_scan, warc
from gridseries.llm.curve_search import approximate_neighbours
from gridseries.llm.exact_search import exact_top_k, to_fixed_point
from gridseries.llm.jaccard_join import find_near_duplicate_groups
from gridseries.llm.license_scan import scan_licenses
from gridseries.llm.piece_encoding import encode_texts
from gridseries.llm.piece_model import default_model_path
from gridseries.llm.scratch import store
from gridseries.llm.tables import read_corpus_table, read_embeddings
from gridseries.llm.token_counts import TokenCountCache, count_tokens
from gridseries.storage.workspace import resolve_output_folder

CONTEXT_TOKENS = 4096

# Source weights at the start, middle and end of training. They average 5, 2 and 1, and diverge as training progresses.
SOURCE_SCHEDULES = ((4.0, 5.0, 6.0), (2.5, 2.0, 1.5), (1.5, 1.0, 0.5))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the curriculum, ordered by first position."""
    sizes = curriculum.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    plan = store(
        curriculum.plan_mix(
            sizes, curriculum.assign_schedules_round_robin(sizes, SOURCE_SCHEDULES)
        )
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    report = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents and holding out the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    predictions = language_id.identify_languages(
        docs, language_id.fit_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Pass ``cache_dir`` to reuse counts."""
    cache = TokenCountCache(
        spark,
        resolve_output_folder(spark, "token-counts", cache_dir),
        default_model_path(),
    )
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids decode back to its text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), default_model_path()
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use curve search to find the ten approximately nearest other vectors for each id divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return approximate_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and all licences detected in it."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    best_match = F.get("licenses", 0)
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata. Corrupt records raise an error."""
    files = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, "warc", out_dir),
    )
    error_message = F.concat_ws(" ", "path", F.lit("at byte"), "offset", "error")
    verified = warc.read_archives(files).filter(
        F.assert_true(F.isnull("error"), error_message).isNull()
    )
    records = store(verified.drop("headers", "payload", "url", "error"))
    return warc.resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, pattern match counts, and digests of the match spans and value spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column, start_field: str = "start") -> Column:
        def to_sortable_span(secret: Column) -> Column:
            span = F.concat_ws(
                ":", secret["kind"], secret[start_field], secret["end"]
            ).alias("span")
            return F.struct(
                secret[start_field],
                F.array_position(F.lit([*secret_scan.KINDS]), secret["kind"]),
                span,
            )

        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    pattern_matches = filter_by_kind(*secret_scan.PATTERN_KINDS)
    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.sha2(format_spans(pattern_matches, "value_start"), 256).alias(
            "base_values_sha256"
        ),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, words_per_shingle=3, threshold=0.9).drop(
        "class_id"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for each vector id divisible by 50, with components quantized to 1/256."""
    vectors = read_embeddings(spark, data_dir).withColumn(
        "embedding", to_fixed_point("embedding", 256)
    )
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
