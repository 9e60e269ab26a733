"""Convert raw documents to token ids in training order.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back as the next
stage's ``docs``, and every stage but the last returns the document schema. All stages accept full texts of any
length, ignore extra columns and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm import curriculum, language_id
from gridseries.llm.jaccard_join import drop_near_duplicates
from gridseries.llm.piece_encoding import encode_texts
from gridseries.llm.piece_model import default_model_path
from gridseries.llm.queries import SOURCE_SCHEDULES
from gridseries.llm.secret_scan import redact_secrets
from gridseries.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from gridseries.session import build_session
from gridseries.storage.sinks import sink_parquet
from gridseries.storage.workspace import resolve_output_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents, drop unidentified documents and relabel the rest.

    Drops null texts, texts with no letters and language ties. Unlabelled and duplicate rows are classified as usual.
    """
    predictions = language_id.identify_languages(
        docs, language_id.fit_dictionaries(docs)
    )
    return (
        predictions.filter("NOT rejected")
        .withColumn("lang", F.col("lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id in each cluster.

    Exact duplicate rows are reduced to one. Rows with no id or no words never match and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), words_per_shingle=5, threshold=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return (
        redact_secrets(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in curriculum order, each sampled zero to three times.

    A null source is treated as a separate source. Rows with no words are never sampled, duplicate rows are sampled
    together, and ties are broken by id.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes = curriculum.compute_document_sizes(docs)
    plan = curriculum.plan_mix(
        sizes, curriculum.assign_schedules_round_robin(sizes, SOURCE_SCHEDULES)
    )
    return curriculum.mix_documents(docs, plan).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip check. ``shard`` and ``row`` give the training order.

    Null or empty texts produce no ids, and each copy of a document keeps its own row.
    """
    encoded = encode_texts(curriculum.with_stored_order(docs), default_model_path())
    return encoded.select(
        "shard", "row", "doc_id", "lang", "source", "ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to ``<out_dir>/<stage name>``."""
    out_dir = resolve_output_folder(spark, "corpus", out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = sink_parquet(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids in training order."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
