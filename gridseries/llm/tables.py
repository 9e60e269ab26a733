"""Corpus table readers and helpers for adding result columns to DataFrames of any schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.storage.filesystem import escape_glob
from gridseries.storage.sinks import read_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", CORPUS_TABLES[name])


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, preserving its stored precision."""
    return spark.read.parquet(escape_glob(f"{data_dir}/embeddings.parquet")).select(
        "vec_id", "embedding"
    )


def join_results(
    df: DataFrame, join_key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of ``results_df`` to ``df``, matching ``join_key`` to the ``key`` column of ``results_df``.

    Input columns are packed into a struct to avoid name collisions in the join. Using a struct as the join key makes
    the join null-safe and lets Spark split skewed keys.
    """
    result_cols = [name for name in results_df.columns if name != "key"]
    passthrough_cols = [name for name in df.columns if name.lower() not in result_cols]
    joined_df = df.select(F.struct("*").alias("_row"), join_key.alias("key")).join(
        results_df, "key", how
    )
    return joined_df.select(
        *(F.col("_row").getField(name).alias(name) for name in passthrough_cols),
        *result_cols,
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    tmp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
