"""Compare the corpus queries with their reference SQL on the sample tables plus edge-case rows."""

import base64
import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridseries.llm import queries, queries_sql
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_sorted_rows

TABLES = ("documents", "embeddings", "pages")


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    # These credentials are synthetic test data.
    texts_with_secrets = [
        "é Password: 'made-up1' apikey=AKIA" + "MADEUP12" * 2,
        "secret=short " + "ab12" * 6,
    ]
    texts = [*texts_with_secrets, *EDGE_CASE_TEXTS, "a b", "A  b"]
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, 9000)
        ],
        "embeddings": [{"vec_id": 9000}, {"vec_id": 9050, "embedding": [0.0] * 64}],
        "pages": [
            {"page_id": page_id, "html": html}
            for page_id, html in enumerate([None, "", "é", "é"], 9000)
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_root / f"sf0.001/{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), corpus_dir / f"{name}.parquet"
        )
    return corpus_dir


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(data_dir / f"{name}.parquet"))
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS),
        (queries.document_secrets, queries_sql.SECRET_PATTERN_COUNTS),
    ],
    ids=["similar documents", "top inner products", "secret counts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    columns, expected = run_sql(sql, data_dir)
    assert_same_rows(
        collect_sorted_rows(query(spark, str(data_dir)), *columns), expected
    )


def test_secret_span_digests(spark, data_dir):
    row = queries.document_secrets(spark, str(data_dir)).where("doc_id = 9000").first()
    assert (
        row.spans == "assign:2:21,literal:13:21,assign:23:50,access:30:50,literal:30:50"
    )
    assert (
        row.base_sha256
        == hashlib.sha256(b"assign:2:21,assign:23:50,access:30:50").hexdigest()
    )
    assert (
        row.base_values_sha256
        == hashlib.sha256(b"assign:13:21,assign:30:50,access:30:50").hexdigest()
    )


def test_source_mix_meets_targets_within_tolerance(spark, data_dir):
    mix_df = queries.source_mix(spark, str(data_dir))
    columns, expected = run_sql(queries_sql.SOURCE_TARGETS, data_dir)
    assert_same_rows(collect_sorted_rows(mix_df, *columns), expected)
    per_source = mix_df.toPandas().groupby("source", dropna=False)
    assert (
        (per_source["taken"].sum() - per_source["target"].max()).abs()
        <= per_source["size"].max() / 2
    ).all()
    assert mix_df.where("taken > 3 * size").count() == 0


def test_archived_pages_match_reference_sql(spark, data_dir):
    records = collect_sorted_rows(queries.archived_pages(spark, str(data_dir)))
    hex_digest_records = [
        (*row[:2], base64.b32decode(row[2]).hex(), *row[3:]) for row in records
    ]
    assert_same_rows(hex_digest_records, run_sql(queries_sql.PAGE_RECORDS, data_dir)[1])
