from collections import Counter

import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from gridseries.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SENTENCEPIECE_MODEL_PATH,
    documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    syllables = {
        "north": ("ka", "lo", "mi", "ne", "pu"),
        "south": ("sch", "ei", "ung", "ber", "tz"),
    }
    clean_docs = {
        doc_id: (generate_text(doc_id, 200, syllables[lang]), lang)
        for doc_id, lang in enumerate([*syllables] * 20)
    }
    clean_docs[40] = generate_text(40, 30_000, syllables["north"]), None
    rows = [
        (doc_id, text, lang, ("a", "b", None)[doc_id % 3])
        for doc_id, (text, lang) in clean_docs.items()
    ]
    # This credential is synthetic test data.
    text_with_secret = (
        generate_text(50, 200, syllables["north"]) + " password = 'made-up-1'"
    )
    rows += [
        rows[5],
        (100, None),
        (101, "12 34"),
        (102, clean_docs[0][0]),
        (103, f"{clean_docs[1][0]} tz"),
        (104, text_with_secret),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(table.column_names) for table in stage_tables} == {DOCUMENT_COLUMNS}
    identified, deduplicated, redacted, mixed = (
        table.to_pylist() for table in stage_tables
    )
    assert sorted(row["doc_id"] for row in identified) == sorted(
        [*clean_docs, 5, 102, 103, 104]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [*clean_docs, 104]
    expected_texts = {doc_id: text for doc_id, (text, _) in clean_docs.items()} | {
        104: text_with_secret.replace("made-up-1", "[REDACTED]")
    }
    assert {row["doc_id"]: row["text"] for row in redacted} == expected_texts
    assert set(
        Counter(row["doc_id"] for row in mixed if row["source"] == "a").values()
    ) == {3}

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=SENTENCEPIECE_MODEL_PATH
    )
    expected = [
        (row["doc_id"], reference_tokenizer.encode(expected_texts[row["doc_id"]]), True)
        for row in mixed
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            result_df, "shard", "row", "doc_id", "ids", "round_trip"
        )
    ] == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
