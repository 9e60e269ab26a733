import pyarrow.parquet as pq
import pytest

from gridseries.llm import language_id, queries
from gridseries.llm.language_id import fit_dictionaries, identify_languages
from tests.llm.support import (
    COLLIDING_COLUMNS,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

SYLLABLES = {
    "north": ("ka", "lo", "mi", "ne", "pu"),
    "south": ("sch", "ei", "ung", "ber", "tz"),
    "east": "あいうえおかき",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    labelled_rows = [
        (n, generate_text(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    invalid_rows = [
        (None, None, "west"),
        (1, "123", "west"),
        (2, "words without a label"),
    ]
    return fit_dictionaries(
        documents(spark, labelled_rows + invalid_rows),
        sample_docs=10,
        dictionary_bytes=8000,
    )


def test_dictionaries_cap_size_and_skip_documents_without_label_or_letters(
    dictionaries,
):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 8000)


def test_predicts_language_of_held_out_documents(spark, data_root):
    labels = (
        pq.read_table(data_root / "sf0.01/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    predictions = collect_sorted_rows(
        queries.document_languages(spark, str(data_root / "sf0.01"))
    )
    is_correct = [
        row[2] == label
        for row, label in zip(predictions, labels, strict=True)
        if row[1]
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.99 * len(is_correct)
    assert (
        all(0 <= row[3] <= 1 for row in predictions)
        and sum(row[4] for row in predictions) < 10
    )


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(
    spark, dictionaries
):
    north, south = (
        generate_text(99, 40, SYLLABLES[lang]) for lang in ("north", "south")
    )
    mostly_south = f"{generate_text(98, 5000, SYLLABLES['north'])} {generate_text(97, 200_000, SYLLABLES['south'])}"
    texts = [
        north,
        south.upper().replace(" ", "!! | "),
        generate_text(96, 30, SYLLABLES["east"]),
        mostly_south,
    ]
    actual = collect_sorted_rows(
        identify_languages(documents_from_texts(spark, texts), dictionaries),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert actual == [
        (0, "north", False),
        (1, "south", False),
        (2, "east", False),
        (3, "south", False),
    ]


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, dictionaries):
    docs = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (1, ""),
            (2, "12 ½ _ ?"),
            (3, generate_text(0, 300, "абвгдежз")),
        ],
    )
    predictions = identify_languages(docs, dictionaries)
    *non_alphabetic, unknown = collect_sorted_rows(
        predictions, "doc_id", "lang_pred", "score", "rejected"
    )
    assert [row[1:] for row in non_alphabetic] == [("und", 0, True)] * 4
    assert unknown[1] in SYLLABLES and unknown[3]
    assert sorted(predictions.columns) == sorted(
        {*docs.columns, *COLLIDING_COLUMNS, "lang_pred", "rejected"}
    )


@pytest.mark.parametrize(
    ("langs", "expected"),
    [("ba", ("a", 0, True)), ("b", ("b", 1, False)), ("", ("und", 0, False))],
)
def test_handles_tied_single_and_missing_dictionaries(
    spark, dictionaries, langs, expected
):
    predictions = identify_languages(
        documents_from_texts(spark, ["kalo mine"]),
        dict.fromkeys(langs, dictionaries["north"]),
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score", "rejected") == [
        expected
    ]


def test_handles_empty_input(spark):
    assert fit_dictionaries(documents(spark, [])) == {}
    assert identify_languages(documents(spark, []), {"a": b"x"}).collect() == []


def test_raises_when_labels_exceed_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_dictionaries(documents(spark, [(n, "text", str(n)) for n in range(3)]))
