import pytest
import sentencepiece
import tokenizers

from gridseries.llm.token_counts import TokenCountCache, count_tokens, unify_line_ends
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL_PATH,
    TOKENIZER_DIR,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_match_reference_tokenizer(spark, tmp_path, as_on_a_cluster, name):
    path = f"{TOKENIZER_DIR}/{name}"
    texts = [
        *EDGE_CASE_TEXTS,
        "▁ marked▁",
        generate_text(0, 100_000),
        "a" * 50_000,
        generate_text(1, 50),
    ]
    rows = [(None, "no id"), (0, texts[0]), *enumerate(texts), (99, texts[-1])]
    contents = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(contents)
    else:
        encoded = tokenizers.Tokenizer.from_file(path).encode_batch(
            contents, add_special_tokens=False
        )
    counts_df = count_tokens(
        documents(spark, rows), TokenCountCache(spark, str(tmp_path / "cache"), path)
    )
    expected = [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, contents, encoded)
    ]
    assert collect_sorted_rows(counts_df) == expected


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    def run_and_get_cache_size(texts, tokenizer_path=SENTENCEPIECE_MODEL_PATH):
        cache = TokenCountCache(spark, str(tmp_path / "cache [1]"), tokenizer_path)
        assert count_tokens(
            documents_from_texts(spark, texts), cache, unify_line_ends
        ).dropna().count() == len(texts)
        return cache.entries().count()

    assert run_and_get_cache_size([]) == 0
    assert (
        run_and_get_cache_size(
            ["a\nb", "a\r\nb", "\ufeffa\nb", None, "", *["hot"] * 500]
        )
        == 3
    )
    assert run_and_get_cache_size(["hot", "a\rb"]) == 3
    assert (
        run_and_get_cache_size(["hot", "new"], f"file://{SENTENCEPIECE_MODEL_PATH}")
        == 4
    )
    assert run_and_get_cache_size(["hot"], f"{TOKENIZER_DIR}/byte_bpe_50k.json") == 1
