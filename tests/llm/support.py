"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

from tests.support import create_df

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
SENTENCEPIECE_MODEL_PATH = f"{TOKENIZER_DIR}/piece_bpe_32k.model"

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "size",
    "score",
    "ids",
    "word",
    "position",
    "content",
    "secrets",
    "licenses",
    "row",
    "_row",
    "a.b",
)
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\r\n\v\f",
    "x",
    "12 345.6",
    "  two  spaces \n\n and   three ",
    "año Ünï ﬁ İ K \xa0 \x85 \0 😀 𝔘 日本語のテキスト",
    "<s> </s> <unk> <|endoftext|> <0x41>",
)


def documents(spark, rows):
    """Build a documents DataFrame with ``COLLIDING_COLUMNS`` added. Rows may omit trailing fields."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def documents_from_texts(spark, texts):
    return documents(spark, enumerate(texts))


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "ve", "zu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
