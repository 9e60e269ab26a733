import itertools
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from gridseries.llm import queries
from gridseries.llm.piece_encoding import decode_ids, encode_texts
from gridseries.llm.piece_model import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL_PATH,
    documents,
    documents_from_texts,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=SENTENCEPIECE_MODEL_PATH
)


def write_model(path, scores, model_type, byte_fallback=True):
    """Write a SentencePiece model protobuf with the given piece scores and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    byte_pieces = [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *byte_pieces,
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    path.write_bytes(
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    )
    return str(path)


def test_sample_corpus_token_ids_match_sentencepiece(spark, data_root):
    texts = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded_rows = collect_sorted_rows(
        queries.encoded_documents(spark, str(data_root / "sf0.001"))
    )
    assert [row[1:] for row in encoded_rows] == [
        (ids, len(ids), True) for ids in REFERENCE_TOKENIZER.encode(texts)
    ]


def test_edge_case_and_rare_word_token_ids_match_sentencepiece(spark, as_on_a_cluster):
    rng = random.Random(0)
    joined_pieces = "".join(
        REFERENCE_TOKENIZER.id_to_piece(rng.choices(range(259, 32_000), k=9000))
    ).replace("▁", " ")
    repeated_chars = "x".join(char * n for char in " =-.a0" for n in range(1, 70))
    texts = [
        *EDGE_CASE_TEXTS,
        joined_pieces,
        repeated_chars,
        "ab" * 20_000,
        generate_text(0, 150_000),
        "▁marked▁",
    ]
    rows = [
        (None, generate_text(1, 50)),
        (-1, generate_text(2, 50)),
        (-1, generate_text(2, 50)),
        *enumerate(texts),
    ]
    encoded_df = encode_texts(
        documents(spark, rows), SENTENCEPIECE_MODEL_PATH, common_words=300
    )
    expected = [
        (
            doc_id,
            REFERENCE_TOKENIZER.encode(text or ""),
            "▁" not in (text or ""),
            "extra",
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "ids", "round_trip", "word")
        == expected
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_token_ids_match_sentencepiece_with_random_scores(spark, tmp_path, model_type):
    rng = random.Random(model_type)
    pieces = [
        "▁",
        "a",
        "b",
        *("".join(rng.choices("aabbc▁", k=rng.randint(2, 5))) for _ in range(300)),
    ]
    # Integer scores produce many ties and sum without rounding error.
    path = write_model(
        tmp_path / "own.model",
        {piece: -rng.randint(1, 40) for piece in pieces},
        model_type,
    )
    texts = [
        "".join(rng.choices("aaabbbc é", k=rng.randint(1, 40))) for _ in range(2000)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert collect_sorted_rows(
        encode_texts(documents_from_texts(spark, texts), path), "doc_id", "ids"
    ) == list(enumerate(expected))


@pytest.mark.parametrize("seed", range(20))
def test_word_splitting_preserves_encoding_and_is_independent_of_other_texts(
    tmp_path, seed
):
    rng = random.Random(seed)
    pieces = [
        *"▁abcdé",
        *(
            "".join(rng.choices("abcdé▁", k=rng.choice([2, 2, 3, 4])))
            for _ in range(4 * seed)
        ),
    ]
    scores = {piece: -rng.randint(1, 30) for piece in pieces}
    path = write_model(tmp_path / "own.model", scores, 2 if seed % 5 else 1)
    model = PieceModel((tmp_path / "own.model").read_bytes())
    texts = [
        "".join(rng.choices("aabbccddé ", k=rng.randint(0, 12))) for _ in range(3000)
    ]

    def split_words(texts):
        words, offsets = model.split(pa.array(texts))
        return pa.ListArray.from_arrays(offsets, words).to_pylist()

    encode_words = model.word_encoder()
    words_per_text = split_words(texts)
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [
        list(itertools.chain(*encode_words(words))) for words in words_per_text
    ] == expected
    assert split_words(texts[::-1])[::-1] == words_per_text


def test_accepts_empty_input_and_rejects_models_without_byte_fallback(spark, tmp_path):
    assert (
        encode_texts(
            documents(spark, []), write_model(tmp_path / "a.model", {"a": -1}, 2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte fallback"):
        encode_texts(
            documents(spark, []),
            write_model(tmp_path / "b.model", {"a": -1}, 1, byte_fallback=False),
        )


def test_decodes_edge_case_token_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    valid_sequences = [
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 0, *hello_ids],
        [*hello_ids, 3 + 0xFF],
        REFERENCE_TOKENIZER.encode("  a"),
    ]
    df = create_df(
        spark,
        "n int, ids array<int>",
        enumerate([*valid_sequences, None, [*hello_ids, None, -1, 32_000]]),
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            df.select(
                "n", decode_ids(spark, "ids", SENTENCEPIECE_MODEL_PATH).alias("text")
            )
        )
    ]
    assert texts == [
        *(REFERENCE_TOKENIZER.decode(ids) or "" for ids in valid_sequences),
        None,
        "hello" + " ⁇ " * 3,
    ]
