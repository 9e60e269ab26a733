"""Load a SentencePiece model and split texts into words at boundaries that do not affect the encoding."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession

from gridseries.llm.batches import flatten_to_bytes
from gridseries.storage import filesystem

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_CHARACTER_MAP, _SQUEEZES_SPACES = 2, 4
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE = 3
_MODEL_TYPES = {1: "unigram", 2: "bpe", 3: "word", 4: "char"}
# Append to a model proto to disable its normaliser: no character map, leading space or whitespace collapsing.
_WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Bit flags for where a byte trigram occurs in some piece: at the end, at the start, before more bytes, after others.
_ENDS, _STARTS, _GOES_ON, _FOLLOWS = 1, 2, 4, 8
# Further trigram flags: the last two bytes are a piece; that piece outranks all pieces ending in the first two bytes;
# the first two bytes are a piece that outranks all pieces starting with the last two.
_PAIR, _BEATS_LEFT, _BEATS_RIGHT = 16, 32, 64
# Lookup chunk size that keeps the working arrays in the CPU cache.
_CACHED_BYTES = 1 << 15

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float64()}
)
_UNKNOWN_SURFACE = " ⁇ "


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a driver-local path or a storage URI. Executors do not need a local copy."""
    if "://" not in path:
        return Path(path).read_bytes()
    return bytes(
        spark.read.format("binaryFile")
        .load(filesystem.escape_glob(path))
        .first()
        .content
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]


def model_type(proto: bytes) -> str:
    """Return the model's algorithm: ``unigram``, ``bpe``, ``word`` or ``char``."""
    trainer_spec = dict(
        _iter_proto_fields(dict(_iter_proto_fields(proto)).get(_TRAINER_SPEC, b""))
    )
    return _MODEL_TYPES[trainer_spec.get(_MODEL_TYPE, 1)]


def supports_per_word_encoding(proto: bytes) -> bool:
    """Return whether texts can be encoded word by word, using only the scores of ordinary pieces.

    Without byte fallback, unknown characters in adjacent words would merge into one piece.
    """
    piece_types = {
        dict(_iter_proto_fields(piece)).get(_PIECE_TYPE)
        for field, piece in _iter_proto_fields(proto)
        if field == _PIECES
    }
    processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
    has_byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    return (
        model_type(proto) in ("unigram", "bpe")
        and has_byte_fallback
        and not piece_types & {_USER_DEFINED, _UNUSED}
    )


class _WordBoundaryFinder:
    """Finds the offsets in a text that no piece can span, using one table lookup per byte.

    A piece can span an offset only if it contains the surrounding bytes. In BPE, two characters are also guaranteed to
    merge if their pair outranks every piece that could consume either first, so no piece starts or ends between them.
    """

    def __init__(self, scores: Mapping[bytes, float], is_bpe: bool):
        trigram_flags = defaultdict(int)
        self._ending, self._starting = np.full(
            (2, 256, 256), -np.inf if is_bpe else np.inf, np.float32
        )
        for piece, score in scores.items():
            for offset in range(len(piece) - 2):
                flags = (_FOLLOWS if offset else _STARTS) | (
                    _GOES_ON if offset + 3 < len(piece) else _ENDS
                )
                trigram_flags[
                    int.from_bytes(piece[offset : offset + 3], "little")
                ] |= flags
            for max_scores, pair in (
                ((self._starting, piece[:2]), (self._ending, piece[-2:]))
                if len(piece) > 1
                else ()
            ):
                max_scores[pair[0], pair[1]] = max(max_scores[pair[0], pair[1]], score)
        self._roles = np.array(list(trigram_flags), np.int32), np.array(
            list(trigram_flags.values()), np.uint8
        )
        self._pairs = {
            piece: score for piece, score in scores.items() if len(piece) == 2
        }
        self._table = None

    def _build_table(self) -> np.ndarray:
        """Build the flag table, indexed by little-endian trigram. Built per task, as it is too large to serialize."""
        table = np.zeros((256, 256, 256), np.uint8)
        table.put(*self._roles)
        for (first, second), score in self._pairs.items():
            table[second, first] |= _PAIR | np.uint8(_BEATS_LEFT) * (
                score > self._ending[:, first]
            )
            table[:, second, first] |= np.uint8(_BEATS_RIGHT) * (
                score > self._starting[second]
            )
        return table.ravel()

    def find(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in the concatenated texts, followed by the last word's end offset."""
        if self._table is None:
            self._table = self._build_table()
        windows = np.ndarray(len(data) + 1, "<u4", np.pad(data, 2), strides=1)
        chunks = np.array_split(windows, len(windows) // _CACHED_BYTES + 1)
        flags = np.concatenate([self._table.take(chunk & 0xFFFFFF) for chunk in chunks])
        # Word boundaries must not depend on adjacent texts, so mask their bytes with 0xFF, which no piece contains.
        second_offsets = np.minimum(text_starts + 1, len(data))
        flags[second_offsets] = self._table.take(
            windows[second_offsets] & 0xFFFFFF | 0xFF
        )
        flags[text_starts] = 0

        left, right = flags[:-1], flags[1:]
        separable = np.pad(
            (left & _BEATS_LEFT == 0) | (right & _BEATS_RIGHT == 0),
            1,
            constant_values=True,
        )
        may_start, may_end = separable[:-2], separable[2:]
        may_span = (left & _GOES_ON > 0) & (right & _FOLLOWS > 0)
        may_span |= (left & _ENDS > 0) & may_end
        may_span |= (right & _STARTS > 0) & may_start
        may_span |= (left & _PAIR > 0) & may_start & may_end
        is_continuation_byte = data & 0xC0 == 0x80
        is_boundary = np.append(~(may_span | is_continuation_byte), True)
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)


class PieceModel:
    """A SentencePiece model, preprocessed once and sent to tasks. ``▁`` is represented as a space.

    The ``pieces`` table holds the ``piece``, ``id`` and ``score`` of all ordinary pieces.
    """

    def __init__(self, proto: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self._proto, self.kind = proto, model_type(proto)
        self.first_byte_id = processor.piece_to_id("<0x00>")
        self._unknown_id = processor.unk_id()

        surfaces, ordinary_pieces = [], []
        for id_, piece in enumerate(processor.id_to_piece(list(range(len(processor))))):
            if processor.is_byte(id_):
                surfaces.append(bytes([id_ - self.first_byte_id]))
            elif processor.is_control(id_) or id_ == self._unknown_id:
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if id_ == self._unknown_id else b""
                )
            else:
                surfaces.append(piece.replace("▁", " ").encode())
                ordinary_pieces.append((surfaces[-1], id_, processor.get_score(id_)))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self.pieces = pa.table(list(zip(*ordinary_pieces)), schema=_PIECE_SCHEMA)
        self._word_ends = _WordBoundaryFinder(
            {piece: score for piece, _, score in ordinary_pieces}, self.kind == "bpe"
        )

        normaliser_spec = dict(
            _iter_proto_fields(
                dict(_iter_proto_fields(proto)).get(_NORMALIZER_SPEC, b"")
            )
        )
        rewrites_text = normaliser_spec.get(_CHARACTER_MAP) or normaliser_spec.get(
            _SQUEEZES_SPACES, True
        )
        self._adds_a_space = processor.normalize("a") == "▁a"
        self._only_adds_a_space = self._adds_a_space and not rewrites_text

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split texts, returning a flat word array and per-text offsets. Nulls are treated as empty."""
        data, text_starts = flatten_to_bytes(self._normalised(texts))
        word_starts = self._word_ends.find(data, text_starts)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(word_starts, text_starts)

    def word_encoder(self) -> Callable[[list[str]], list[list[int]]]:
        """Return a function that encodes already normalised words from ``split`` with the SentencePiece library."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=self._proto + _WITHOUT_NORMALISER
        )
        return lambda words: processor.encode(words, num_threads=1) if words else []

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null and out-of-range ids are treated as the unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        )
        data, piece_starts = flatten_to_bytes(self._surfaces.take(valid_ids))
        offsets = piece_starts[
            np.append(0, id_lists.value_lengths().fill_null(0)).cumsum()
        ]
        texts = pa.Array.from_buffers(
            pa.large_binary(),
            len(id_lists),
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        if self._adds_a_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return (
            pc.if_else(id_lists.is_valid(), texts, None)
            if id_lists.null_count
            else texts
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._only_adds_a_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        else:
            normalise = sentencepiece.SentencePieceProcessor(
                model_proto=self._proto
            ).normalize
            texts = pa.array(
                [text and normalise(text) for text in texts.to_pylist()], pa.string()
            )
        return pc.replace_substring(texts, "▁", " ")
