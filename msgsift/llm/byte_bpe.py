"""Byte-level BPE tokenization with SentencePiece, built from a file of ranked tokens. Requires no shuffle.

SentencePiece merges characters, so each byte is mapped to a distinct character. Each piece's score is its
negative rank, and normalisation is disabled. Merging the highest-scoring pair first, with ties going to the
leftmost, is then equivalent to byte-pair encoding by rank.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from msgsift.llm.frames import text_or_empty
from msgsift.llm.word_cache import SPLIT_PATTERN, TOKEN_ID, WordCache, cut, flatten
from msgsift.llm.workers import cache_per_worker, replace_column

# Printable ASCII maps to itself. Other bytes map to letters that have no special meaning in SentencePiece.
_TO_CHARACTER = [byte if 0x20 < byte < 0x7F else 0x100 + byte for byte in range(256)]
_TO_BYTE = {character: byte for byte, character in enumerate(_TO_CHARACTER)}
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"

# Field numbers and enum values from SentencePiece's protobuf model schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_TYPE, _BPE_MODEL = 2, 2


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(
    field_numbers: Mapping[str, int], **values: bytes | float | int
) -> bytes:
    """Serialize the given fields in the protobuf wire format."""

    def encode_field(field_number: int, value: bytes | float | int) -> bytes:
        if isinstance(value, bytes):
            return (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        if isinstance(value, float):
            return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return _encode_varint(field_number << 3) + _encode_varint(value)

    return b"".join(
        encode_field(field_numbers[name], value) for name, value in values.items()
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARACTER)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file in which each line holds a Base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized BPE model in which each token's id is its rank."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("The ranks must count up from 0 without gaps or repeats")
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    pieces = [
        _encode_message(
            _PIECE_FIELDS,
            piece=_token_to_piece(token).encode(),
            score=-float(ranks[token]),
        )
        for token in tokens
    ]
    pieces.append(
        _encode_message(
            _PIECE_FIELDS, piece=_UNKNOWN_PIECE.encode(), type=_UNKNOWN_TYPE
        )
    )
    normalizer = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    specs = _encode_message(
        _MODEL_FIELDS,
        trainer_spec=_encode_message(_TRAINER_FIELDS, model_type=_BPE_MODEL),
        normalizer_spec=normalizer,
    )
    return (
        b"".join(_encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces)
        + specs
    )


def _encode_words(
    processor: sentencepiece.SentencePieceProcessor,
    ranks: Mapping[str, int],
    words: list[str],
) -> Iterator[bytes]:
    """Yield packed token ids per word. A pre-token in the vocabulary keeps its id, even if merges would not reach it."""
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    pre_tokens = [
        [_token_to_piece(match.encode()) for match in pre_tokenize(word)]
        for word in words
    ]
    to_merge = [
        piece for pieces in pre_tokens for piece in pieces if piece not in ranks
    ]
    merged_ids = iter(processor.encode(to_merge, num_threads=1) if to_merge else ())
    for pieces in pre_tokens:
        ids = []
        for piece in pieces:
            ids += [ranks[piece]] if piece in ranks else next(merged_ids)
        yield struct.pack(f"<{len(ids)}I", *ids)


class Codec:
    """Encodes and decodes Arrow arrays with a model from `build_sentencepiece_model`."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._tokens = pa.array(
            [piece.translate(_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )
        # The cache must not reference the codec: workers rarely run cyclic GC, so they would leak one codec per job.
        self.encode = WordCache(partial(_encode_words, processor, ranks)).encode

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value's packed token ids to bytes. An out-of-vocabulary id raises an error."""
        ids, id_offsets = flatten(packed_ids)
        data, token_offsets = flatten(self._tokens.take(ids.view(TOKEN_ID)))
        return cut(data, token_offsets[id_offsets // TOKEN_ID.itemsize])


def encode_documents(
    docs: DataFrame, ranks_path: str, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Replace the text column with `n_tokens` and packed `token_ids`, plus round-trip `decoded` bytes if `decode`.

    No special tokens are added and no text is truncated. Null and empty texts have no tokens. Each input row gives
    one output row, including duplicates. Other columns pass through unless an output column has the same name.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, build_sentencepiece_model(read_ranks(ranks_path)), Codec
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        packed_ids = get_codec().encode(texts)
        columns = [
            pc.divide(pc.binary_length(packed_ids), TOKEN_ID.itemsize),
            packed_ids.cast(pa.binary()),
        ]
        return (
            [*columns, get_codec().decode(packed_ids).cast(pa.binary())]
            if decode
            else columns
        )

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded binary" if decode else ""
    )
    return replace_column(
        docs.withColumn(text_col, text_or_empty(text_col)),
        text_col,
        schema,
        encode_batch,
    )


def decode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace packed `token_ids` with `decoded` bytes, which may hold partial characters. Null is treated as empty."""
    get_codec = cache_per_worker(
        docs.sparkSession, build_sentencepiece_model(read_ranks(ranks_path)), Codec
    )
    return replace_column(
        docs,
        "token_ids",
        "decoded binary",
        lambda ids: [get_codec().decode(ids).cast(pa.binary())],
    )
