"""Cache token ids per distinct word, since a lookup is much cheaper than running the BPE merges.

Token ids are packed as little-endian unsigned 32-bit integers, in one binary value per document.
"""

import os
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from msgsift.functions.arrow import arrow_function

# Pre-tokenization pattern for byte-level BPE vocabularies. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40

# Byte classes. Four UTF-8 lead bytes can start non-ASCII whitespace, so they are never used to infer a boundary.
_UNSURE, _SPACE, _OTHER, _ALPHANUMERIC, _PUNCTUATION = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def vocabulary_file(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@arrow_function("array<int>")
def unpack_ids(packed: pa.Array) -> pa.Array:
    """Unpack each binary value into an array of token ids."""
    data, offsets = flatten(packed)
    return pa.ListArray.from_arrays(
        (offsets // TOKEN_ID.itemsize).astype(np.int32), data.view("<i4")
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where a `SPLIT_PATTERN` match ends in any context, so each side can be tokenized independently.

    Boundaries fall before the last whitespace preceding a word, and between a letter or digit and punctuation.
    """
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] > _SPACE)
    # Trailing whitespace must not be treated as preceding the first word of the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Caching text encoder backed by `encode_words`, which returns the packed token ids of each input word."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = {}

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for idx, ids in zip(
            misses, self._encode_words([words[idx] for idx in misses]), strict=True
        ):
            encoded[idx] = ids
            if len(words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[idx]] = ids
        if len(self._known) > self._capacity:
            # Evict in LIFO order, since the most recently added words tend to be the rarest.
            while len(self._known) > self._capacity * 3 // 4:
                self._known.popitem()
        return encoded

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, treating nulls as empty."""
        data, text_offsets = flatten(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = cut(data, word_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, id_offsets = flatten(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return cut(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])
