"""Read and write token files in the Zstandard seekable format. Any Zstandard tool can also decompress a whole file.

data frames   one per document: token IDs as 2- or 4-byte little-endian unsigned integers
ID frame      skippable: token ID width, 64-bit document IDs, and a checksum. Documents with null IDs come last.
seek table    skippable: each frame's compressed size, uncompressed size and checksum, followed by the footer
"""

import os
import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from msgsift.llm.word_cache import TOKEN_ID

# Magic numbers and checksum flag of the seekable format. The first is a general-purpose skippable frame magic number.
_ID_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class TokenFileWriter:
    """Streaming writer that buffers only 20 bytes per document. Documents must be added in ascending ID order."""

    def __init__(self, stream: BinaryIO, id_width: int, level: int = 3):
        self._stream, self._id_width = stream, id_width
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.doc_ids = array("q")
        self.n_documents = 0
        self.n_tokens = 0

    def _add_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_width}").tobytes()
        self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self.n_documents, self.n_tokens = self.n_documents + 1, self.n_tokens + len(
            token_ids
        )
        if doc_id is not None:
            self.doc_ids.append(doc_id)

    def finish(self) -> None:
        index = np.array([self._id_width, *self.doc_ids], "<i8").tobytes()
        self._add_frame(
            _skippable_frame(
                _ID_FRAME_MAGIC, index + struct.pack("<I", _checksum(index))
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, self.n_documents + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )


class TokenFile:
    """Random-access reader for a seekable stream. `file[i]` reads, decompresses and verifies only the i-th document.

    `doc_ids` is in ascending order, and `starts` holds each document's token offset within the file.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, os.SEEK_END) - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFile(
                "The file does not end in a seek table with checksums"
            )
        table_size = n_frames * struct.calcsize(_ENTRY)
        seek_table = np.frombuffer(
            self._read(footer_offset - table_size, table_size), "<u4"
        ).reshape(-1, 3)
        self._sizes, uncompressed_sizes, self._checksums = seek_table.astype(np.int64).T
        self._offsets = np.cumsum(self._sizes) - self._sizes

        payload = self._frame(n_frames - 1)[struct.calcsize(_HEADER) :]
        if payload[-4:] != struct.pack("<I", _checksum(payload[:-4])):
            raise CorruptTokenFile("The document ids do not match their checksum")
        index = np.frombuffer(payload[:-4], "<i8")
        self._id_width, self.doc_ids = index[0], index[1:]
        self.starts = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // self._id_width

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("The file is too short")
        self._stream.seek(offset)
        return self._stream.read(size)

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._sizes[frame_index])
        )

    def __len__(self) -> int:
        return len(self._sizes) - 1

    def __getitem__(self, frame_index: int) -> np.ndarray:
        frame_index = range(len(self))[frame_index]
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptTokenFile(f"Frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_width}").astype(TOKEN_ID)
