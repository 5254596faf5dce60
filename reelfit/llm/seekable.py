"""Read and write token id shards in the Zstandard seekable format, with one frame per document.

::

    frame ...         a document's token ids, as little-endian integers of 2 or 4 bytes
    skippable frame   the token id width (1 byte), the document ids (8 bytes each), and a checksum
    seek table        compressed size, uncompressed size and checksum per frame; then a footer

``zstd -d`` decompresses a shard to the concatenated token ids of all its documents. ``ShardReader``
reads the metadata at the end of the file, and then only the requested frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants and struct layouts for the seekable format and the skippable frame of document ids.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_DOC_IDS_MAGIC = 0x184D2A50
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9

_BYTES_PER_READ = 2 << 20


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


class ShardWriter:
    """Appends documents to a stream. Documents with a null id must be written last."""

    def __init__(self, stream: BinaryIO, dtype: np.dtype, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = bytearray([dtype.itemsize])

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        uncompressed = token_ids.tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        if doc_id is not None:
            self._doc_ids += struct.pack("<q", doc_id)

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        payload = self._doc_ids + struct.pack("<I", _checksum(self._doc_ids))
        self._write_frame(_build_skippable_frame(_DOC_IDS_MAGIC, payload), b"")
        n_frames = len(self._entries) // _ENTRY_BYTES
        footer = struct.pack(_FOOTER, n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class ShardReader:
    """Provides random access to a shard's documents by 0-based index.

    ``doc_ids`` holds the non-null document ids, and ``starts`` the token offset of each document.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        frame_sizes, uncompressed_sizes, self._checksums = (
            self._read_seek_table().T.astype(np.int64)
        )
        self._offsets = np.concatenate([[0], np.cumsum(frame_sizes)])
        self.n_documents = len(frame_sizes) - 1
        payload = file.read_at(frame_sizes[-1], self._offsets[-2])[_HEADER_BYTES:]
        if struct.pack("<I", _checksum(payload[:-4])) != payload[-4:]:
            raise CorruptShardError("the list of documents is damaged")
        self._dtype = np.dtype(f"<u{payload[0]}")
        self.doc_ids = np.frombuffer(payload[1:-4], "<i8")
        self.starts = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // self._dtype.itemsize

    def read(
        self, indices: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Coalesce ascending indices into contiguous reads and yield ``(indices, documents)`` for each."""
        indices = np.asarray(indices, np.int64)
        is_boundary = (np.diff(indices) > 1) | (
            np.diff(self._offsets[indices] // _BYTES_PER_READ) > 0
        )
        decompressor = zstandard.ZstdDecompressor()
        for run in (
            np.split(indices, np.flatnonzero(is_boundary) + 1) if len(indices) else ()
        ):
            base_offset = self._offsets[run[0]]
            frame_offsets = self._offsets[run[0] : run[-1] + 2] - base_offset
            frames = memoryview(self._file.read_at(frame_offsets[-1], base_offset))
            spans = zip(run, frame_offsets, frame_offsets[1:])
            yield run, [
                self._inflate(decompressor, i, frames[start:end])
                for i, start, end in spans
            ]

    def _inflate(
        self, decompressor: zstandard.ZstdDecompressor, index: int, frame: memoryview
    ) -> np.ndarray:
        try:
            uncompressed = decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"frame {index} cannot be decompressed") from error
        if _checksum(uncompressed) != self._checksums[index]:
            raise CorruptShardError(f"frame {index} doesn't match its checksum")
        return np.frombuffer(uncompressed, self._dtype)

    def _read_seek_table(self) -> np.ndarray:
        end = max(self._file.size() - _FOOTER_BYTES, 0)
        footer = self._file.read_at(_FOOTER_BYTES, end).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        start = end - n_frames * _ENTRY_BYTES
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not 0 < start < end:
            raise CorruptShardError("the file doesn't end in a seek table")
        entries = np.frombuffer(self._file.read_at(end - start, start), "<u4").reshape(
            -1, 3
        )
        if entries[:, 0].sum() + _HEADER_BYTES != start:
            raise CorruptShardError(
                "the seek table doesn't match the length of the file"
            )
        return entries


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    """Return the low 32 bits of the XXH64 digest, as the seekable format requires."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
