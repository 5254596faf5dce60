"""Extract zip archives in Python on the executors.

Spark supplies the bytes, either whole or in chunks. This module opens no files, so invalid bytes
indicate corruption, never a transient I/O error. Large members are decompressed incrementally to
keep memory bounded. Splitting and parsing lines is left to Spark. The module imports nothing from
this package, so it can be pickled by value and run on executors where the package isn't installed.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import IO, Any

import pyarrow as pa

_BLOCK_BYTES = 1 << 20
_BATCH_CHARACTERS, _BATCH_ROWS = 16 << 20, 10_000

# Requested members up to this size are cached after validation to avoid decompressing them twice.
_HELD_BYTES = 16 << 20

_Opener = Callable[[], IO[bytes]]
_Row = dict[str, Any]


class ChunkReadError(Exception):
    """The bytes at an offset (the only argument) are unavailable. Does not imply corruption."""


def unzip_batches(
    batches: Iterable[pa.RecordBatch],
    members: Sequence[str],
    with_text: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Emit a summary row per archive, plus blocks of whole lines if valid and ``with_text``."""
    rows = (
        {"archive_id": archive_id, "file_name": file_name} | row
        for archive_id, file_name, content in _iter_rows(batches)
        for row in _capture_archive_errors(_read_in_memory(content, members, with_text))
    )
    return _batch_rows(rows, schema)


def unzip_chunks(
    batches: Iterable[pa.RecordBatch],
    members: Sequence[str],
    with_text: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Like ``unzip_batches``, but for chunked archives with the central directory chunks first.

    Chunks are read in a single pass, so the caller must discard any text blocks emitted for an
    archive before its ``damage`` row.
    """
    rows = (
        {"archive_id": archive_id, "file_name": file_name} | row
        for (archive_id, file_name), chunks in groupby(
            _iter_rows(batches), itemgetter(0, 1)
        )
        for row in _capture_archive_errors(
            _read_streaming(_open_streaming_file(chunks), members, with_text)
        )
    )
    return _batch_rows(rows, schema)


def find_directory(last_chunks: pa.Table) -> pa.Table:
    """Use an archive's last chunks to find an offset at or before its central directory."""
    chunks = last_chunks.sort_by("zip_offset")
    start = chunks["zip_offset"][0].as_py()
    try:
        zipfile.ZipFile(
            _StreamingFile((start, b"".join(chunks["zip_bytes"].to_pylist())), iter(()))
        )
    except ChunkReadError as error:
        [start] = error.args
    except MemoryError:
        raise
    except Exception:
        # The same error recurs, and is reported, when the archive is read.
        pass
    return pa.table(
        {"archive_id": chunks["archive_id"][:1], "directory_start": [start]}
    )


class _StreamingFile(io.RawIOBase):
    """A file-like object that buffers its ``tail`` and streams the other chunks in order.

    The tail and each chunk are ``(offset, content)`` pairs.
    """

    def __init__(
        self, tail: tuple[int, bytes], body_chunks: Iterator[tuple[int, bytes]]
    ) -> None:
        self._end = tail
        self._others = body_chunks
        self._current = (0, b"")
        self._size = tail[0] + len(tail[1])
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if offset < 0 and whence == io.SEEK_SET:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        stop = self._size if size < 0 else min(self._position + size, self._size)
        parts = []
        while self._position < stop:
            start, content = self._chunk_at(self._position)
            parts.append(content[self._position - start : stop - start])
            self._position += len(parts[-1])
        return b"".join(parts)

    def _chunk_at(self, position: int) -> tuple[int, bytes]:
        if position >= self._end[0]:
            return self._end
        if position < self._current[0]:
            raise zipfile.BadZipFile("members overlap")
        while position >= self._current[0] + len(self._current[1]):
            try:
                self._current = next(self._others)
            except Exception as error:
                raise ChunkReadError(position) from error
            if position < self._current[0]:
                raise ChunkReadError(position)
        return self._current


def _open_streaming_file(chunks: Iterator[list]) -> _StreamingFile:
    tail_chunks, body_chunks = [], iter(())
    for *_, is_directory, offset, content in chunks:
        if not is_directory:
            body_chunks = chain([(offset, content)], map(itemgetter(-2, -1), chunks))
            break
        tail_chunks.append((offset, content))
    return _StreamingFile(
        (tail_chunks[0][0], b"".join(content for _, content in tail_chunks)),
        body_chunks,
    )


def _read_in_memory(
    content: bytes | None, members: Sequence[str], with_text: bool
) -> Iterator[_Row]:
    if content is None:
        yield {"damage": "no content"}
        return
    requested_members = members if with_text else ()
    openers = {}
    line_counts = {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    entries = [entry for entry in archive.infolist() if not entry.is_dir()]
    # Read every member first to verify its checksum, so a corrupt archive emits no partial output.
    for entry in entries:
        openers[entry.filename] = _make_opener(
            archive, entry, entry.filename in requested_members
        )
        line_counts[entry.filename] = _count_lines(openers[entry.filename])
    yield {
        "n_members": len(entries),
        "n_lines": [line_counts.get(member) for member in members],
    }
    for member in requested_members:
        if member in openers:
            yield from _iter_text_blocks(openers[member], member)


def _read_streaming(
    file: _StreamingFile, members: Sequence[str], with_text: bool
) -> Iterator[_Row]:
    archive, line_counts = zipfile.ZipFile(file), {}
    entries = [entry for entry in archive.infolist() if not entry.is_dir()]
    entries_by_name = {entry.filename: entry for entry in entries}
    requested_entries = [entries_by_name.get(member) for member in members]
    for entry in sorted(entries, key=attrgetter("header_offset")):
        if with_text and entry in requested_entries:
            line_counts[entry] = yield from _iter_text_blocks(
                partial(archive.open, entry), entry.filename
            )
        else:
            line_counts[entry] = _count_lines(partial(archive.open, entry))
    yield {
        "n_members": len(entries),
        "n_lines": [line_counts.get(entry) for entry in requested_entries],
    }


def _capture_archive_errors(rows: Iterator[_Row]) -> Iterator[_Row]:
    try:
        yield from rows
    except (MemoryError, ChunkReadError):
        raise
    except Exception as error:
        # zipfile and its codecs raise many unrelated exception types for corrupt data.
        yield {"damage": f"{type(error).__name__}: {error}"}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _batch_rows(rows: Iterable[_Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row.get("text", ""))
        if n_chars >= _BATCH_CHARACTERS or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _make_opener(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, is_requested: bool
) -> _Opener:
    if not is_requested or entry.file_size > _HELD_BYTES:
        return partial(archive.open, entry)
    with archive.open(entry) as stream:
        return partial(io.BytesIO, stream.read(_HELD_BYTES + 1))


def _count_lines(open_member: _Opener) -> int:
    n_line_feeds, has_unterminated_line = 0, False
    with open_member() as stream:
        while block := stream.read(_BLOCK_BYTES):
            n_line_feeds += block.count(b"\n")
            has_unterminated_line = not block.endswith(b"\n")
    return n_line_feeds + has_unterminated_line


def _iter_text_blocks(open_member: _Opener, member: str) -> Generator[_Row, None, int]:
    """Yield a member's text in blocks of whole lines, and return its line count."""
    n_lines = 0
    with open_member() as stream:
        while block := stream.read(_BLOCK_BYTES) + stream.readline():
            text = block.removesuffix(b"\n").decode("utf-8", "replace")
            yield {"member": member, "first_line_no": n_lines + 1, "text": text}
            n_lines += text.count("\n") + 1
    return n_lines
