"""Tests that buffered and streamed ZIP members produce the same rows."""

import io
import zipfile

import pyarrow as pa
import pytest

from reelfit.sources import unzip

SCHEMA = pa.schema(
    {"damage": pa.string(), "n_lines": pa.list_(pa.int64()), "text": pa.string()}
)


def build_zip(**members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def run_unzip_batches(content: bytes, *members: str) -> list[dict]:
    batch = pa.record_batch({"id": [1], "name": ["a.zip"], "content": [content]})
    return pa.Table.from_batches(
        unzip.unzip_batches([batch], members, True, SCHEMA)
    ).to_pylist()


@pytest.mark.parametrize("held_bytes, n_reads", [(7, 1), (6, 2)])
def test_only_large_requested_members_are_decompressed_twice(
    monkeypatch, held_bytes, n_reads
):
    content = build_zip(lines="one\ntwo", empty="", other="unused")
    opened, original_open = [], zipfile.ZipFile.open

    def spy_open(archive, entry):
        opened.append(entry.filename)
        return original_open(archive, entry)

    monkeypatch.setattr(unzip, "_HELD_BYTES", held_bytes)
    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    summary, block = run_unzip_batches(content, "lines", "empty", "missing")
    assert (summary["n_lines"], block["text"]) == ([2, 0, None], "one\ntwo")
    assert sorted(opened) == ["empty", *["lines"] * n_reads, "other"]


@pytest.mark.parametrize("held_bytes", [100, 7, 0])
def test_checksum_mismatch_yields_no_lines(monkeypatch, held_bytes):
    monkeypatch.setattr(unzip, "_HELD_BYTES", held_bytes)
    # The corruption is synthetic, injected for this test.
    content = build_zip(sound="fine", lines="one\ntwo").replace(b"two", b"ten")
    [row] = run_unzip_batches(content, "sound", "lines")
    assert "CRC" in row["damage"]


def split_archive_into_chunks(content: bytes, size: int) -> list[pa.RecordBatch]:
    """Split an archive into chunks in the order a task receives them: central directory first."""
    offsets = range(0, len(content), size)
    payloads = [content[offset : offset + size] for offset in offsets]
    chunks = pa.table(
        {
            "archive_id": [1] * len(payloads),
            "zip_offset": offsets,
            "zip_bytes": payloads,
        }
    )
    directory_start = unzip.find_directory(chunks[-100 // size :])["directory_start"][
        0
    ].as_py()
    rows = [
        (1, "a.zip", offset + len(payload) > directory_start, offset, payload)
        for offset, payload in zip(offsets, payloads)
    ]
    sorted_rows = sorted(rows, key=lambda row: not row[2])
    return [
        pa.record_batch([[value] for value in row], list("abcde"))
        for row in sorted_rows
    ]


def run_unzip_chunks(chunks, *members: str) -> list[dict]:
    return pa.Table.from_batches(
        unzip.unzip_chunks(chunks, members, True, SCHEMA)
    ).to_pylist()


@pytest.mark.filterwarnings("ignore:Duplicate name")
@pytest.mark.parametrize("size", [1, 7, 5000])
@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_chunked_read_matches_whole_archive_read(size, method):
    buffer = io.BytesIO(b"a program that unpacks the rest")
    entries = [
        ("b", "old"),
        ("dir/", ""),
        ("a", "1\n2\r\n\n"),
        ("b", "x\ny"),
        ("c", ""),
    ]
    with zipfile.ZipFile(buffer, "a", method) as archive:
        for name, text in entries:
            archive.writestr(name, text)
    members = ("a", "b", "c", "missing")
    expected = run_unzip_batches(buffer.getvalue(), *members)
    assert expected[0]["n_lines"] == [3, 2, 0, None]
    assert run_unzip_chunks(
        split_archive_into_chunks(buffer.getvalue(), size), *members
    ) == [*expected[1:], expected[0]]


def test_chunked_and_whole_archive_reads_agree_on_corruption_at_any_offset():
    valid_zip = build_zip(lines="one\ntwo", other="unused")
    # The corruption is synthetic, injected for this test.
    for offset in range(len(valid_zip)):
        for content in (
            valid_zip[: offset + 1],
            valid_zip[:offset] + b"\xa5" + valid_zip[offset + 1 :],
        ):
            expected, *_ = run_unzip_batches(content, "lines")
            *_, summary = run_unzip_chunks(
                split_archive_into_chunks(content, 16), "lines"
            )
            assert summary["n_lines"] == expected["n_lines"]


def test_missing_chunks_raise_read_error_instead_of_reporting_corruption():
    chunks = split_archive_into_chunks(build_zip(lines="one\ntwo" * 100), 16)

    def yield_chunks_then_fail():
        yield from chunks[:-9]
        raise ConnectionResetError

    for source in (yield_chunks_then_fail(), chunks[:-9], chunks[:-9] + chunks[-8:]):
        with pytest.raises(unzip.ChunkReadError):
            run_unzip_chunks(source, "lines")
