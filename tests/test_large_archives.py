"""Tests for archives too large for a single row, on a file system that only Spark can access."""

import zipfile
from random import Random

import pytest

from reelfit.plans import ingestion
from reelfit.sources.archives import INLINE_BYTES_SETTING, Members
from reelfit.sources.chunks import read_chunks
from reelfit.storage import files
from reelfit.storage.bundles import find_bundle, load_bundle
from tests.support import configured, rows_of, build_zip

LINES = "".join(
    f"{i}::{i % 7}::3::{Random(i).randrange(10**9)}\n" for i in range(30_000)
)
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "150k",
    "spark.sql.files.openCostInBytes": "1",
}


def test_chunks_reassemble_to_original_bytes(spark, tmp_path, mounted):
    random_bytes = Random(0).randbytes(400_000)
    contents = [
        random_bytes,
        random_bytes + b"\n",
        b"\xef\xbb\xbf" + random_bytes,
        b"\xef\xbb\xbfa\n",
        b"\n" * 200_000,
    ]
    contents += [b"\r\r\n\xff", bytes(400_000)]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.bin").write_bytes(content)
    with configured(spark, SMALL_SPLIT_CONF):
        chunks = sorted(read_chunks(spark, mounted, "*.bin").collect())
    reassembled = {}
    for uri, _, offset, content in chunks:
        assert offset == len(reassembled.setdefault(uri, bytearray()))
        reassembled[uri] += content
    assert list(reassembled.values()) == contents and len(chunks) > 4 * len(contents)


def test_chunked_import_matches_inline_import(spark, tmp_path, mounted):
    members = {Members.ratings: LINES, Members.movies: "1::A (2000)::War"}
    uncompressed_zip = build_zip(members, zipfile.ZIP_STORED)
    padded_members = {f"padding/{i:060}": "" for i in range(2000)} | {
        Members.ratings: "1::1::1::1\nx"
    }
    # The corrupt archives are synthetic test data.
    archives = {
        "deflated 100%.zip": build_zip(
            {Members.movies: "2::B (2001)::", Members.ratings: LINES}
        ),
        "stored.ZIP": uncompressed_zip,
        "long directory.zip": build_zip(padded_members),
        "bad checksum.zip": uncompressed_zip.replace(b"(2000)", b"(2001)"),
        "cut off.zip": uncompressed_zip[:-30],
        "one byte.zip": b"P",
    }
    (tmp_path / "in").mkdir()
    for name, content in archives.items():
        (tmp_path / "in" / name).write_bytes(content)

    def run_import(inline_limit: int) -> list:
        with configured(
            spark, {INLINE_BYTES_SETTING: str(inline_limit), **SMALL_SPLIT_CONF}
        ):
            ingestion.archive_import(spark, f"{mounted}/in", f"{mounted}/out")
            checks_df = ingestion.archive_check(spark, f"{mounted}/in")
            return list(
                map(
                    rows_of, [*load_bundle(spark, f"{mounted}/out").values(), checks_df]
                )
            )

    ratings, _, quarantine, _ = chunked_result = run_import(0)
    assert chunked_result == run_import(1 << 30) and len(ratings) == 60_001
    reasons = {row[1]: row[-1] for row in quarantine if "damaged" in row[-1]}
    assert list(reasons) == ["bad checksum.zip", "cut off.zip", "one byte.zip"]
    assert "CRC" in reasons["bad checksum.zip"]


@pytest.mark.parametrize("is_mounted, limit", [(False, 1 << 30), (True, 0)])
def test_zero_byte_file_is_quarantined(spark, tmp_path, mounted, is_mounted, limit):
    # The empty files simulate failed uploads.
    valid_zip = build_zip(
        {Members.ratings: "1::1::3::1", Members.movies: "1::A (2000)::War"}
    )
    (tmp_path / "in").mkdir()
    for name, content in {
        "a é+5%.zip": b"",
        "b é+5%.zip": valid_zip,
        "c.ZIP": b"",
        "d": b"",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)
    base_dir = mounted if is_mounted else str(tmp_path)
    with configured(spark, {INLINE_BYTES_SETTING: str(limit)}):
        assert (
            ingestion.archive_import(spark, f"{base_dir}/in", f"{base_dir}/out").count()
            == 1
        )
    quarantine = rows_of(load_bundle(spark, f"{base_dir}/out")["quarantine"])
    assert [tuple(row[:2]) for row in quarantine] == [(1, "a é+5%.zip"), (3, "c.ZIP")]
    assert all("damaged" in row[-1] for row in quarantine)


def test_single_empty_archive_is_reported_as_unreadable_not_missing(spark, tmp_path):
    (tmp_path / "only.zip").touch()
    checks_df = ingestion.archive_check(spark, str(tmp_path))
    assert checks_df.collect() == [(1, False, False, None, None, None)]


@pytest.mark.parametrize("limit", [0, 1 << 30])
def test_read_error_fails_the_job(spark, tmp_path, limit):
    # The archive is valid, but Hadoop's checksums belong to a different file, so reads raise.
    path = tmp_path / "in" / "sound.zip"
    content = build_zip({Members.ratings: LINES})
    files.overwrite_text(spark, str(path), "x" * len(content))
    path.write_bytes(content)
    ignore_corrupt_conf = {
        INLINE_BYTES_SETTING: str(limit),
        "spark.sql.files.ignoreCorruptFiles": "true",
    }
    with configured(spark, ignore_corrupt_conf), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        ingestion.archive_import(spark, str(path.parent), str(tmp_path / "out"))
    assert find_bundle(spark, str(tmp_path / "out")) is None
