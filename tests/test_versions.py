"""Tests for bundle versioning with concurrent writers and long version histories."""

from pathlib import Path
from threading import Barrier

import pytest

from reelfit.concurrency import map_concurrently
from reelfit.storage import files, versions
from reelfit.storage.bundles import BundleError, load_bundle, save_bundle
from reelfit.storage.versions import VersionStore
from tests.support import assert_rows_equal


def save_note(spark, folder: Path, number: int):
    return save_bundle(
        spark, str(folder), {}, notes={"number": number}, keep_superseded=True
    )


def test_concurrent_writers_claim_unique_versions(spark, tmp_path):
    start_barrier = Barrier(8)

    def claim_versions(_) -> list[str]:
        start_barrier.wait()
        return [VersionStore(spark, str(tmp_path)).claim() for _ in range(5)]

    claimed = sum(map_concurrently(spark, claim_versions, range(8)), [])
    assert sorted(claimed) == [f"v{number:06d}" for number in range(1, 41)]


def test_concurrent_saves_are_isolated_and_highest_version_wins(spark, tmp_path):
    commit_barrier = Barrier(6)

    def save(writer_id: int):
        tables = dict.fromkeys(
            ("first", "second"), spark.range(writer_id, writer_id + 1, 1, 1)
        )
        options = {
            "notes": {"writer": writer_id},
            "check": lambda _: commit_barrier.wait(),
        }
        return save_bundle(spark, str(tmp_path), tables, **options)

    latest_version = max(
        saved.version for saved in map_concurrently(spark, save, range(6))
    )
    loaded = load_bundle(spark, str(tmp_path))
    assert loaded.version == latest_version == "v000006"
    for table in loaded.values():
        assert_rows_equal(table, [(loaded.notes["writer"],)])


def test_slow_save_does_not_supersede_or_delete_newer_version(spark, tmp_path):
    save_bundle(spark, str(tmp_path), {}, check=lambda _: save_note(spark, tmp_path, 2))
    assert load_bundle(spark, str(tmp_path)).notes == {"number": 2}


def test_rejects_conflicting_append_to_prevent_lost_updates(spark, tmp_path):
    base = save_bundle(spark, str(tmp_path), {"rows": spark.range(1)})

    def append(number: int, check=None):
        tables = {"rows": spark.range(number, number + 1)}
        return save_bundle(spark, str(tmp_path), tables, append_to=base, check=check)

    with pytest.raises(BundleError, match="changed"):
        append(1, check=lambda _: append(2))
    with pytest.raises(BundleError, match="changed"):
        append(3)
    assert_rows_equal(load_bundle(spark, str(tmp_path))["rows"], [(0,), (2,)])


def test_load_and_save_cost_is_independent_of_version_count(
    spark, tmp_path, monkeypatch
):
    resolve_calls = []
    original_resolve = files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda *args: resolve_calls.append(args) or original_resolve(*args),
    )
    save_note(spark, tmp_path, 0)
    monkeypatch.setattr(files, "list_names", None)
    call_counts = set()
    for number in range(1, 20):
        resolve_calls.clear()
        save_note(spark, tmp_path, number)
        assert load_bundle(spark, str(tmp_path)).notes == {"number": number}
        call_counts.add(len(resolve_calls))
    assert len(call_counts) == 1 and len(list(tmp_path.glob("v*"))) == 20


@pytest.mark.parametrize("pointer", ["v000001\n", "v0000", "", "damaged"])
def test_recovers_from_stale_or_corrupt_version_pointer(spark, tmp_path, pointer):
    for number in (1, 2, 3):
        save_note(spark, tmp_path, number)
    if pointer == "damaged":
        # Write the pointer directly so that its checksum file no longer matches.
        (tmp_path / "_current").write_text("v000002\n")
    else:
        files.overwrite_text(spark, str(tmp_path / "_current"), pointer)
    uncommitted_version = VersionStore(spark, str(tmp_path)).claim()
    assert uncommitted_version == "v000004" and load_bundle(
        spark, str(tmp_path)
    ).notes == {"number": 3}
    assert save_note(spark, tmp_path, 5).version == "v000005"
    assert (tmp_path / "_current").read_text() == "v000005\n"


def test_long_running_job_releases_only_its_own_old_claims(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_KEPT_CLAIMS", 2)
    (tmp_path / "_claims").mkdir()
    (tmp_path / "_claims" / "v000001").write_text("an earlier run's")
    for number in range(4):
        save_note(spark, tmp_path, number)
    claims = sorted(path.name for path in (tmp_path / "_claims").iterdir())
    assert claims == ["v000001", "v000004", "v000005"]
