"""Tests for saving, overwriting and loading bundles, and for resuming from cached stages."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelfit.concurrency import map_concurrently
from reelfit.functions.literals import create_small_df
from reelfit.storage import files
from reelfit.storage.bundles import BundleError, find_bundle, load_bundle, save_bundle
from reelfit.storage.scratch import frees_scratch, materialize, get_checkpoint_dir
from reelfit.storage.stages import StageCache
from tests.support import assert_rows_equal


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "not" / "there" / "yet")


def test_round_trip_preserves_types_nulls_and_empty_tables(spark, location):
    rows = [(1, "", datetime(1970, 1, 1)), (None, "é 🎬", None), (3, None, None)]
    df = create_small_df(spark, rows, "number int, text string, time timestamp_ntz")
    save_bundle(spark, location, {"full": df, "empty": df.limit(0)}, notes={"mu": 0.1})
    restored = load_bundle(spark, location)
    assert list(restored) == ["full", "empty"]
    assert restored.notes == {"mu": 0.1}
    assert restored["full"].dtypes == restored["empty"].dtypes == df.dtypes
    assert_rows_equal(restored["full"], rows)
    assert restored["empty"].isEmpty()


def test_save_overwrites_entire_bundle(spark, location):
    previous = save_bundle(
        spark, location, {"kept": spark.range(2), "dropped": spark.range(2)}
    )
    save_bundle(spark, location, {"kept": previous["kept"].selectExpr("id + 10")})
    restored = load_bundle(spark, location)
    assert list(restored) == ["kept"]
    assert_rows_equal(restored["kept"], [(10,), (11,)])
    assert [path.name for path in Path(location).glob("[!_.]*")] == [restored.version]
    assert not list(Path(location).rglob("dropped"))


def test_failed_save_preserves_previous_version(spark, location):
    save_bundle(spark, location, {"first": spark.range(1)})
    failing_df = spark.range(1).filter(F.raise_error("stopped").isNull())
    with pytest.raises(PySparkException, match="stopped"):
        save_bundle(spark, location, {"first": spark.range(5), "second": failing_df})
    assert_rows_equal(load_bundle(spark, location)["first"], [(0,)])
    save_bundle(spark, location, {"first": spark.range(7, 8)})
    assert_rows_equal(load_bundle(spark, location)["first"], [(7,)])


def test_load_rejects_missing_and_uncommitted_bundles(spark, location):
    def fail_validation(bundle):
        raise ValueError(f"{bundle['rows'].count()} rows")

    with pytest.raises(BundleError):
        load_bundle(spark, location)
    with pytest.raises(ValueError, match="3 rows"):
        save_bundle(spark, location, {"rows": spark.range(3)}, check=fail_validation)
    assert find_bundle(spark, location) is None
    with pytest.raises(BundleError):
        load_bundle(spark, location)


def test_load_rejects_bundle_with_truncated_file(spark, tmp_path):
    save_bundle(spark, str(tmp_path), {"rows": spark.range(3)})
    next(tmp_path.rglob("part-*")).write_bytes(b"")
    with pytest.raises(BundleError, match="rows"):
        load_bundle(spark, str(tmp_path))


def test_append_preserves_existing_rows_and_validates_columns(spark, location):
    saved = save_bundle(
        spark, location, {"rows": spark.range(1), "other": spark.range(1)}
    )
    with pytest.raises(ValueError, match="columns"):
        save_bundle(
            spark, location, {"rows": spark.range(1).toDF("x")}, append_to=saved
        )
    save_bundle(spark, location, {"rows": spark.range(2)}, append_to=saved)
    restored = load_bundle(spark, location)
    assert_rows_equal(restored["rows"], [(0,), (0,), (1,)])
    assert_rows_equal(restored["other"], [(0,)])


def test_rejects_path_traversal_in_table_name(spark, location):
    with pytest.raises(ValueError):
        save_bundle(spark, location, {"../elsewhere": spark.range(1)})


def test_stage_is_recomputed_only_when_input_or_settings_change(
    spark, tmp_path, location
):
    input_path = tmp_path / "input.txt"
    build_calls = []

    def build():
        build_calls.append(None)
        return {"rows": spark.range(len(build_calls))}

    def run_stage(settings) -> int:
        stage_cache = StageCache.reading(spark, location, [str(input_path)])
        return stage_cache.run("stage", build, settings)["rows"].count()

    input_path.write_text("one")
    assert [run_stage("a"), run_stage("a"), run_stage("b")] == [1, 1, 2]
    input_path.write_text("another")
    assert [run_stage("b"), run_stage("b")] == [3, 3]


def test_only_directories_created_by_this_run_can_be_deleted(spark, tmp_path, location):
    with pytest.raises(FileExistsError):
        files.OwnedDirectory(spark, str(tmp_path))
    old_bundle = save_bundle(
        spark, str(tmp_path / "elsewhere"), {"rows": spark.range(1)}
    )
    shutil.copytree(old_bundle.location, location)
    assert load_bundle(spark, location).own_folder is None
    new_bundle = save_bundle(spark, location, {"rows": spark.range(2)})
    version_dirs = {path.name for path in Path(location).glob("[!_.]*")}
    assert version_dirs == {old_bundle.version, new_bundle.version}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_job_cleans_up_scratch_files_from_its_threads_but_keeps_result(spark):
    scratch_paths = []

    @frees_scratch
    def job(session, sizes):
        dfs = map_concurrently(
            session, lambda size: materialize(session.range(size)), sizes
        )
        scratch_paths.extend(path for df in dfs for path in df.inputFiles())
        return dfs[0].union(dfs[1]).agg(F.count("*"))

    existing_df = materialize(spark.range(4))
    assert_rows_equal(job(spark, [2, 3]), [(5,)])
    assert scratch_paths and not any(
        files.exists(spark, path) for path in scratch_paths
    )
    assert existing_df.count() == 4
