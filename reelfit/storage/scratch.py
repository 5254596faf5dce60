"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelfit.storage import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch_space", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelfit-"))
    return context.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/reelfit/{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> files.OwnedDirectory:
    """Create a directory that is deleted with the enclosing ``scratch_space``, or else at exit."""
    if scratch_root := _current_scratch_space.get():
        return files.OwnedDirectory(
            spark, f"{scratch_root}/{prefix}-{uuid.uuid4().hex}"
        )
    scratch_dir = files.OwnedDirectory(spark, generate_scratch_path(spark, prefix))
    scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Later reads benefit from column pruning. The files are deleted when the enclosing
    ``scratch_space`` exits, or at application exit if there is none.
    """
    return _write_and_reload(df, _current_scratch_space.get(), compression)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Create a directory for data materialized inside the ``with`` block and delete it on exit."""
    scratch_dir = files.OwnedDirectory(spark, generate_scratch_path(spark, "scratch"))
    token = _current_scratch_space.set(scratch_dir.path)
    try:
        yield scratch_dir.path
    finally:
        _current_scratch_space.reset(token)
        scratch_dir.remove()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to run in its own ``scratch_space``.

    The function's first argument must be a SparkSession or a DataFrame. A result that reads from
    the scratch space is materialized outside it before cleanup.
    """

    @wraps(job)
    def wrapper(
        source: SparkSession | DataFrame, *args: Any, **kwargs: Any
    ) -> DataFrame:
        outer_root = _current_scratch_space.get()
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        with scratch_space(spark) as scratch_root:
            result_df = job(source, *args, **kwargs)
            dir_name = scratch_root.rpartition("/")[2]
            depends_on_scratch = any(
                dir_name in path for path in result_df.inputFiles()
            )
            return (
                _write_and_reload(result_df, outer_root)
                if depends_on_scratch
                else result_df
            )

    return wrapper


def _write_and_reload(
    df: DataFrame, scratch_root: str | None, compression: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    if scratch_root is None:
        scratch_dir = files.OwnedDirectory(
            spark, generate_scratch_path(spark, "scratch")
        )
        scratch_dir.remove_at_exit()
        scratch_root = scratch_dir.path
    table_path = f"{scratch_root}/{uuid.uuid4().hex}"
    df.write.parquet(table_path, compression=compression)
    return spark.read.schema(df.schema).parquet(table_path)
