"""Bucketed Parquet tables, which later joins can read without a shuffle.

Spark stores bucketing metadata in its catalog, not in the files. Tables are registered here only
while being written or opened, so another session needs just the files, the bucket columns and the
bucket count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelfit.storage import files


class BucketSpec(NamedTuple):
    """The columns a table is bucketed by and its number of buckets."""

    columns: Sequence[str]
    count: int

    def write(self, df: DataFrame, folder: str) -> None:
        """Write one sorted file per bucket to a new directory."""
        writer = df.repartition(self.count, *self.columns).write.format("parquet")
        path = files.to_absolute_path(df.sparkSession, folder)
        with _temp_table_name(df.sparkSession) as table_name:
            writer.bucketBy(self.count, *self.columns).sortBy(*self.columns)
            writer.saveAsTable(table_name, path=path)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a directory as a bucketed table, exposing its partitioning to the query planner."""
        path = (
            files.to_absolute_path(spark, folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self.columns)}) INTO {self.count} BUCKETS
                LOCATION '{path}'"""
            )
            columns = (F.col(f.name).alias(f.name, metadata=f.metadata) for f in schema)
            return spark.table(table_name).select(*columns)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, which keeps its files."""
    table_name = f"reelfit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
