"""Helpers for embedding settings and fitted values in a query plan as literals."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def typed_literal(value: Any, data_type: str) -> Column:
    """Build an array or struct literal of the given type from Python lists and dicts."""
    return F.from_json(F.lit(json.dumps(value, default=_to_json_string)), data_type)


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return F.lit(value).cast("double")


def create_literal_df(
    spark: SparkSession, records: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records inlined in the query plan."""
    rows = typed_literal(list(records), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that evaluating it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _to_json_string(value: Any) -> str:
    """Serialize bytes, datetimes and decimals in the format Spark's JSON parser expects."""
    return (
        base64.b64encode(value).decode()
        if isinstance(value, bytes | bytearray)
        else str(value)
    )
