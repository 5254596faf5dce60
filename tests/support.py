"""Helpers for comparing results and building small test datasets."""

from __future__ import annotations

import io
import math
import os
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.genres import STANDARD_GENRES
from reelfit.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_test_data_dir(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_rows(
    folder: Path, table_name: str, rows: Iterable[Sequence], text_ids: bool = False
) -> None:
    """Append rows to a table in ``folder`` as a new Parquet part file."""
    ddl = SCHEMAS[table_name]
    if text_ids:
        ddl = ddl.replace("row_id bigint", "row_id string")
    fields = [field.split() for field in ddl.split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)


def write_tables(
    folder: Path, text_ids: bool = False, **tables: Iterable[Sequence]
) -> str:
    """Write all input tables to ``folder`` and return its path.

    ``genre_list`` defaults to the standard genres; other omitted tables are written empty.
    """
    tables.setdefault(
        "genre_list", [(g, i) for i, g in enumerate(STANDARD_GENRES.labels, 1)]
    )
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []), text_ids)
    return str(folder)


def build_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted in an order that is robust to floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with an absolute tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    """Assert that a job's column names, types and rows match its reference SQL query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(folder, sql)
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual_table, expected_table)
    )
    assert columns == expected_columns, f"{columns} instead of {expected_columns}"
    assert_rows_equal(actual_table, rows_of(expected_table))


def iter_plan_nodes(df: DataFrame) -> Iterator[tuple[str, Any, list[str]]]:
    """Run a query and yield ``(name, node, ancestor names)`` for each node of its executed plan."""

    def walk(node: Any, ancestors: list[str]) -> Iterator[tuple[str, Any, list[str]]]:
        name = node.nodeName().strip()
        yield name, node, ancestors
        children = [node.children().apply(i) for i in range(node.children().size())]
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            children = [
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            ]
        for child in children:
            yield from walk(child, [name, *ancestors])

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan(), [])


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""
    exchanges = (node for name, node, _ in iter_plan_nodes(df) if name == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


@contextmanager
def counting_bytes(spark: SparkSession) -> Iterator[Counter]:
    """Measure shuffle write bytes (``shuffled``) and task result bytes (``to_driver``).

    The counter covers jobs run inside the ``with`` block and is populated on exit.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    byte_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield byte_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(status_store.lastStageAttempt, stage_ids):
        byte_counts.update(
            shuffled=stage.shuffleWriteBytes(), to_driver=stage.resultSize()
        )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 7) if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=0, abs_tol=tolerance) or (a != a and b != b)
    return a == b
