"""Helpers for building small inputs and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tiffin import catalog
from tiffin.operators.ordered import MIN_SLICE_ROWS

Payload = dict | bytes | None

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Plan small inputs like large ones: slice groups, disable partition coalescing and auto-broadcast.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at_minute(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after BASE_TIME."""
    return BASE_TIME + timedelta(minutes=minutes)


def make_df(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def events(spark: SparkSession, topic: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of events using the topic's schema."""
    return make_df(spark, catalog.get_schema(topic), rows)


def write_table(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    """Write one Parquet file without Spark."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def make_message(
    topic: str,
    offset: int,
    payload: Payload,
    sent: datetime = BASE_TIME,
    partition: int = 0,
) -> dict:
    """Build a message log row, serializing dict payloads as JSON."""
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=datetime.isoformat).encode()
    return dict(
        zip(
            catalog.MESSAGE_SCHEMA.names,
            (topic, partition, offset, sent, None, payload),
        )
    )


class MessageLogFixture:
    """A directory-backed message log that tests append to one file at a time."""

    def __init__(self, path: Path):
        path.mkdir()
        self.path = path
        self._offset = 0

    def deliver(
        self, topic: str, *payloads: Payload, sent: datetime = BASE_TIME
    ) -> None:
        """Append messages at the next offsets."""
        rows = [
            make_message(topic, self._offset + n, payload, sent)
            for n, payload in enumerate(payloads)
        ]
        self._offset += len(rows)
        self.add(rows)

    def add(self, rows: Sequence[dict]) -> None:
        """Append raw log rows atomically by writing a hidden file and then renaming it."""
        name = f"{uuid.uuid4().hex}.parquet"
        write_table(self.path / f".{name}", catalog.MESSAGE_SCHEMA, rows)
        (self.path / f".{name}").rename(self.path / name)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [cell.astimezone(UTC) if isinstance(cell, datetime) else cell for cell in cells]
        for cells in map(pa.ChunkedArray.to_pylist, table.columns)
    ]
    return list(zip(*columns))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_cell, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _approx_cell(cell):
    if isinstance(cell, float):
        return pytest.approx(cell, rel=1e-9, abs=1e-12, nan_ok=True)
    return cell


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    floats = [(math.isnan(cell), cell) for cell in row if isinstance(cell, float)]
    return non_floats, [(is_nan, 0.0 if is_nan else cell) for is_nan, cell in floats]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))


def data_files(path: Path | str) -> set[Path]:
    """Recursively find the part files under a directory."""
    return set(Path(path).rglob("part-*"))


def get_final_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def undo_commit(log_dir: Path) -> None:
    """Delete the latest commit log entry to simulate a crash just before the commit."""
    latest_id = max(
        int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
    )
    for entry in log_dir.iterdir():
        if entry.name.lstrip(".").partition(".")[0] == str(latest_id):
            entry.unlink()


def compute_kernel_density(values: np.ndarray) -> np.ndarray:
    """Evaluate a Gaussian KDE (Scott's rule) at 200 evenly spaced points from min to max."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), values.max(), 200)[:, None] - values) / bandwidth
    return np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(math.tau))
