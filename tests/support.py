"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecastframe.sources import folders

KEY = ["key"]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Fail the job at its ``number``-th commit, after the data is written but before it is visible."""
    create_marker = folders.create_marker
    call_counter = count(1)

    def create_marker_or_fail(spark: SparkSession, path: str) -> None:
        if next(call_counter) == number:
            raise SimulatedJobFailure
        create_marker(spark, path)

    with mock.patch.object(folders, "create_marker", create_marker_or_fail):
        yield


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_slots_df(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Create a DataFrame with one row per slot of each named series, starting at position 0."""
    rows = [
        (key, *slot) for key, values in series.items() for slot in enumerate(values)
    ]
    return make_df(spark, rows, "key STRING, pos INT, value DOUBLE")


def make_series_df(
    spark: SparkSession, **series: Sequence[float | None] | None
) -> DataFrame:
    """Create a DataFrame with one array-valued row per named series, starting at position 0."""
    rows = [
        (key, 0, None if values is None else list(values))
        for key, values in series.items()
    ]
    return make_df(spark, rows, "key STRING, first_pos INT, vals ARRAY<DOUBLE>")


def column(df: DataFrame, name: str, order_by: str = "pos") -> list:
    """Collect a column into a list, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def index_by_key(df: DataFrame, key: str = "key") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def group_by_key(df: DataFrame, key: str, order_by: str) -> dict[object, list]:
    """Collect rows grouped by ``key``, with each group sorted by ``order_by``."""
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return dict(groups)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of an Arrow table or DataFrame as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(values.to_pylist() for values in table.columns)))


def close(actual: object, expected: object, tolerance: float = 1e-7) -> bool:
    """Compare recursively, using a float tolerance that is relative above 1 and absolute below."""
    if isinstance(expected, Mapping):
        return actual.keys() == expected.keys() and all(
            close(actual[key], value, tolerance) for key, value in expected.items()
        )
    if hasattr(expected, "__len__") and not isinstance(expected, str):
        same_length = actual is not None and len(actual) == len(expected)
        return same_length and all(
            close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same column names and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_row_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or close(
            row, expected_row
        ), f"{row} != {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]
