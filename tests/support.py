"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meteospark import settings
from meteospark.catalog import get_reference_queries
from meteospark.sources.schemas import Table

# Force small test tables through the code paths for skewed groups and lookups too large to broadcast.
LARGE_SCALE_CONF = {
    settings.MAX_GROUP_ROWS.key: 12,
    settings.MAX_BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_table(
    data_dir: Path, table: Table, rows: Iterable[Mapping], part: str | None = None
) -> None:
    """Write rows as a single Parquet file or as a ``part`` file in the table directory; missing fields are null."""
    path = data_dir / f"{table.name}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def read_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    exact_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return [
        exact_key,
        [
            (value is None, f"{(value or 0.0):.6e}")
            for value in row
            if isinstance(value, float | None)
        ],
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = actual.column_names
    assert (
        columns == expected.column_names
    ), f"the columns {columns} instead of {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sorted_rows = (
        sorted(zip(*(table[c].to_pylist() for c in columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        diffs = {
            c: (a, b)
            for c, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(a, b, tolerance)
        }
        assert not diffs, f"(actual, expected) {diffs} in the row {actual_row[:4]}"


def assert_matches_sql(
    result_df: DataFrame, job_name: str, data_dir: Path | str
) -> None:
    assert_same_rows(result_df, run_sql(data_dir, get_reference_queries()[job_name]))


@contextmanager
def spark_settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def spy_on_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Wrap a function in a pass-through spy and return the list that records each call's arguments."""
    original_func, calls = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original_func(*args)
    )
    return calls
