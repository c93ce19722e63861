"""Read tables from a data directory using their declared schemas."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from meteospark.errors import MissingInputError, SchemaError
from meteospark.execution import map_concurrently
from meteospark.functions.values import nan_to_null
from meteospark.sources import files
from meteospark.sources.csv_files import read_csv, stream_csv
from meteospark.sources.schemas import Table

_FORMATS = ("parquet", "csv")
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 256 * 1024


def find_table_path(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Return the table's path in ``data_dir``, or None if it does not exist."""
    names = (
        f"{name}.{suffix}"
        for name in (table.name, *table.other_names)
        for suffix in _FORMATS
    )
    return next(
        (
            path
            for name in names
            if files.exists(spark, path := files.join_path(data_dir, name))
        ),
        None,
    )


def find_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[str]:
    """Return the path of each table, or raise ``MissingInputError`` listing all missing tables."""
    paths = [find_table_path(spark, data_dir, table) for table in tables]
    missing_tables = [table.name for table, path in zip(tables, paths) if path is None]
    if missing_tables:
        raise MissingInputError(
            f"No Parquet or CSV input in {data_dir} for: {', '.join(missing_tables)}"
        )
    return paths


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``SchemaError`` if any required columns are missing from ``df``, listing all of them."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise SchemaError(
            f"{source_name} lacks the columns: {', '.join(missing_columns)}"
        )


def scan_table(
    spark: SparkSession,
    path: str,
    table: Table,
    stream_reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read all columns at ``path`` in stored order, applying the types declared by ``table``.

    Returns a streaming DataFrame if ``stream_reader`` is given.
    """
    if path.endswith(".csv"):
        df = (
            stream_csv(spark, stream_reader, path, table)
            if stream_reader
            else read_csv(spark, path, table)
        )
    else:
        stored_schema = spark.read.parquet(path).schema
        fields = [
            StructField(field.name, table.columns.get(field.name, field.dataType))
            for field in stored_schema
        ]
        df = (stream_reader or spark.read).schema(StructType(fields)).parquet(path)
    stored_id = table.stored_id(df.columns)
    return (
        df.withColumnRenamed(stored_id, table.id_column)
        if stored_id in table.other_ids
        else df
    )


def read_as_stored(
    spark: SparkSession, data_dir: str, table: Table, spread: bool = False
) -> DataFrame:
    """Read all stored columns of a table, converting NaN to null.

    Set ``spread`` for jobs with expensive per-row work. It repartitions the table if there are too
    few files and row groups to use the available cores, and has no effect on large tables.
    """
    [path] = find_tables(spark, data_dir, table)
    df = scan_table(spark, path, table)
    if spread and (num_partitions := _small_table_partition_count(spark, path)) > 1:
        df = df.repartition(num_partitions)
    return nan_to_null(df)


def read_table(
    spark: SparkSession, data_dir: str, table: Table, spread: bool = False
) -> DataFrame:
    """Read only the declared columns of a table. Raises if the table or any column is missing."""
    df = read_as_stored(spark, data_dir, table, spread)
    require_columns(df, table.columns, table.name)
    return df if df.columns == list(table.columns) else df.selectExpr(*table.columns)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, or raise ``MissingInputError`` listing all missing tables."""
    find_tables(spark, data_dir, *tables)
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def _small_table_partition_count(spark: SparkSession, path: str) -> int:
    cores = spark.sparkContext.defaultParallelism
    file_count, size_bytes = files.get_file_count_and_size(spark, path)
    if max(file_count, size_bytes / _ROW_GROUP_BYTES) >= cores / 2:
        return 0
    return min(cores, math.floor(size_bytes / _MIN_TASK_BYTES))
