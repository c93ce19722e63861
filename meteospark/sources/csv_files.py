"""Read and write CSV tables with headers, and read incoming files as raw lines."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from meteospark.execution import materialize
from meteospark.functions.values import quoted
from meteospark.operators.ordering import (
    PRECEDING_WEIGHT,
    POSITION,
    number_rows,
    with_running_total,
)
from meteospark.sources.schemas import AIR_QUALITY_HEADERS, TEXT, Table, csv_header

# Multiline CSV files are not splittable, so each is kept small enough for a single task.
ROWS_PER_FILE = 500_000

_DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through ``read_csv``."""
    return (
        df.toDF(*map(csv_header, df.columns))
        .write.format("csv")
        .options(
            **_DIALECT_OPTIONS,
            lineSep="\n",
            emptyValue="",
            timestampNTZFormat=_TIME_FORMAT,
        )
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file``, ``_block`` and ``_read_order``, which together sort the rows in file order."""
    position_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_read_order": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(position_columns))


def _resolve_schema(
    spark: SparkSession, path: str, table: Table
) -> tuple[StructType, list[str]]:
    """Return a schema of the CSV headers with their declared types, and the matching table column names."""
    headers = spark.read.options(**_STRICT_READ_OPTIONS).csv(path).columns
    header_to_column = {header: name for name, header in AIR_QUALITY_HEADERS.items()}
    column_names = [header_to_column.get(header, header) for header in headers]
    fields = [
        StructField(header, table.columns.get(name, TEXT))
        for header, name in zip(headers, column_names)
    ]
    return StructType(fields), column_names


def stream_csv(
    spark: SparkSession, reader: DataStreamReader, path: str, table: Table
) -> DataFrame:
    """Stream CSV files with the same parsing rules as ``read_csv``, but without generating row IDs."""
    schema, column_names = _resolve_schema(spark, path, table)
    return (
        reader.schema(schema)
        .options(**_STRICT_READ_OPTIONS)
        .csv(path)
        .toDF(*column_names)
    )


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files with a common header, using the types declared by ``table``.

    Columns keep their file order and take the table's names; undeclared columns are read as strings. A header
    or type mismatch fails the read. If the files lack the table's ID column, row positions are used as IDs,
    so predictors and labels stored in separate files are matched by row order.
    Large files are read in parallel unless a quoted field spans multiple lines.
    """
    schema, column_names = _resolve_schema(spark, path, table)
    unbalanced_quotes_df = spark.read.text(path).filter(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    )
    df = (
        spark.read.schema(schema)
        .options(**_STRICT_READ_OPTIONS)
        .option("multiLine", not unbalanced_quotes_df.isEmpty())
        .csv(path)
    )
    if not table.id_column.endswith("_id") or table.stored_id(column_names):
        return df.toDF(*column_names)
    numbered_df, _ = number_rows(
        _with_file_position(df), ["_file", "_block", "_read_order"]
    )
    return numbered_df.selectExpr(POSITION, *map(quoted, schema.names)).toDF(
        table.id_column, *column_names
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as one row per line: ``file_id``, ``line_no``, ``line_text``, ``file_path``.

    ``file_id`` is a hash of the path. Large files are read and numbered in parallel.
    """
    lines_df = with_running_total(
        _with_file_position(spark.read.text(folder)),
        ["_file"],
        ["_block", "_read_order"],
    )
    return lines_df.select(
        F.xxhash64("_file").alias("file_id"),
        (F.col(PRECEDING_WEIGHT) + 1).alias("line_no"),
        F.col("value").alias("line_text"),
        F.col("_file").alias("file_path"),
    )
