"""Helpers for column names, column types and missing values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

_FLOAT_TYPES = ("double", "float")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and dashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def fill_missing_sql(name: str, fill_value: float) -> str:
    """Build SQL that casts a numeric or boolean column to double and replaces null and NaN with ``fill_value``."""
    return f"coalesce(nanvl(CAST({quoted(name)} AS DOUBLE), NULL), {double_literal(fill_value)})"


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up an element of ``names`` by the zero-based index in ``index_col``."""
    return F.lit(list(names))[F.col(index_col)].cast("string")


def numeric_columns(df: DataFrame, booleans: bool = False) -> list[str]:
    """Return numeric (and optionally boolean) column names in schema order, excluding id columns."""
    dtypes = (NumericType, BooleanType) if booleans else NumericType
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtypes) and not f.name.endswith("_id")
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def booleans_as_numbers(df: DataFrame) -> DataFrame:
    """Cast boolean columns to double: 1.0 for true and 0.0 for false."""
    boolean_columns = (name for name, dtype in df.dtypes if dtype == "boolean")
    return df.withColumns(
        {name: F.col(quoted(name)).cast("double") for name in boolean_columns}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so Spark aggregates skip all missing values."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in _FLOAT_TYPES
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def all_present(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(
        " + ".join(f"CAST({quoted(name)} IS NULL AS INT)" for name in columns) or "0"
    )


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def round_significant(value: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")
