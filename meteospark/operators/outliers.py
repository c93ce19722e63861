"""Detect and handle outliers using physical limits and per-group Tukey fences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.statistics import above_fence, below_fence, tukey_fences
from meteospark.functions.values import all_present, double_literal, quoted
from meteospark.operators.lookups import join_lookup
from meteospark.operators.quantiles import (
    ValueCounts,
    stack_non_null_values,
    with_column_name,
)


@dataclass(frozen=True)
class ValidRange:
    """Inclusive bounds for a measurement; ``None`` means unbounded."""

    low: float | None
    high: float | None

    def broken_by(self, column: str) -> str:
        """Return a SQL predicate that is true for out-of-range values, and false or null otherwise."""
        name = quoted(column)
        return f"({name} < {double_literal(self.low)} OR {name} > {double_literal(self.high)})"


def collect_valid_ranges(
    limits_df: DataFrame, columns: Sequence[str]
) -> dict[str, ValidRange]:
    """Collect each column's valid range from a table with one row per ``column_name``."""
    rows = limits_df.filter(F.col("column_name").isin(*columns)).collect()
    configured_ranges = {
        row.column_name: ValidRange(row.min_valid, row.max_valid) for row in rows
    }
    return {
        name: configured_ranges.get(name, ValidRange(None, None)) for name in columns
    }


def nullify_out_of_range(df: DataFrame, ranges: Mapping[str, ValidRange]) -> DataFrame:
    """Replace out-of-range values, including sentinels, with null."""
    return df.withColumns(
        {
            name: F.expr(f"if({bounds.broken_by(name)}, NULL, {quoted(name)})")
            for name, bounds in ranges.items()
        }
    )


def list_out_of_range(
    df: DataFrame, ranges: Mapping[str, ValidRange], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per out-of-range value, with the violated limit and its ``side`` (low or high)."""
    low = F.expr(
        f"array({', '.join(double_literal(bounds.low) for bounds in ranges.values())})[column_index]"
    )
    high = F.expr(
        f"array({', '.join(double_literal(bounds.high) for bounds in ranges.values())})[column_index]"
    )
    value = F.col("value")
    violations_df = stack_non_null_values(df, list(ranges), id_columns).filter(
        (value < low) | (value > high)
    )
    violations_df = violations_df.select(
        *id_columns,
        "column_index",
        value.alias("reading"),
        F.when(value < low, "low").otherwise("high").alias("side"),
        F.when(value < low, low).otherwise(high).alias("broken_limit"),
    )
    return with_column_name(violations_df, list(ranges))


def compute_group_fences(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles and Tukey fences per group and ``column_name``, excluding rows with null keys."""
    counts = ValueCounts.of_columns(df.filter(all_present(*keys)), columns, keys)
    return counts.quantiles({"q1": 0.25, "q3": 0.75}).withColumns(tukey_fences())


def clip_to_fences(
    df: DataFrame, fences_df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Clip values to their group's fences, and record the number clipped per row in ``clipped_count``."""
    fence_aggs, clip_exprs, clipped_flags = [], {}, []
    for index, name in enumerate(columns):
        for side in ("low", "high"):
            fence = F.when(F.col("column_name") == name, F.col(f"fence_{side}"))
            fence_aggs.append(F.max(fence).alias(f"_{side}_{index}"))
        value = F.col(quoted(name))
        low = F.col(f"_low_{index}")
        high = F.col(f"_high_{index}")
        replacement = F.when(below_fence(value, low), low).when(
            above_fence(value, high), high
        )
        clip_exprs[name] = F.coalesce(replacement, value)
        clipped_flags.append(replacement.isNotNull().cast("int"))
    joined_df = join_lookup(df, fences_df.groupBy(*keys).agg(*fence_aggs), keys)
    clipped_df = joined_df.withColumns(
        {**clip_exprs, "clipped_count": sum(clipped_flags, F.lit(0))}
    )
    return clipped_df.selectExpr(*map(quoted, df.columns), "clipped_count")
