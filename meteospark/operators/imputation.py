"""Impute missing values with the exact median for numeric columns and the mode for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import run_concurrently
from meteospark.functions.values import all_present, double_literal, null_count, quoted
from meteospark.operators.hot_groups import separate_hot_groups
from meteospark.operators.lookups import join_lookup
from meteospark.operators.quantiles import (
    ValueCounts,
    stack_non_null_values,
    with_column_name,
)

FillValues = dict[str, float | str]


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return an aggregate expression for the mode of value counts, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(count_column), value_column))[value_column]


def _compute_modes(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    counts_df = (
        stack_non_null_values(df, columns, keys, "string")
        .groupBy(*keys, "column_index", "value")
        .count()
    )
    modes_df = counts_df.groupBy(*keys, "column_index").agg(
        most_frequent("value", "count").alias("value")
    )
    return with_column_name(modes_df, columns)


def _collect_fill_values(fill_values_df: DataFrame) -> FillValues:
    return {row.column_name: row.value for row in fill_values_df.collect()}


def learn_fill_values(
    df: DataFrame, numeric_columns: Sequence[str], string_columns: Sequence[str] = ()
) -> FillValues:
    """Compute each column's global median or mode. Columns with no non-null values are omitted."""
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: (
            _collect_fill_values(ValueCounts.of_columns(df, numeric_columns).medians())
            if numeric_columns
            else {}
        ),
        lambda: (
            _collect_fill_values(_compute_modes(df, string_columns))
            if string_columns
            else {}
        ),
    )
    fill_values = medians | modes
    return {
        name: fill_values[name]
        for name in (*numeric_columns, *string_columns)
        if name in fill_values
    }


def fill_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Fill nulls like ``DataFrame.fillna`` on data without NaN, but with half the generated code.

    The JVM does not JIT-compile methods above a size limit, which wide tables reach quickly.
    """
    numeric_values = {
        name: value for name, value in fill_values.items() if not isinstance(value, str)
    }
    fill_exprs = {
        name: F.expr(
            f"coalesce(CAST({quoted(name)} AS DOUBLE), {double_literal(value)})"
        )
        for name, value in numeric_values.items()
    }
    return df.withColumns(fill_exprs).na.fill(
        {
            name: value
            for name, value in fill_values.items()
            if name not in numeric_values
        }
    )


def _fill_by_lookup(
    df: DataFrame,
    fill_values_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls from a lookup table with one ``value`` per group and ``column_name``."""
    aliases = {name: f"_typical_{index}" for index, name in enumerate(columns)}
    pivoted_df = (
        fill_values_df.groupBy(*keys)
        .pivot("column_name", list(columns))
        .agg(F.first("value"))
    )
    joined_df = join_lookup(df, pivoted_df.toDF(*keys, *aliases.values()), keys)
    return joined_df.selectExpr(
        *(
            (
                f"coalesce({quoted(name)}, {aliases[name]}) AS {quoted(name)}"
                if name in aliases
                else quoted(name)
            )
            for name in df.columns
        )
    )


def fill_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    numeric_columns: Sequence[str],
    string_columns: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the group's median or mode. Rows with a null key are not imputed.

    Non-skewed groups need one shuffle and no join. Fill values for hot groups are computed from value counts.
    """
    skew_split = separate_hot_groups(df, keys)
    window = Window.partitionBy(*keys)
    has_keys = all_present(*keys)
    fill_aggs = {name: F.median(name) for name in numeric_columns}
    fill_aggs |= {name: F.mode(name, deterministic=True) for name in string_columns}
    non_skewed_df = skew_split.ordinary.withColumns(
        {
            name: F.coalesce(name, F.when(has_keys, agg.over(window)))
            for name, agg in fill_aggs.items()
        }
    )
    if skew_split.hot is None:
        return non_skewed_df

    skewed_df = skew_split.hot
    if numeric_columns:
        skewed_df = _fill_by_lookup(
            skewed_df,
            ValueCounts.of_columns(skew_split.hot, numeric_columns, keys).medians(),
            keys,
            numeric_columns,
        )
    if string_columns:
        skewed_df = _fill_by_lookup(
            skewed_df,
            _compute_modes(skew_split.hot, string_columns, keys),
            keys,
            string_columns,
        )
    return non_skewed_df.unionByName(skewed_df)


def fill_with_hierarchical_medians(
    df: DataFrame,
    columns: Sequence[str],
    fine_keys: Sequence[str],
    coarse_keys: Sequence[str],
) -> DataFrame:
    """Fill nulls with the median per ``fine_keys``, falling back to ``coarse_keys``, then the global median.

    All medians are computed from the original values. ``filled_count`` is the number of values imputed per row.
    """
    spark = df.sparkSession
    coarse_counts, fine_filled_df = run_concurrently(
        spark,
        lambda: ValueCounts.of_columns(df, columns, coarse_keys),
        lambda: fill_within_groups(
            df.withColumn("filled_count", null_count(columns)), fine_keys, columns
        ),
    )
    coarse_filled_df, global_medians = run_concurrently(
        spark,
        lambda: _fill_by_lookup(
            fine_filled_df, coarse_counts.medians(), coarse_keys, columns
        ),
        lambda: _collect_fill_values(coarse_counts.merged(["column_name"]).medians()),
    )
    null_column_count = len(columns) - len(global_medians)
    return fill_nulls(coarse_filled_df, global_medians).withColumn(
        "filled_count", F.col("filled_count") - null_column_count
    )
