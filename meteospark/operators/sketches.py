"""Approximate statistics from mergeable sketches: a single scan, with shuffle size independent of data volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.statistics import tukey_fences
from meteospark.functions.values import quoted
from meteospark.operators.distributions import add_empty_column_rows
from meteospark.operators.lookups import GROUP_ROWS, join_lookup
from meteospark.operators.profiling import MAX_PLOT_CATEGORIES
from meteospark.operators.quantiles import (
    QUARTILES,
    stack_non_null_values,
    with_column_name,
)

# A KLL sketch with k = 8192 is exact for up to k values. Beyond that, a rank error of 0.1% corresponds to
# seven standard errors.
_QUANTILE_SKETCH = "kll_sketch_agg_double(CAST({0} AS DOUBLE), 8192)"

# A theta sketch with 2^14 entries is exact up to that many distinct values, with a 0.8% standard error beyond.
# Values are hashed first because the sketch would otherwise skip empty strings.
_DISTINCT_SKETCH = "theta_sketch_agg(if({0} IS NULL, NULL, xxhash64({0})), 14)"


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply SQL aggregates to each column, returning one row per group and ``column_index``."""
    template = (
        f"struct({', '.join(f'{sql} AS {alias}' for alias, sql in aggregates.items())})"
    )
    stats = F.expr(
        f"array({', '.join(template.format(quoted(name)) for name in columns)}) AS figures"
    )
    stacked_df = (
        df.groupBy(*keys)
        .agg(stats)
        .select(*keys, F.posexplode("figures").alias("column_index", "figure"))
    )
    return stacked_df.select(*keys, "column_index", "figure.*")


def _estimate_quartiles(*names: str) -> dict[str, Column]:
    template = "if(kll_sketch_get_n_double(sketch) > 0, kll_sketch_get_quantile_double(sketch, {}D), NULL)"
    return {name: F.expr(template.format(QUARTILES[name])) for name in names}


def approximate_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, mean, sample standard deviation, min and max, and approximate quartiles."""
    grouped = stack_non_null_values(df, columns).groupBy("column_index")
    stats_df = grouped.agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.expr(_QUANTILE_SKETCH.format("value")).alias("sketch"),
    )
    return add_empty_column_rows(
        with_column_name(
            stats_df.withColumns(_estimate_quartiles(*QUARTILES)), columns
        ),
        columns,
    )


def approximate_fences(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute Tukey fences from approximate quartiles, then count the outliers exactly in a second scan."""
    join_keys = [*keys, "column_index"]
    sketch_df = _aggregate_per_column(df, columns, {"sketch": _QUANTILE_SKETCH}, keys)
    quartiles_df = sketch_df.withColumns(
        {
            **_estimate_quartiles("q1", "q3"),
            GROUP_ROWS: F.kll_sketch_get_n_double("sketch"),
        }
    )
    fences_df = quartiles_df.drop("sketch").withColumns(tukey_fences())
    is_outlier = (F.col("value") < F.col("fence_low")) | (
        F.col("value") > F.col("fence_high")
    )
    grouped = join_lookup(
        stack_non_null_values(df, columns, keys), fences_df, join_keys, "inner"
    ).groupBy(*join_keys)
    counts_df = grouped.agg(
        F.count("*").alias("value_count"),
        *(F.max(name).alias(name) for name in ("q1", "q3", "fence_low", "fence_high")),
        F.count_if(is_outlier).alias("outlier_count"),
    )
    return with_column_name(counts_df, columns)


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count."""
    aggregates = {
        "value_count": "count({0})",
        "distinct_estimate": f"theta_sketch_estimate({_DISTINCT_SKETCH})",
    }
    counts_df = with_column_name(
        _aggregate_per_column(df, columns, aggregates), columns
    )
    return counts_df.withColumn(
        "few_categories", F.col("distinct_estimate") <= MAX_PLOT_CATEGORIES
    )
