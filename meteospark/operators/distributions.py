"""Distributions of numeric columns: summary statistics, histograms, density curves and box plots.

All are derived from one ``ValueCounts`` table, so they share a single scan of the input.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import create_small_dataframe
from meteospark.functions.statistics import above_fence, below_fence, tukey_fences
from meteospark.operators.lookups import Lookup
from meteospark.operators.quantiles import (
    QUARTILES,
    ValueCounts,
    stack_non_null_values,
    with_column_name,
)

SUMMARY_COLUMNS = (
    "value_count",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)
DENSITY_POINTS = 200

# Prevents rounding error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9

# Values are aggregated into cells of 1/64 bandwidth, and the kernel is truncated at 9 bandwidths. The combined
# approximation error is less than 0.3 percent of the peak density, for up to 10^13 values.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def add_empty_column_rows(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add summary rows for columns whose values are all missing."""
    names_df = create_small_dataframe(
        summary_df.sparkSession, ([name] for name in columns), "column_name string"
    )
    full_summary_df = names_df.join(summary_df, "column_name", "left").na.fill(
        {"value_count": 0}
    )
    return full_summary_df.select("column_name", *SUMMARY_COLUMNS)


class Distributions:
    """Exact distributions of the given numeric columns, overall or per group."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
    ):
        self.columns = list(columns)
        self._counts = ValueCounts.of_columns(rows, columns, group_cols)
        self._keys = list(self._counts.keys)
        mean = F.sum(F.col("value") * F.col("occurrences")) / F.sum("occurrences")
        stats_df = self._counts.quantiles(
            QUARTILES,
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.when(F.count("*") == 1, F.min("value"))
            .otherwise(mean)
            .alias("mean_value"),
        )
        self._outline = Lookup(stats_df.withColumns(tukey_fences()), self._keys)
        self._values = self._outline.join_to(self._counts.frame, "inner")

    def _per_group(
        self, passthrough_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        return self._values.groupBy(*self._keys).agg(
            *(F.max(name).alias(name) for name in passthrough_cols), *aggregates
        )

    def _summary(self) -> DataFrame:
        deviation = F.col("value") - F.col("mean_value")
        variance = F.try_divide(
            F.sum(F.col("occurrences") * deviation * deviation),
            F.sum("occurrences") - 1,
        )
        passthrough_cols = [name for name in SUMMARY_COLUMNS if name != "std_value"]
        return self._per_group(passthrough_cols, F.sqrt(variance).alias("std_value"))

    def summary(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles."""
        if self._keys == ["column_name"]:
            return add_empty_column_rows(self._summary(), self.columns)
        return self._summary().select(*self._keys, *SUMMARY_COLUMNS)

    def box_plots(self) -> DataFrame:
        """Return quartiles, whiskers (the most extreme values within the Tukey fences) and outlier counts."""
        value = F.col("value")
        is_low = below_fence(value, F.col("fence_low"))
        is_high = above_fence(value, F.col("fence_high"))
        inlier_value = F.when(~is_low & ~is_high, value)
        return self._per_group(
            ["value_count", *QUARTILES],
            F.min(F.least(inlier_value, "q1")).alias("whisker_low"),
            F.max(F.greatest(inlier_value, "q3")).alias("whisker_high"),
            F.sum(F.when(is_low, F.col("occurrences")).otherwise(0)).alias(
                "low_outliers"
            ),
            F.sum(F.when(is_high, F.col("occurrences")).otherwise(0)).alias(
                "high_outliers"
            ),
        )

    def outlying_values(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the outliers beyond the box plot whiskers, with their row ids."""
        value = F.col("value")
        side = F.when(below_fence(value, F.col("fence_low")), "low").when(
            above_fence(value, F.col("fence_high")), "high"
        )
        stacked_df = with_column_name(
            stack_non_null_values(rows, self.columns, [*id_cols, *self._keys[:-1]]),
            self.columns,
        )
        flagged_df = self._outline.join_to(stacked_df, "inner").select(
            *id_cols, *self._keys, value, side.alias("side")
        )
        return flagged_df.filter("side IS NOT NULL")

    def histograms(self, bins: int | None = None) -> DataFrame:
        """Count values in equal-width bins, including empty ones. If omitted, ``bins`` is derived from the data."""
        min_value = F.col("min_value")
        value_range = F.col("max_value") - F.col("min_value")
        bin_count = (
            F.when(value_range == 0, 1)
            .otherwise(_auto_bin_count(value_range) if bins is None else bins)
            .cast("int")
        )
        raw_bin_index = F.floor(
            F.try_divide((F.col("value") - min_value) * F.col("bins"), value_range)
            + _EDGE_TOLERANCE
        )
        group_cols = [*self._keys, "min_value", "max_value", "bins"]

        binned_df = self._values.withColumn("bins", bin_count).select(
            *group_cols,
            F.least(raw_bin_index, F.col("bins") - 1).cast("int").alias("bin_index"),
            "occurrences",
        )
        zero_counts_df = self._outline.figures.withColumn("bins", bin_count).select(
            *group_cols, F.explode(F.sequence(F.lit(0), F.col("bins") - 1)), F.lit(0)
        )
        counts_df = (
            binned_df.union(zero_counts_df)
            .groupBy(*group_cols, "bin_index")
            .agg(F.sum("occurrences").alias("value_count"))
        )

        def bin_edge(index: Column) -> Column:
            return F.when(value_range == 0, min_value + (index - 0.5)).otherwise(
                min_value + index * value_range / F.col("bins")
            )

        index = F.col("bin_index")
        return counts_df.select(
            *self._keys,
            index,
            bin_edge(index).alias("bin_start"),
            bin_edge(index + 1).alias("bin_end"),
            "value_count",
        )

    def density_curves(self, num_points: int = DENSITY_POINTS) -> DataFrame:
        """Evaluate a Gaussian kernel density estimate (Scott's bandwidth) on an even grid over each value range."""
        non_constant_df = self._summary().filter("std_value > 0")
        lookup = Lookup(
            non_constant_df.select(
                *self._keys,
                "value_count",
                "min_value",
                (F.col("max_value") - F.col("min_value")).alias("span"),
                (F.col("std_value") * F.pow("value_count", -0.2)).alias("bandwidth"),
            ),
            self._keys,
        )
        grids_df = lookup.figures
        offset = F.col("value") - F.col("min_value")
        bandwidth = F.col("bandwidth")
        last_index = num_points - 1
        cells_df = (
            lookup.join_to(self._counts.frame, "inner")
            .groupBy(
                *grids_df.columns, F.floor(offset / bandwidth * _CELLS_PER_BANDWIDTH)
            )
            .agg(
                F.sum("occurrences").alias("weight"),
                (F.sum(offset * F.col("occurrences")) / F.sum("occurrences")).alias(
                    "centre"
                ),
            )
        )

        def nearest_grid_index(distance: Column) -> Column:
            index = F.round((F.col("centre") + distance) * last_index / F.col("span"))
            return F.greatest(F.least(index, F.lit(last_index)), F.lit(0)).cast("int")

        radius = _KERNEL_RADIUS * bandwidth
        point_offset = F.col("point_index") * F.col("span") / last_index
        z = (point_offset - F.col("centre")) / bandwidth
        cell_points_df = cells_df.withColumn(
            "point_index",
            F.explode(
                F.sequence(nearest_grid_index(-radius), nearest_grid_index(radius))
            ),
        )
        mass_df = cell_points_df.select(
            *grids_df.columns,
            "point_index",
            (F.col("weight") * F.exp(-z * z / 2)).alias("mass"),
        )
        zero_mass_df = grids_df.select(
            *grids_df.columns,
            F.explode(F.sequence(F.lit(0), F.lit(last_index))),
            F.lit(0.0),
        )
        total_mass_df = (
            mass_df.union(zero_mass_df)
            .groupBy(*grids_df.columns, "point_index")
            .agg(F.sum("mass").alias("mass"))
        )
        return total_mass_df.select(
            *self._keys,
            "point_index",
            (F.col("min_value") + point_offset).alias("x"),
            (
                F.col("mass") / (F.col("value_count") * bandwidth * math.sqrt(math.tau))
            ).alias("density"),
        )


def _auto_bin_count(value_range: Column) -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter in case of outliers."""
    value_count = F.col("value_count")
    # The bit length of n - 1 is ceil(log2(n)), without the rounding error that could add a bin at a power of 2.
    sturges = F.when(value_count > 1, F.length(F.bin(value_count - 1))).otherwise(0) + 1
    freedman_diaconis = F.try_divide(
        value_range * F.pow(value_count, 1 / 3), 2 * (F.col("q3") - F.col("q1"))
    )
    return F.greatest(
        sturges, F.ceil(F.least(freedman_diaconis, 2 * F.sqrt(value_count)))
    )
