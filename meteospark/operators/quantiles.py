"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
instead counts each value using map-side aggregation, computes cumulative counts in value order, and
finds each quantile where the cumulative count exceeds its rank.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.functions.values import name_at, quoted
from meteospark.operators.ordering import (
    PRECEDING_WEIGHT,
    TOTAL_WEIGHT,
    with_running_total,
)

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_index`` and ``value`` (cast to ``kind``)."""
    values_sql = ", ".join(f"CAST({quoted(name)} AS {kind})" for name in columns)
    unpivot_sql = f"posexplode(CAST(array({values_sql}) AS ARRAY<{kind}>)) AS (column_index, value)"
    return df.selectExpr(*map(quoted, id_columns), unpivot_sql)


def stack_non_null_values(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot with ``stack_columns`` and drop null values."""
    return stack_columns(df, columns, id_columns, kind).filter("value IS NOT NULL")


def with_column_name(stacked_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_index``, which is cheaper to group by, with ``column_name``."""
    named_df = stacked_df.withColumn("column_index", name_at(columns, "column_index"))
    return named_df.withColumnRenamed("column_index", "column_name")


def value_at_rank(rank: str) -> Column:
    """Return an aggregate expression that selects the value at a zero-based ``rank`` from ranked value counts."""
    return F.expr(
        f"min(value) FILTER (WHERE {PRECEDING_WEIGHT} + occurrences > {rank})"
    )


def _quantile(probability: float) -> Column:
    rank = f"{probability!r}D * ({TOTAL_WEIGHT} - 1)"
    lower = value_at_rank(f"floor({rank})")
    upper = value_at_rank(f"ceil({rank})")
    fraction = F.expr(f"max({rank} - floor({rank}))")
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


@dataclass(frozen=True)
class ValueCounts:
    """A per-group frequency table with the ``keys`` columns, ``value`` and ``occurrences``.

    The table is materialized, so any number of statistics need only one scan of the source data.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "ValueCounts":
        """Count occurrences of each ``value`` per group. The ``value`` column must not contain nulls."""
        return cls._store(
            df.groupBy(*keys, "value").agg(F.count("*").alias("occurrences")), keys
        )

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> "ValueCounts":
        """Count the non-null values of several numeric columns, grouped by ``keys`` and ``column_name``."""
        counts = stack_non_null_values(df, columns, keys).groupBy(
            *keys, "column_index", "value"
        )
        counts = counts.agg(F.count("*").alias("occurrences"))
        return cls._store(with_column_name(counts, columns), (*keys, "column_name"))

    @classmethod
    def _store(cls, counts_df: DataFrame, keys: Sequence[str]) -> "ValueCounts":
        materialized_df = materialize(counts_df)
        return cls(materialized_df, tuple(keys), materialized_df.count())

    def merged(self, keys: Sequence[str]) -> "ValueCounts":
        """Roll up the counts to a subset of the grouping keys."""
        counts_df = self.frame.groupBy(*keys, "value").agg(
            F.sum("occurrences").alias("occurrences")
        )
        return self._store(counts_df, keys)

    def ranked(self) -> DataFrame:
        """Return the counts with ``PRECEDING_WEIGHT`` (number of smaller values) and ``TOTAL_WEIGHT`` (group size)."""
        return with_running_total(
            self.frame, self.keys, ["value"], F.col("occurrences"), self.size
        )

    def quantiles(
        self, probabilities: Mapping[str, float], *extra_aggs: Column
    ) -> DataFrame:
        """Compute ``value_count``, the named quantiles (linearly interpolated) and any ``extra_aggs`` per group."""
        quantile_aggs = (
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
        return (
            self.ranked()
            .groupBy(*self.keys)
            .agg(F.max(TOTAL_WEIGHT).alias("value_count"), *quantile_aggs, *extra_aggs)
        )

    def medians(self) -> DataFrame:
        """Return each group's median in the ``value`` column."""
        medians_df = self.quantiles({"median": 0.5})
        return medians_df.select(*self.keys, F.col("median").alias("value"))
