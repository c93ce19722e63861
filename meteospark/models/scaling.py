"""Standardization of numeric predictors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.values import double_literal, quoted
from meteospark.operators.quantiles import stack_non_null_values


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each column; both are ``None`` for an all-null column.

    Spark ML's scaler is not used because it needs complete vectors and divides by the sample standard deviation.
    """

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit the scaler on non-null values. Constant columns get a standard deviation of 1."""
        is_constant = F.min("value") == F.max("value")
        stats_df = (
            stack_non_null_values(df, columns)
            .groupBy("column_index")
            .agg(
                F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
                F.when(is_constant, 1.0).otherwise(F.stddev_pop("value")),
            )
        )
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns)
        for index, mean, stddev in stats_df.collect():
            means[columns[index]], stddevs[columns[index]] = mean, stddev
        return cls(means, stddevs)

    def apply(self, df: DataFrame, centre: bool = True) -> DataFrame:
        """Replace the fitted columns with their scaled values. ``centre=False`` keeps zeros, preserving sparsity."""

        def build_scaling_sql(name: str) -> str:
            mean = double_literal(self.means[name] if centre else 0.0)
            return f"({quoted(name)} - {mean}) / {double_literal(self.deviations[name])} AS {quoted(name)}"

        return df.selectExpr(
            *(
                build_scaling_sql(name) if name in self.means else quoted(name)
                for name in df.columns
            )
        )
