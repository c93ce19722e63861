"""Statistical expressions over precomputed aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IQR_MULTIPLIER = 1.5

# Outliers must lie beyond a fence by this margin, so floating-point error cannot affect the result.
FENCE_TOLERANCE = 1e-9


def tukey_fences() -> dict[str, Column]:
    """Compute Tukey's fences from the ``q1`` and ``q3`` columns."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}


def below_fence(value: Column, fence: Column) -> Column:
    return value < fence - FENCE_TOLERANCE


def above_fence(value: Column, fence: Column) -> Column:
    return value > fence + FENCE_TOLERANCE


def f_score(r_squared: Column, row_count: int) -> Column:
    """Compute the F statistic of a univariate regression, or 0 where the correlation is undefined."""
    return (
        F.when(r_squared.isNull() | F.lit(row_count <= 2), 0.0)
        .when(r_squared >= 1, float("inf"))
        .otherwise(r_squared * (row_count - 2) / (1 - r_squared))
    )


def f_p_value(score: Column, row_count: int) -> Column:
    """Compute the upper-tail probability of the F distribution with 1 and ``row_count - 2`` degrees of freedom.

    Uses the regularized incomplete beta function from Commons Math, which ships with Spark.
    """
    degrees_of_freedom = float(max(row_count - 2, 1))
    lower_tail = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        score / (score + degrees_of_freedom),
        F.lit(0.5),
        F.lit(degrees_of_freedom / 2),
    ).cast("double")
    return (
        F.when(score == 0, 1.0)
        .when(score == float("inf"), 0.0)
        .otherwise(1 - lower_tail)
    )
