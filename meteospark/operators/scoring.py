"""Model evaluation: error metrics, residuals and model rankings.

A predictions DataFrame has ``actual_<label>`` and ``predicted_<label>`` columns for both targets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.power import TARGETS, power_labels
from meteospark.functions.values import all_present, clip_at_zero
from meteospark.operators.lookups import salted_join
from meteospark.operators.ordering import get_latest_per_key

PLOT_POINTS = 5_000


def with_actuals(readings_df: DataFrame) -> DataFrame:
    """Add the ground-truth value of each target to the weather readings."""
    labels = power_labels()
    return readings_df.withColumns(
        {target.actual: labels[target.label] for target in TARGETS}
    )


def join_readings(
    log_df: DataFrame, readings_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join logged predictions to their readings, salting the key to handle skew from frequently scored readings."""
    return salted_join(log_df, readings_df, ["obs_id"], how)


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the latest prediction per model and reading."""
    return get_latest_per_key(
        log_df.drop("datetime"), ["model_name", "obs_id"], "prediction_id"
    )


def unpivot_targets(
    predictions_df: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per prediction and ``target``, with ``actual`` and ``predicted`` columns."""
    values = ", ".join(
        f"'{target.name}', {target.actual}, {target.predicted}" for target in TARGETS
    )
    return predictions_df.selectExpr(
        *id_cols, f"stack({len(TARGETS)}, {values}) AS (target, actual, predicted)"
    )


def mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the RMSE, floored at the MAE because rounding can push it lower when all errors are equal."""
    return F.greatest(F.sqrt(mse(actual, predicted)), mae(actual, predicted))


def r2_score(actual: Column, predicted: Column) -> Column:
    """Compute 1 - SSE/SST. Constant actuals yield 1 for a perfect fit and 0 otherwise; a single row yields null."""
    mean_squared_error = mse(actual, predicted)
    score = F.when(
        F.min(actual) == F.max(actual), (mean_squared_error == 0).cast("double")
    ).otherwise(1 - F.try_divide(mean_squared_error, F.var_pop(actual)))
    return F.when(F.count(actual) > 1, score)


def compute_error_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE and R-squared per group, ignoring rows missing ``actual`` or ``predicted``."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    grouped = scored_df.filter(all_present("actual", "predicted")).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("scored_rows"),
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        r2_score(actual, predicted).alias("r2_score"),
    )


def with_residual(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("residual", F.col("actual") - F.col("predicted"))


def with_clipped_residuals(scored_df: DataFrame) -> DataFrame:
    """Clip negative predictions to 0, since power potential cannot be negative, and add residuals."""
    predicted = F.col("predicted")
    was_clipped = F.coalesce(predicted < 0, F.lit(False))
    return with_residual(
        scored_df.withColumns(
            {"predicted": clip_at_zero(predicted), "was_clipped": was_clipped}
        )
    )


def select_best_models(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the lowest-``rmse`` row per group, breaking ties by ``model_name``, and add ``models_compared``."""
    sort_cols = ["rmse", "model_name"]
    other_cols = [
        name for name in metrics_df.columns if name not in (*keys, *sort_cols)
    ]
    best_df = metrics_df.groupBy(*keys).agg(
        F.min(F.struct(*sort_cols, *other_cols)).alias("_best"),
        F.count("*").cast("int").alias("models_compared"),
    )
    return best_df.select(*keys, "_best.*", "models_compared")


def rank_on_common_rows(scored_df: DataFrame, num_models: int) -> DataFrame:
    """Rank the models per target, using only readings scored by all ``num_models`` models.

    ``scored_df`` must have at most one row per model, reading and target, which bounds the partition
    size of both windows.
    """
    valid_df = scored_df.filter(all_present("actual", "predicted"))
    counted_df = valid_df.withColumn(
        "_models", F.count("*").over(Window.partitionBy("obs_id", "target"))
    )
    metrics_df = compute_error_metrics(
        counted_df.filter(F.col("_models") == num_models), ["target", "model_name"]
    )
    window = Window.partitionBy("target")
    ranks = {
        f"{name}_rank": F.rank().over(window.orderBy(name)) for name in ("mae", "rmse")
    }
    return metrics_df.withColumnRenamed("scored_rows", "common_rows").withColumns(ranks)
