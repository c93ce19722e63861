"""Jobs that build the dashboard's serving tables."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.execution import materialize, run_concurrently
from meteospark.operators import scoring, serving
from meteospark.plans.evaluation import read_log_and_readings
from meteospark.sources.output import OutputFolder


def dashboard_daily_potential(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    wind_weight: float = 0.5
) -> DataFrame:
    """Build ``daily_potential``: predicted wind, solar and overall potential per model, country and day.

    Also writes each model's error metrics to ``model_performance``, and predictions with no matching
    reading in the archive to ``orphan_predictions``.
    """
    log_df, readings_df = read_log_and_readings(spark, data_dir)
    matched_df = materialize(scoring.get_latest_predictions(log_df)).join(
        readings_df, "obs_id"
    )
    metrics_df = scoring.compute_error_metrics(
        scoring.unpivot_targets(matched_df, ["model_name"]), ["model_name", "target"]
    )
    output = OutputFolder.for_job(spark, out_dir, "dashboard_daily_potential")
    potential_df, *_ = run_concurrently(
        spark,
        lambda: output.write_table(
            "daily_potential", serving.daily_potential(matched_df, wind_weight)
        ),
        lambda: output.write_table("model_performance", metrics_df),
        lambda: output.write_table(
            "orphan_predictions",
            scoring.join_readings(log_df, readings_df, "left_anti"),
        ),
    )
    return potential_df


def dashboard_latest_by_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``latest_forecasts``: the best model's latest forecast per location, with the corresponding weather."""
    log_df, readings_df = read_log_and_readings(spark, data_dir)
    forecasts_df = serving.latest_forecasts(
        scoring.get_latest_predictions(log_df).join(readings_df, "obs_id")
    )
    output = OutputFolder.for_job(spark, out_dir, "dashboard_latest_by_location")
    return output.write_table("latest_forecasts", forecasts_df)
