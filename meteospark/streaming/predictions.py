"""Streaming jobs that score incoming rows and monitor prediction errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import run_concurrently
from meteospark.functions.power import TARGETS
from meteospark.functions.values import all_present
from meteospark.models.linear import LinearModel
from meteospark.models.storage import load_model, save_model
from meteospark.operators import scoring
from meteospark.operators.lookups import build_id_range_filter
from meteospark.sources.keyed_table import KeyedTable, partition_by_month
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import PREDICTION_LOG, WEATHER_OBS, X_TEST
from meteospark.sources.shared_split import read_training_rows
from meteospark.sources.tables import read_table
from meteospark.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_batches,
    stream_table,
)
from meteospark.streaming.totals import add_to_totals


def stream_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score incoming ``x_test`` rows and update ``predicted_potential`` per country and day.

    The linear models are trained and saved on the first run, so a resumed stream uses the same
    models. Each row's predictions are appended to the ``predictions`` table exactly once.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_score")
    key_columns = ["country", "obs_date"]
    table = KeyedTable(
        spark,
        output.path("predicted_potential"),
        key_columns,
        partition=partition_by_month("obs_date"),
    )

    def train_model(folder: OutputFolder) -> None:
        save_model(
            spark, LinearModel.fit(read_training_rows(spark, data_dir)), folder.root
        )

    model = load_model(spark, output.run_stage("model", train_model).folder.root)
    input_stream = stream_table(
        spark, data_dir, X_TEST, output, batches, model.predictors
    )
    scored_stream = model.predict(input_stream).select(
        "row_id", "country", "datetime", *(t.predicted for t in TARGETS)
    )
    means = {
        f"predicted_{t.name}": F.col(f"sum_{t.name}") / F.col("scored_rows")
        for t in TARGETS
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            batch_df.filter(all_present("country", "datetime"))
            .groupBy("country", F.col("datetime").cast("date").alias("obs_date"))
            .agg(
                F.count("*").alias("scored_rows"),
                *(F.sum(t.predicted).alias(f"sum_{t.name}") for t in TARGETS),
            )
        )
        run_concurrently(
            spark,
            lambda: output.append_batch("predictions", batch_df, batch_id),
            lambda: add_to_totals(table, batch_totals, batch_id, means),
        )

    run_available_batches(scored_stream, output, write_batch)
    return table.read().select(*table.key, "scored_rows", *means)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain ``daily_errors``: MAE, RMSE and bias per model, target and observation date.

    Each batch of predictions reads only the ``obs_id`` ranges it references from the archive.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_error_monitor")
    key_columns = ["model_name", "target", "obs_date"]
    table = KeyedTable(
        spark,
        output.path("daily_errors"),
        key_columns,
        partition=partition_by_month("obs_date"),
    )
    readings = scoring.with_actuals(read_table(spark, data_dir, WEATHER_OBS))
    readings = readings.withColumn("obs_date", F.col("last_updated").cast("date"))
    residual = F.col("residual")
    row_count = F.col("scored_rows")
    metrics = {
        "mae": F.col("absolute_error") / row_count,
        "rmse": F.sqrt(F.col("squared_error") / row_count),
        "mean_residual": F.col("signed_error") / row_count,
    }

    def write_batch(predictions: DataFrame, batch_id: int) -> None:
        joined_df = scoring.join_readings(
            predictions, readings.filter(build_id_range_filter(predictions, "obs_id"))
        )
        residuals_df = scoring.with_residual(
            scoring.unpivot_targets(joined_df, ["model_name", "obs_date"])
        )
        batch_totals = (
            residuals_df.filter(all_present("obs_date", "residual"))
            .groupBy(*table.key)
            .agg(
                F.count("*").alias("scored_rows"),
                F.sum(F.abs(residual)).alias("absolute_error"),
                F.sum(residual * residual).alias("squared_error"),
                F.sum(residual).alias("signed_error"),
            )
        )
        add_to_totals(table, batch_totals, batch_id, metrics)

    run_available_batches(
        stream_table(spark, data_dir, PREDICTION_LOG, output, batches),
        output,
        write_batch,
    )
    return table.read().select(*table.key, "scored_rows", *metrics)
