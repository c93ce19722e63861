"""Feature engineering jobs for the archive. Readings with the same location name form one time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.functions.times import HOURS_PER_DAY
from meteospark.operators import features
from meteospark.operators.feature_updates import (
    compute_feature_changes,
    build_rows_by_id_range,
)
from meteospark.operators.features import HOUR_LAGS, LOOKBACK, SERIES_KEY
from meteospark.operators.row_windows import with_row_features
from meteospark.operators.time_windows import with_time_lags, with_trailing_stats
from meteospark.sources import files
from meteospark.sources.keyed_table import KeyedTable, partition_by_id_range
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import (
    LAG_COLUMNS,
    ROLLING_COLUMNS,
    WEATHER_FEATURES,
    WEATHER_OBS,
)
from meteospark.sources.tables import read_table

_ORDER_COLUMNS = ("datetime", "obs_id")


def _read_series(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    df = features.select_series_rows(read_table(spark, data_dir, WEATHER_OBS))
    return df.select("obs_id", *SERIES_KEY, "datetime", *columns)


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``weather_features``: both labels, country baselines, cyclical time features, lags and rolling statistics.

    Readings with missing values, including missing lags, are dropped.
    """
    features_df = features.build_feature_table(read_table(spark, data_dir, WEATHER_OBS))
    return OutputFolder.for_job(spark, out_dir, "build_features").write_table(
        WEATHER_FEATURES.name, features_df
    )


def row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one- and two-row lags of wind, UV, cloud and temperature per location."""
    df = _read_series(spark, data_dir, LAG_COLUMNS)
    return with_row_features(
        df, SERIES_KEY, _ORDER_COLUMNS, LOOKBACK, features.previous_readings
    ).drop(*LAG_COLUMNS)


def rolling_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-row rolling mean and standard deviation of wind and temperature per location."""
    df = _read_series(spark, data_dir, ROLLING_COLUMNS)
    return with_row_features(
        df, SERIES_KEY, _ORDER_COLUMNS, LOOKBACK, features.smoothed_readings
    ).drop(*ROLLING_COLUMNS)


def hour_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the location's latest values as of 1, 6 and 24 hours before each reading."""
    df = _read_series(spark, data_dir, LAG_COLUMNS)
    return with_time_lags(
        df, SERIES_KEY, "datetime", "obs_id", LAG_COLUMNS, HOUR_LAGS
    ).drop(*LAG_COLUMNS)


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour rolling mean and standard deviation of wind and temperature per location."""
    df = _read_series(spark, data_dir, ROLLING_COLUMNS)
    return with_trailing_stats(
        df, SERIES_KEY, "datetime", ROLLING_COLUMNS, HOURS_PER_DAY
    ).drop(*ROLLING_COLUMNS)


def country_day_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and wind for each reading's country and calendar day."""
    return features.with_day_baselines(read_table(spark, data_dir, WEATHER_OBS)).select(
        "obs_id",
        "country",
        "obs_date",
        "country_day_mean_temp",
        "country_day_mean_wind",
        "country_day_rows",
    )


def build_hourly_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``hourly_features``: power potential per location and hour, with hourly lags and 24-hour statistics."""
    features_df = features.build_hourly_feature_table(
        read_table(spark, data_dir, WEATHER_OBS)
    )
    return OutputFolder.for_job(spark, out_dir, "build_hourly_features").write_table(
        "hourly_features", features_df
    )


def _plan_batch_boundaries(
    archive: DataFrame, checkpoint_dir: str, num_new_batches: int
) -> list[int]:
    """Split new readings into batches and return the maximum ``obs_id`` of every batch, existing and new.

    The boundaries are checkpointed before processing so that a resumed run uses the same batches.
    """
    spark = archive.sparkSession
    file_names = [
        name
        for name in files.list_names(spark, checkpoint_dir)
        if name.endswith(".json")
    ]
    end_ids = [
        end_id
        for name in file_names
        for end_id in files.read_json(spark, files.join_path(checkpoint_dir, name))
    ]
    new_readings = archive.filter(F.col("obs_id") > end_ids[-1]) if end_ids else archive
    quantiles = [(index + 1) / num_new_batches for index in range(num_new_batches)]
    boundaries, max_id = new_readings.agg(
        F.percentile_approx("obs_id", quantiles, 100), F.max("obs_id")
    ).first()
    if max_id is None:
        return end_ids
    new_end_ids = sorted(
        {boundary for boundary in boundaries[:-1] if boundary < max_id} | {max_id}
    )
    new_end_ids = [
        end_id for end_id in new_end_ids if not end_ids or end_id > end_ids[-1]
    ]
    files.publish_json(
        spark, files.join_path(checkpoint_dir, f"{len(end_ids):012d}.json"), new_end_ids
    )
    return end_ids + new_end_ids


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Incrementally update the keyed table ``weather_features`` with new readings.

    Readings above the ``obs_id`` high-water mark are split into up to ``batches`` batches, each of which
    writes only the feature rows it inserts, updates or deletes. The stored table always matches the output
    of ``build_features`` for the same readings. Returns its wind and baseline columns.
    """
    archive = read_table(spark, data_dir, WEATHER_OBS)
    output = OutputFolder.for_job(spark, out_dir, "refresh_features")
    table_path = output.path(WEATHER_FEATURES.name)
    table = KeyedTable(
        spark,
        table_path,
        ["obs_id"],
        partition=partition_by_id_range("obs_id"),
        clustered=True,
    )
    end_ids = _plan_batch_boundaries(archive, output.path("batches"), batches)

    for batch_id, end_id in enumerate(end_ids):
        if table.has(batch_id):
            continue
        snapshot = archive.filter(F.col("obs_id") <= end_id)
        if batch_id == 0:
            initial_features = features.build_feature_table(snapshot).withColumn(
                "change", F.lit("upsert")
            )
            table.apply(build_rows_by_id_range(initial_features, snapshot), batch_id)
        else:
            table.apply(
                compute_feature_changes(
                    snapshot, F.col("obs_id") > end_ids[batch_id - 1]
                ),
                batch_id,
            )

    features_df = table.read() if end_ids else features.build_feature_table(archive)
    return features_df.select(
        "obs_id",
        "country",
        "location_name",
        "datetime",
        "wind_power_proxy",
        "wind_kph_lag_1d",
        "wind_kph_lag_2d",
        "wind_kph_roll_mean_3d",
        "country_daily_mean_temp",
    )
