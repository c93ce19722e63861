"""The features from which wind and solar potential are predicted."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteospark.execution import run_concurrently
from meteospark.functions.power import power_labels, solar_power, wind_power
from meteospark.functions.times import (
    HOURS_PER_DAY,
    epoch_hours,
    cyclic_time_features,
    hour_start,
)
from meteospark.functions.values import all_present
from meteospark.operators.lookups import GROUP_ROWS, Lookup, join_lookup
from meteospark.operators.row_windows import (
    lag_features,
    rolling_features,
    with_row_features,
)
from meteospark.sources.schemas import (
    FEATURE_COLUMNS,
    FEATURE_RENAMES,
    LAG_COLUMNS,
    READING_KEY,
    ROLLING_COLUMNS,
)

SERIES_KEY = ("location_name",)
ROW_LAGS = (1, 2)
ROLLING_ROWS = 3
LOOKBACK = max(*ROW_LAGS, ROLLING_ROWS - 1)
HOUR_LAGS = (1, 6, 24)

# The first and the last clock hour of daytime.
DAYTIME_HOURS = (6, 17)


def with_feature_names(readings: DataFrame) -> DataFrame:
    return readings.withColumnsRenamed(FEATURE_RENAMES)


def select_series_rows(
    readings: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """The readings that have a place in a series, under the feature table's column names."""
    return with_feature_names(readings).filter(all_present(*series_key, "datetime"))


def previous_readings(series: WindowSpec) -> dict[str, Column]:
    return lag_features(series, LAG_COLUMNS, ROW_LAGS)


def smoothed_readings(series: WindowSpec) -> dict[str, Column]:
    return rolling_features(series, ROLLING_COLUMNS, ROLLING_ROWS)


def series_features(series: WindowSpec) -> dict[str, Column]:
    return previous_readings(series) | smoothed_readings(series)


def compute_country_baselines(
    rows: DataFrame, period: str, *others: Column
) -> DataFrame:
    """Mean temperature and wind, and any ``others``, per country and value of ``period``."""
    groups = rows.filter(all_present("country", period)).groupBy("country", period)
    return groups.agg(
        F.avg("temperature_celsius").alias("country_daily_mean_temp"),
        F.avg("wind_kph").alias("country_daily_mean_wind"),
        F.count("*").alias(GROUP_ROWS),
        *others,
    )


def with_row_local_features(rows: DataFrame) -> DataFrame:
    """Add what a reading gives by itself: both labels and its cyclic time."""
    return rows.withColumns(
        power_labels("cloud_cover") | cyclic_time_features(F.col("datetime"))
    )


def _is_complete_row(named: DataFrame) -> Column:
    kinds = {name: kind for name, kind in named.dtypes if name in FEATURE_COLUMNS}
    values = (
        f"nanvl({name}, NULL)" if kind in ("float", "double") else name
        for name, kind in kinds.items()
    )
    return F.expr(" AND ".join(f"{value} IS NOT NULL" for value in values))


def build_feature_table(
    readings: DataFrame,
    id_column: str = "obs_id",
    series_key: Sequence[str] = SERIES_KEY,
    baseline_period: Literal["instant", "day"] = "instant",
) -> DataFrame:
    """Labels, country baselines, cyclic time, lags and rolling statistics of each complete reading.

    Readings with gaps are dropped last, so they still count towards the features of others. Pass
    ``series_key=("country", "location_name")`` to keep namesakes in different countries apart, and
    ``baseline_period="day"`` to average a country over the calendar day instead of the exact time.
    """
    time = F.col("datetime")
    period = {"instant": time, "day": time.cast("date")}[baseline_period]
    named = with_feature_names(readings)
    # Gaps are found before the shuffles, which then need not carry columns that the caller leaves unused.
    named = named.withColumns({"_period": period, "_gapless": _is_complete_row(named)})
    series, baselines = run_concurrently(
        readings.sparkSession,
        lambda: with_row_features(
            select_series_rows(named, series_key),
            series_key,
            ["datetime", id_column],
            LOOKBACK,
            series_features,
        ),
        lambda: Lookup(
            compute_country_baselines(named, "_period"), ["country", "_period"]
        ),
    )
    complete = series.filter("_gapless").na.drop(
        subset=[name for name in series.columns if name not in named.columns]
    )
    return with_row_local_features(baselines.join_to(complete, "inner")).selectExpr(
        id_column, *FEATURE_COLUMNS
    )


def build_feed_features(archive: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The features of every cleaned feed reading, with the archive as its history. Gaps stay as nulls.

    A cleaned reading replaces the archived ones with its key, and follows any others of its time and series.
    """
    history = join_lookup(
        archive, cleaned.select(*READING_KEY), READING_KEY, "left_anti"
    )
    history = with_feature_names(history).select(
        "obs_id", "country", *SERIES_KEY, "datetime", *LAG_COLUMNS
    )
    rows = with_feature_names(cleaned).unionByName(history, allowMissingColumns=True)
    order = ["datetime", "feed_id", "obs_id"]
    series, baselines = run_concurrently(
        archive.sparkSession,
        lambda: with_row_features(
            select_series_rows(rows), SERIES_KEY, order, LOOKBACK, series_features
        ),
        lambda: Lookup(
            compute_country_baselines(rows, "datetime"), ["country", "datetime"]
        ),
    )
    return baselines.join_to(series.filter("feed_id IS NOT NULL")).withColumns(
        cyclic_time_features(F.col("datetime"))
    )


def with_weather_flags(rows: DataFrame) -> DataFrame:
    """Add the booleans ``is_raining``, null where precipitation is, and ``is_daytime``."""
    return rows.withColumns(
        {
            "is_raining": F.col("precip_mm") > 0,
            "is_daytime": F.hour("datetime").between(*DAYTIME_HOURS),
        }
    )


def with_day_baselines(readings: DataFrame) -> DataFrame:
    """Add ``obs_date`` and the country's figures for that day; null for rows without country or time."""
    dated = readings.withColumn("obs_date", F.col("last_updated").cast("date"))
    baselines = compute_country_baselines(
        dated, "obs_date", F.count("*").alias("country_day_rows")
    ).withColumnsRenamed(
        {
            "country_daily_mean_temp": "country_day_mean_temp",
            "country_daily_mean_wind": "country_day_mean_wind",
        }
    )
    return join_lookup(dated, baselines, ["country", "obs_date"])


def build_hourly_feature_table(
    readings: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Wind and solar potential per series and clock hour, with hour lags and 24-hour statistics.

    The window runs over hourly means, so its partitions are bounded by the calendar, however often a
    location reports.
    """
    hours = (
        readings.filter(all_present(*series_key, "last_updated"))
        .groupBy(*series_key, hour_start(F.col("last_updated")).alias("hour_start"))
        .agg(F.avg(wind_power()).alias("wind"), F.avg(solar_power()).alias("solar"))
        .withColumn("_hour", epoch_hours(F.col("hour_start")))
    )
    series = Window.partitionBy(*series_key).orderBy("_hour")
    past_day = series.rangeBetween(1 - HOURS_PER_DAY, Window.currentRow)
    features = {}
    for name in ("wind", "solar"):
        for lag in HOUR_LAGS:
            features[f"{name}_lag_{lag}h"] = F.max(name).over(
                series.rangeBetween(-lag, -lag)
            )
        features[f"{name}_mean_24h"] = F.avg(name).over(past_day)
        features[f"{name}_std_24h"] = F.coalesce(
            F.stddev_samp(name).over(past_day), F.lit(0.0)
        )
    return hours.withColumns(features | cyclic_time_features(F.col("hour_start"))).drop(
        "_hour"
    )
