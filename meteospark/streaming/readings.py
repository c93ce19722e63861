"""Streaming jobs for archived readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteospark.functions.power import solar_power, wind_power
from meteospark.functions.values import all_present
from meteospark.operators.features import (
    LOOKBACK,
    SERIES_KEY,
    select_series_rows,
    series_features,
)
from meteospark.operators.ordering import get_last_n_per_key
from meteospark.sources.keyed_table import KeyedTable, partition_by_month
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import LAG_COLUMNS, WEATHER_OBS
from meteospark.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_batches,
    stateful_session,
    stream_table,
    upsert_available_batches,
)

_ORDER_COLUMNS = ("datetime", "obs_id")
_LOCATION_PARTITION = "pmod(xxhash64(location_name), 16)"
_READINGS = WEATHER_OBS.only(
    "obs_id",
    "country",
    "location_name",
    "last_updated",
    "temperature_celsius",
    "wind_kph",
    "cloud",
    "uv_index",
)


def stream_country_daily_potential(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain ``country_daily_potential``: observed wind and solar potential per country and day.

    The averages are held in Spark's state store, which grows by one entry per country and day.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_country_daily_potential")
    key_columns = ["country", "obs_date"]
    table = KeyedTable(
        spark,
        output.path("country_daily_potential"),
        key_columns,
        partition=partition_by_month("obs_date"),
    )
    daily_aggregates = (
        stream_table(stateful_session(spark), data_dir, _READINGS, output, batches)
        .filter(all_present("country", "last_updated"))
        .groupBy("country", F.col("last_updated").cast("date").alias("obs_date"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(wind_power()).alias("mean_wind_power"),
            F.avg(solar_power()).alias("mean_solar_power"),
            F.avg("temperature_celsius").alias("mean_temperature_celsius"),
            F.avg("wind_kph").alias("mean_wind_kph"),
        )
    )
    upsert_available_batches(daily_aggregates, output, table)
    return table.read()


def _compute_latest_features(readings: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute features for the latest reading in each series, with their input readings in ``recent``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(*_ORDER_COLUMNS)
    features = series_features(series_window)
    state_columns = {
        "recent": F.collect_list(F.struct(*_ORDER_COLUMNS, *LAG_COLUMNS)).over(
            series_window
        ),
        "is_last": F.lead("obs_id").over(series_window).isNull(),
    }
    latest_df = (
        get_last_n_per_key(readings, SERIES_KEY, _ORDER_COLUMNS, LOOKBACK + 1)
        .withColumns(features | state_columns)
        .filter("is_last")
    )
    return latest_df.join(counts, list(SERIES_KEY)).select(
        *SERIES_KEY, "readings", "obs_id", "datetime", *features, "recent"
    )


def stream_location_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain ``location_features``: lag and rolling features for each location's latest reading.

    The table also stores each location's last three readings, so late readings can be merged in
    event-time order. Each batch is reduced to three readings per location before the shuffle.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_location_features")
    table = KeyedTable(
        spark,
        output.path("location_features"),
        SERIES_KEY,
        partition=_LOCATION_PARTITION,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = select_series_rows(batch_df).select(
            *SERIES_KEY, *_ORDER_COLUMNS, *LAG_COLUMNS
        )
        counts = readings.groupBy(*SERIES_KEY).agg(F.count("*").alias("readings"))
        if table.version is not None:
            existing_df = table.read(keys=counts.select(*SERIES_KEY))
            readings = readings.unionByName(
                existing_df.select(*SERIES_KEY, F.inline("recent"))
            )
            counts = counts.unionByName(existing_df.select(*SERIES_KEY, "readings"))
            counts = counts.groupBy(*SERIES_KEY).agg(
                F.sum("readings").alias("readings")
            )
        table.upsert(_compute_latest_features(readings, counts), batch_id)

    run_available_batches(
        stream_table(spark, data_dir, _READINGS, output, batches), output, write_batch
    )
    return table.read().drop("recent")
