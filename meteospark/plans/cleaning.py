"""Data cleaning jobs: timestamp parsing, deduplication, unit conversion, outlier handling and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import materialize, run_concurrently
from meteospark.functions.times import parse_reading_time
from meteospark.functions.units import converted_count, coalesce_metric_values
from meteospark.functions.values import null_count
from meteospark.operators import feed, outliers
from meteospark.operators.imputation import (
    fill_with_hierarchical_medians,
    fill_within_groups,
)
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import (
    LOCATION_KEY,
    MEASURE_LIMITS,
    MEASURES,
    WEATHER_CLEAN,
    WEATHER_FEED,
    WEATHER_OBS,
    WEATHER_TEXT_COLUMNS,
)
from meteospark.sources.tables import find_tables, read_table

# Measures that are prone to sensor spikes.
CLIPPED_COLUMNS = ("temperature_celsius", "wind_kph", "gust_kph", "pressure_mb")


def _read_valid_ranges(
    spark: SparkSession, data_dir: str
) -> dict[str, outliers.ValidRange]:
    return outliers.collect_valid_ranges(
        read_table(spark, data_dir, MEASURE_LIMITS), MEASURES
    )


def clean_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``weather_clean`` from the raw feed: one validated, imputed row per reading, in metric units.

    Messages are deduplicated to the latest per reading. Values outside ``measure_limits`` are set to
    null, and nulls are imputed with the location's median, or its mode for text columns. Messages with
    invalid keys are written to ``rejected_messages``, and counts of all changes to ``cleaning_report.json``.
    """
    find_tables(spark, data_dir, WEATHER_FEED, MEASURE_LIMITS)
    messages_df = read_table(spark, data_dir, WEATHER_FEED)
    output = OutputFolder.for_job(spark, out_dir, "clean_weather")
    readings_df, valid_ranges, message_count, rejected_count = run_concurrently(
        spark,
        lambda: materialize(feed.current_readings(messages_df.drop("received_at"))),
        lambda: _read_valid_ranges(spark, data_dir),
        messages_df.count,
        lambda: output.write_table(
            "rejected_messages", feed.filter_invalid_keys(messages_df)
        ).count(),
    )
    valid_df = outliers.nullify_out_of_range(readings_df, valid_ranges)

    def count_rows_and_nulls(df: DataFrame) -> tuple[int, int]:
        return tuple(
            df.agg(
                F.count("*"), F.coalesce(F.sum(null_count(df.columns)), F.lit(0))
            ).first()
        )

    def write_cleaned() -> DataFrame:
        text_cols = [name for name in WEATHER_TEXT_COLUMNS if name not in LOCATION_KEY]
        return output.write_table(
            WEATHER_CLEAN.name,
            fill_within_groups(valid_df, LOCATION_KEY, MEASURES, text_cols),
        )

    cleaned_df, (reading_count, source_nulls), (_, nulls_before_fill) = (
        run_concurrently(
            spark,
            write_cleaned,
            lambda: count_rows_and_nulls(readings_df),
            lambda: count_rows_and_nulls(valid_df),
        )
    )
    _, nulls_after_fill = count_rows_and_nulls(cleaned_df)
    output.write_json(
        "cleaning_report",
        {
            "messages": message_count,
            "rejected_messages": rejected_count,
            "duplicates": message_count - rejected_count - reading_count,
            "readings": reading_count,
            "outliers": nulls_before_fill - source_nulls,
            "filled_values": nulls_before_fill - nulls_after_fill,
            "unfilled_values": nulls_after_fill,
        },
    )
    return cleaned_df


def parse_feed_times(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse each message's timestamp string and flag it as ``ok``, ``missing`` or ``invalid``.

    If ``strict`` is set and any timestamps cannot be parsed, raise an error reporting their count.
    """
    messages_df = (
        read_table(spark, data_dir, WEATHER_FEED)
        .select("feed_id", "last_updated")
        .distinct()
    )
    if strict:
        feed.require_valid_times(messages_df)
    raw_time = F.col("last_updated")
    return messages_df.select(
        "feed_id",
        raw_time.alias("time_text"),
        parse_reading_time(raw_time).alias("datetime"),
        feed.time_status(raw_time).alias("status"),
    )


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest message per reading, and count corrections and redeliveries."""
    deliveries_df = feed.summarize_deliveries(read_table(spark, data_dir, WEATHER_FEED))
    return deliveries_df.withColumnRenamed("last_updated", "datetime")


def standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's seven convertible measures in metric units, with a count of the conversions."""
    metric_cols = (
        value.alias(name) for name, value in coalesce_metric_values().items()
    )
    messages_df = read_table(spark, data_dir, WEATHER_FEED)
    return messages_df.select(
        "feed_id", *metric_cols, converted_count().alias("converted_count")
    ).distinct()


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's out-of-range and sentinel values, with the limit that each one violates."""
    find_tables(spark, data_dir, WEATHER_OBS, MEASURE_LIMITS)
    archive_df = read_table(spark, data_dir, WEATHER_OBS)
    return outliers.list_out_of_range(
        archive_df, _read_valid_ranges(spark, data_dir), ["obs_id"]
    )


def clip_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip temperature, wind, gust and pressure outliers to per-country Tukey fences.

    Wind speed is cubed in the label, so a single spike can outweigh all other labels. The fences are
    written to ``outlier_fences``.
    """
    df = read_table(spark, data_dir, WEATHER_OBS).select(
        "obs_id", "country", *CLIPPED_COLUMNS
    )
    output = OutputFolder.for_job(spark, out_dir, "clip_outliers")
    fences_df = output.write_table(
        "outlier_fences",
        outliers.compute_group_fences(df, CLIPPED_COLUMNS, ["country"]),
    )
    return outliers.clip_to_fences(df, fences_df, CLIPPED_COLUMNS, ["country"])


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the archive's null measures with the location median, falling back to country and global medians."""
    df = read_table(spark, data_dir, WEATHER_OBS, spread=True).select(
        "obs_id", *LOCATION_KEY, *MEASURES
    )
    return fill_with_hierarchical_medians(df, MEASURES, LOCATION_KEY, ["country"]).drop(
        *LOCATION_KEY
    )
