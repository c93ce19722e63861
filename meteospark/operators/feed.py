"""Validate and deduplicate raw feed messages, and convert them to readings in metric units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError
from meteospark.functions.times import parse_reading_time, time_column
from meteospark.functions.units import IMPERIAL_CONVERSIONS, coalesce_metric_values
from meteospark.functions.values import all_present
from meteospark.operators.ordering import get_latest_per_key
from meteospark.sources.schemas import READING_KEY


def time_status(raw_time: Column) -> Column:
    """Classify a timestamp string as ``ok``, ``missing`` (null or empty) or ``invalid`` (unparseable)."""
    is_missing = raw_time.isNull() | (raw_time == "")
    return (
        F.when(is_missing, "missing")
        .when(parse_reading_time(raw_time).isNull(), "invalid")
        .otherwise("ok")
    )


def require_valid_times(messages: DataFrame, column: str = "last_updated") -> None:
    """Raise ``DataQualityError`` with the failure counts if any timestamp is missing or unparseable."""
    status = time_status(F.col(column))
    invalid_count, missing_count = messages.agg(
        F.count_if(status == "invalid"), F.count_if(status == "missing")
    ).first()
    if invalid_count or missing_count:
        raise DataQualityError(
            f"{invalid_count + missing_count} unreadable times in {column}: {invalid_count} invalid, {missing_count} missing"
        )


def convert_to_metric(messages: DataFrame) -> DataFrame:
    """Fill missing metric values from their imperial equivalents, then drop the imperial columns."""
    return messages.withColumns(coalesce_metric_values()).drop(
        *(conversion.column for conversion in IMPERIAL_CONVERSIONS.values())
    )


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Parse ``last_updated`` and keep messages or archive rows with a country, location and valid timestamp."""
    return df.withColumn("last_updated", time_column(df, "last_updated")).filter(
        all_present(*READING_KEY)
    )


def filter_invalid_keys(df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_valid_keys``, with their original values and a ``reason`` column."""
    reason = (
        F.when(F.col("country").isNull(), "missing_country")
        .when(F.col("location_name").isNull(), "missing_location")
        .when(F.col("last_updated").isNull(), "missing_time")
        .when(time_column(df, "last_updated").isNull(), "unreadable_time")
    )
    return df.withColumn("reason", reason).filter("reason IS NOT NULL")


def current_readings(messages: DataFrame) -> DataFrame:
    """Return the latest message for each reading key, in metric units."""
    return get_latest_per_key(
        convert_to_metric(filter_valid_keys(messages)), READING_KEY, "feed_id"
    )


def summarize_deliveries(messages: DataFrame) -> DataFrame:
    """Return each reading's latest message, first arrival time, and message and delivery counts."""
    per_message_df = (
        filter_valid_keys(messages)
        .groupBy(*READING_KEY, "feed_id")
        .agg(
            F.min("received_at").alias("received_at"), F.count("*").alias("deliveries")
        )
    )
    return per_message_df.groupBy(*READING_KEY).agg(
        F.max("feed_id").alias("feed_id"),
        F.max_by("received_at", "feed_id").alias("received_at"),
        F.min("received_at").alias("first_received_at"),
        F.count("*").alias("messages"),
        F.sum("deliveries").alias("deliveries"),
    )
