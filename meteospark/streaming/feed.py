"""Streaming jobs for the live feed of raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import materialize, run_concurrently
from meteospark.functions.times import parse_reading_time
from meteospark.functions.values import all_present
from meteospark.operators.feed import current_readings, filter_invalid_keys
from meteospark.sources.keyed_table import (
    KeyedTable,
    partition_by_id_range,
    partition_by_month,
)
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import LOCATION_KEY, READING_KEY, WEATHER_FEED
from meteospark.streaming.runner import (
    DEFAULT_BATCHES,
    run_available_batches,
    stream_table,
)
from meteospark.streaming.totals import add_to_totals


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert the latest message for each reading into ``current_readings``, in metric units.

    The highest ``feed_id`` takes precedence regardless of arrival order, so batches are written without
    reading the table. Messages with invalid keys are appended to ``rejected_messages`` with the reason.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_ingest_feed")
    table = KeyedTable(
        spark,
        output.path("current_readings"),
        READING_KEY,
        precedence=["feed_id"],
        partition=partition_by_month("last_updated"),
    )

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.upsert(current_readings(messages), batch_id),
            lambda: output.append_batch(
                "rejected_messages", filter_invalid_keys(messages), batch_id
            ),
        )

    run_available_batches(
        stream_table(spark, data_dir, WEATHER_FEED, output, batches),
        output,
        write_batch,
    )
    return table.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain ``feed_quality``: counts of deliveries, distinct messages and quality issues per received date.

    Messages are deduplicated no matter how late they are redelivered. Previously seen IDs are stored
    in ``seen_messages``, and each batch reads only the partitions that cover its IDs.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_feed_quality")
    table = KeyedTable(
        spark,
        output.path("feed_quality"),
        ["received_date"],
        partition=partition_by_month("received_date"),
    )
    seen_table = KeyedTable(
        spark,
        output.path("seen_messages"),
        ["feed_id"],
        partition=partition_by_id_range("feed_id"),
    )
    issue_flags = {
        "missing_names": ~all_present(*LOCATION_KEY),
        "bad_times": parse_reading_time(F.col("last_updated")).isNull(),
        "missing_wind": F.coalesce("wind_kph", "wind_mph").isNull(),
        "missing_solar": ~all_present("uv_index", "cloud"),
    }

    def write_batch(deliveries: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        messages = deliveries.groupBy(
            "feed_id",
            F.col("received_at").cast("date").alias("received_date"),
            *(flag.alias(name) for name, flag in issue_flags.items()),
        ).agg(F.count("*").alias("deliveries"))
        if seen_table.version is None:
            messages = messages.withColumn("first_batch", F.lit(batch_id).cast("long"))
        else:
            seen_messages = seen_table.read(keys=deliveries.select("feed_id"))
            messages = messages.join(seen_messages, "feed_id", "left").na.fill(
                {"first_batch": batch_id}
            )

        messages = materialize(messages)
        is_new = F.col("first_batch") == batch_id
        seen_table.apply(
            messages.filter(is_new).selectExpr(
                "feed_id", "first_batch", "'insert' AS change"
            ),
            batch_id,
        )
        counts = messages.groupBy("received_date").agg(
            F.sum("deliveries").alias("deliveries"),
            F.count_if(is_new).alias("messages"),
            *(F.count_if(is_new & F.col(name)).alias(name) for name in issue_flags),
        )
        add_to_totals(table, counts, batch_id)

    run_available_batches(
        stream_table(spark, data_dir, WEATHER_FEED, output, batches),
        output,
        write_batch,
    )
    return table.read()
