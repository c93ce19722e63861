"""Ingestion and export jobs: CSV landing files, feed upserts and the CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import materialize, run_concurrently
from meteospark.operators.csv_drops import CsvLandingFiles
from meteospark.operators.feed import (
    current_readings,
    filter_valid_keys,
    filter_invalid_keys,
)
from meteospark.operators.lookups import broadcast_if_small
from meteospark.operators.ordering import get_latest_per_key
from meteospark.sources import files
from meteospark.sources.csv_files import read_csv, read_lines
from meteospark.sources.keyed_table import KeyedTable, partition_by_month
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import (
    CSV_LINES,
    READING_KEY,
    WEATHER_COLUMNS,
    WEATHER_FEED,
    WEATHER_OBS,
)
from meteospark.sources.tables import find_tables, find_table_path, read_table

LANDING_FOLDER = "csv_drops"


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``csv_lines`` table, falling back to the raw lines of the files in ``csv_drops``."""
    landing_dir = files.join_path(data_dir, LANDING_FOLDER)
    if find_table_path(spark, data_dir, CSV_LINES) is None and files.exists(
        spark, landing_dir
    ):
        return read_lines(spark, landing_dir)
    return read_table(spark, data_dir, CSV_LINES, spread=True)


def ingest_weather_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV landing files into the typed table ``csv_readings``, regardless of their column order.

    Files missing a weather column, and lines with an unclosed quote, the wrong field count or an unparseable
    timestamp or number, are written to ``rejected_lines`` with the rejection reason.
    When reading from a folder, ``dropped_files`` maps each ``file_id`` to its path.
    """
    lines = _read_landing_lines(spark, data_dir)
    landing_files = CsvLandingFiles(lines)
    tables = {
        "csv_readings": landing_files.readings(),
        "rejected_lines": landing_files.rejected_lines(),
    }
    if "file_path" in lines.columns:
        tables["dropped_files"] = lines.select("file_id", "file_path").distinct()
    return OutputFolder.for_job(spark, out_dir, "ingest_weather_csv").write_tables(
        tables
    )["csv_readings"]


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, malformed lines and invalid timestamps for each landing file."""
    return CsvLandingFiles(_read_landing_lines(spark, data_dir)).audit()


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's column types from all of its lines to detect schema drift."""
    return CsvLandingFiles(_read_landing_lines(spark, data_dir)).inferred_types()


def export_weather_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive as ``weather_obs.csv`` and return what reads back from those files.

    CSV cannot tell empty text or NaN from a missing value; everything else survives unchanged.
    """
    archive = read_table(spark, data_dir, WEATHER_OBS, spread=True)
    path = OutputFolder.for_job(spark, out_dir, "export_weather_csv").write_csv(
        WEATHER_OBS.name, archive
    )
    return read_csv(spark, path, WEATHER_OBS)


def _merge_observations(archive: KeyedTable, observations: DataFrame) -> None:
    """Upsert new and corrected observations. Matching feed-inserted rows keep their values but are marked updated."""
    latest = get_latest_per_key(filter_valid_keys(observations), READING_KEY, "obs_id")
    select_exprs = [*WEATHER_COLUMNS, "obs_id AS source_id", "'kept' AS outcome"]
    if archive.version is None:
        archive.upsert(latest.selectExpr(*select_exprs))
        return
    join_keys = list(READING_KEY)
    existing = archive.read()
    joined = latest.join(
        existing.select(*join_keys, "source_id", "outcome"), join_keys, "left"
    )
    upserts = joined.filter(
        "outcome IS NULL OR outcome = 'kept' AND obs_id > source_id"
    ).selectExpr(*select_exprs)
    matched_inserts = existing.filter("outcome = 'inserted'").join(
        observations, join_keys, "left_semi"
    )
    archive.upsert(
        upserts.unionByName(matched_inserts.withColumn("outcome", F.lit("updated")))
    )


def upsert_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected feed messages into the stored archive, keeping the latest row per reading.

    The first run loads ``weather_obs`` into the keyed table ``archive``. Each run then writes only the readings
    that are new or have a newer version in the feed or a changed ``weather_obs``. ``outcome`` records each row's
    origin: ``kept`` from the archive, or ``updated`` or ``inserted`` by the feed.
    """
    observations_path, _ = find_tables(spark, data_dir, WEATHER_OBS, WEATHER_FEED)
    observations = read_table(spark, data_dir, WEATHER_OBS, spread=True)
    feed = read_table(spark, data_dir, WEATHER_FEED)
    output = OutputFolder.for_job(spark, out_dir, "upsert_feed")
    archive = KeyedTable(
        spark,
        output.path("archive"),
        READING_KEY,
        partition=partition_by_month("last_updated"),
    )

    def sync_observations() -> None:
        fingerprint = files.fingerprint(spark, observations_path)
        output.run_stage(
            "observations",
            lambda _: _merge_observations(archive, observations),
            inputs=fingerprint,
        )

    messages, *_ = run_concurrently(
        spark,
        lambda: materialize(current_readings(feed)),
        sync_observations,
        lambda: output.write_table(
            "rejected_observations", filter_invalid_keys(observations)
        ),
        lambda: output.write_table("rejected_messages", filter_invalid_keys(feed)),
    )
    existing = archive.read(keys=broadcast_if_small(messages.select(*READING_KEY)))
    joined = messages.join(
        existing.select(*READING_KEY, "source_id", "outcome"), list(READING_KEY), "left"
    )
    upserts = joined.filter(
        "outcome IS NULL OR outcome = 'kept' OR feed_id > source_id"
    )
    outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted")
    change_type = F.when(F.col("outcome").isNull(), "insert").otherwise("upsert")
    changes = upserts.withColumns(
        {"source_id": F.col("feed_id"), "outcome": outcome, "change": change_type}
    )
    archive.apply(
        changes.selectExpr(*WEATHER_COLUMNS, "source_id", "outcome", "change")
    )
    return archive.read()
