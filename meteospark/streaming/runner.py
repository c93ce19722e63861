"""Read a table as a file stream and process all available micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meteospark import settings
from meteospark.errors import ChangedInputError
from meteospark.execution import create_session_with_conf
from meteospark.functions.values import nan_to_null, quoted
from meteospark.sources import files
from meteospark.sources.keyed_table import KeyedTable
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import Table
from meteospark.sources.tables import find_tables, require_columns, scan_table

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_SOURCE_FILES = "source_files.parquet"

BatchWriter = Callable[[DataFrame, int], None]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    output: OutputFolder,
    batches: int = DEFAULT_BATCHES,
    more_columns: Sequence[str] = (),
) -> DataFrame:
    """Stream a table's files in place, splitting the backlog into roughly ``batches`` micro-batches.

    New files may be added. Raises ``ChangedInputError`` if a file from a previous run was modified or deleted.
    """
    [path] = find_tables(spark, data_dir, table)
    _require_only_new_files(path, output)
    file_count, _ = files.get_file_count_and_size(spark, path)
    if not files.is_folder(spark, path):
        # Spark streams only directories and glob patterns, so match a single file with a glob.
        folder, _, name = path.rpartition("/")
        path = files.join_path(folder, f"[{name[0]}]{name[1:]}")
    reader = spark.readStream.option(
        "maxFilesPerTrigger", min(max(file_count // batches, 1), MAX_FILES_PER_BATCH)
    )
    stream = scan_table(spark, path, table, reader)
    columns = dict.fromkeys([*table.columns, *more_columns])
    require_columns(stream, columns, table.name)
    return nan_to_null(stream.selectExpr(*map(quoted, columns)))


def _require_only_new_files(path: str, output: OutputFolder) -> None:
    """Check that previously seen files are unchanged, and add new files to the manifest.

    Spark tracks files by name, so it would miss rows appended to a file and double-count a rewritten table.
    """
    source_files = files.list_files(output.spark, path)
    manifest_path = output.path(_SOURCE_FILES)
    if files.exists(output.spark, manifest_path):
        seen_files = output.spark.read.schema(source_files.schema).parquet(
            manifest_path
        )
        if changed_file := seen_files.subtract(source_files).first():
            raise ChangedInputError(
                f"{changed_file.path} has changed or gone since it was read. Use a new output folder."
            )
        source_files = source_files.subtract(seen_files)
    source_files.write.parquet(manifest_path, mode="append")


def stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own shuffle partition count for streaming aggregations.

    Spark keeps one state store per shuffle partition.
    """
    return create_session_with_conf(
        spark, {"spark.sql.shuffle.partitions": settings.STATE_PARTITIONS.get(spark)}
    )


def run_available_batches(
    stream: DataFrame, output: OutputFolder, write_batch: BatchWriter
) -> None:
    """Call ``write_batch`` on every available micro-batch, resuming from the stream's checkpoint."""
    _await_termination(_writer(stream, output, write_batch).start())


def upsert_available_batches(
    aggregated_stream: DataFrame, output: OutputFolder, table: KeyedTable
) -> None:
    """Like ``run_available_batches``, but upsert a streaming aggregation's updated rows into ``table``."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch is already stored, but must still be evaluated for Spark to commit its state.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(updates_df, batch_id)

    _await_termination(
        _writer(aggregated_stream, output, write_batch).outputMode("update").start()
    )


def _writer(
    stream: DataFrame, output: OutputFolder, write_batch: BatchWriter
) -> DataStreamWriter:
    writer = stream.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    return writer.option("checkpointLocation", output.path("checkpoint"))


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
