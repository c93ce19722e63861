"""Managed output folder for a job's tables, documents and models."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meteospark.errors import UnmanagedOutputDirError, MissingInputError
from meteospark.execution import map_concurrently, get_checkpoint_dir
from meteospark.sources import files
from meteospark.sources.csv_files import csv_writer

log = logging.getLogger(__name__)

_OWNERSHIP_MARKER = "_meteospark_output"
_OWNERSHIP_NOTE = "Jobs replace the tables, models and reports in this folder.\n"
_ATTEMPT_MARKER = "_last_attempt"


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder. Tables are written as ``<name>.parquet``, so downstream jobs can use it as input."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """The folder ``out_dir``, or without one a new folder under ``spark.checkpoint.dir``.

        Jobs replace their earlier results, so ``out_dir`` must be new, empty, or an output folder already.
        """
        if out_dir is None:
            out_dir = files.join_path(
                get_checkpoint_dir(spark),
                "meteospark",
                f"{job_name}-{uuid.uuid4().hex}",
            )
        folder = cls(spark, str(out_dir))
        if not files.exists(spark, folder.path(_OWNERSHIP_MARKER)):
            if files.list_names(spark, folder.root):
                raise UnmanagedOutputDirError(
                    f"{out_dir} is neither empty nor the output folder of an earlier job."
                )
            folder.write_text(_OWNERSHIP_MARKER, _OWNERSHIP_NOTE)
        log.info("%s writes to %s", job_name, out_dir)
        return folder

    def path(self, *names: str) -> str:
        return files.join_path(self.root, *names)

    def subfolder(self, *names: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(*names))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return a DataFrame backed by the written files."""
        path = self.path(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write a table as a folder of CSV files, overwriting any existing one, and return its path."""
        path = self.path(f"{name}.csv")
        csv_writer(df).mode("overwrite").save(path)
        return path

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._existing(f"{name}.parquet"))

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table as its own partition. Replaying the batch overwrites that partition."""
        df.write.mode("overwrite").parquet(
            self.path(f"{name}.parquet", f"batch_id={batch_id}")
        )

    def write_json(self, name: str, document: Any) -> None:
        files.write_json(self.spark, self.path(f"{name}.json"), document)

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, self._existing(f"{name}.json"))

    def write_text(self, file_name: str, text: str) -> None:
        files.write_text(self.spark, self.path(file_name), text)

    def run_stage(
        self,
        name: str,
        action: Callable[["OutputFolder"], Any],
        upstream: "Stage | None" = None,
        inputs: str = "",
    ) -> "Stage":
        """Run ``action`` on the subfolder ``name``, unless the last attempt completed with the same inputs.

        The completion marker is written last. It records the run ID of the ``upstream`` stage and the description
        of any other ``inputs``, so a stage is rerun if it was only partially written or its inputs changed.
        """
        folder = self.subfolder(name)
        lineage = {"after": upstream and upstream.run_id, "inputs": inputs}
        if files.exists(self.spark, folder.path(_ATTEMPT_MARKER)):
            last_attempt = Stage(
                folder, files.read_text(self.spark, folder.path(_ATTEMPT_MARKER))
            )
            if (
                files.exists(self.spark, last_attempt.marker)
                and files.read_json(self.spark, last_attempt.marker) == lineage
            ):
                log.info("Keeping the finished stage %s", folder.root)
                return last_attempt
        stage = Stage(folder, uuid.uuid4().hex)
        folder.write_text(_ATTEMPT_MARKER, stage.run_id)
        folder.write_text(_OWNERSHIP_MARKER, _OWNERSHIP_NOTE)
        action(folder)
        files.publish_json(self.spark, stage.marker, lineage)
        return stage

    def _existing(self, name: str) -> str:
        if not files.exists(self.spark, self.path(name)):
            raise MissingInputError(f"No {name} in {self.root}")
        return self.path(name)


@dataclass(frozen=True)
class Stage:
    """A completed stage of a resumable job: its output folder and the ID of the run that produced it."""

    folder: OutputFolder
    run_id: str

    @property
    def marker(self) -> str:
        return self.folder.path(f"_finished_{self.run_id}.json")
