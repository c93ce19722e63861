"""A merge-on-read Parquet table that supports upserts by primary key without a full rewrite.

Each write creates a folder of changed rows and is committed only once its marker file exists. An interrupted write
therefore leaves the table unchanged, and a replayed batch is skipped. The commit marker lists the folders of each
partition: its base (the first write or latest snapshot) and all later changes. Reads filter out superseded rows.
Key lookups and compaction touch only the affected partitions. This module never deletes files;
``superseded`` lists the folders that can be removed. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteospark.errors import MissingInputError
from meteospark.execution import create_small_dataframe
from meteospark.sources import files

_COMMIT_MARKER = "_committed.json"
_VERSION_FOLDER_PATTERN = re.compile(r"\d{12}-(changes|snapshot)")
_PARTITION_COLUMN = "table_part"


def partition_by_month(time_column: str) -> str:
    """Return a monthly ``partition`` expression for tables whose key includes a date or timestamp."""
    return f"year({time_column}) * 100 + month({time_column})"


def partition_by_id_range(id_column: str) -> str:
    """Return a ``partition`` expression that groups IDs into ranges of about one million."""
    return f"shiftright({id_column}, 20)"


@dataclass(frozen=True)
class _CommitState:
    """Contents of a commit marker. ``parts`` maps each partition to its folders, oldest first."""

    version: int
    schema: dict
    parts: dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``. Key columns must not be null.

    On a key conflict the last write wins, unless its ``precedence`` values are lower. ``partition`` is a SQL
    expression over the key and must be the same for all writes. A partition is compacted into a new snapshot
    after ``max_changes`` incremental writes, which keeps reads fast. Set ``clustered`` to skip the shuffle on
    write when the incoming rows of each partition are already concentrated in a few tasks.
    """

    spark: SparkSession
    root: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    max_changes: int = 16
    partition: str | None = None
    clustered: bool = False

    @property
    def version(self) -> int | None:
        """The latest committed version, or ``None`` before the first commit."""
        state = self._state()
        return state and state.version

    def has(self, version: int) -> bool:
        current_version = self.version
        return current_version is not None and current_version >= version

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        self.apply(df.withColumn("change", F.lit("upsert")), version)

    def apply(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Apply change records whose ``change`` is ``upsert``, ``remove`` or ``insert`` (for keys known to be new).

        Versions must increase, like streaming batch IDs. ``version`` defaults to the next version.
        """
        state = self._state()
        next_version = state.version + 1 if state else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        changes_df = changes_df if self.clustered else self._by_partition(changes_df)
        state = self._commit(
            changes_df,
            version,
            "changes" if state else "snapshot",
            state.parts if state else {},
        )
        retained_parts = {
            part: folders
            for part, folders in state.parts.items()
            if len(folders) <= self.max_changes
        }
        if parts_to_compact := [
            part for part in state.parts if part not in retained_parts
        ]:
            snapshot_df = self._by_partition(self._current(state, parts_to_compact))
            self._commit(
                snapshot_df.withColumn("change", F.lit("insert")),
                version,
                "snapshot",
                retained_parts,
            )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given ``keys``."""
        state = self._state()
        if state is None:
            raise MissingInputError(f"No table is stored at {self.root}")
        parts = list(state.parts)
        if keys is not None and self.partition:
            requested_parts = {
                f"{_PARTITION_COLUMN}={value}"
                for [value] in keys.selectExpr(self.partition).distinct().collect()
            }
            parts = [part for part in parts if part in requested_parts]
        return self._current(state, parts, keys)

    def superseded(self) -> list[str]:
        """Return the paths of folders made obsolete by later snapshots."""
        committed_folders = list(self._committed())
        state = self._state()
        active_folders = (
            {folder for folders in state.parts.values() for folder in folders}
            if state
            else set()
        )
        return [
            files.join_path(self.root, folder)
            for folder in reversed(committed_folders[1:])
            if folder not in active_folders
        ]

    def _current(
        self, state: _CommitState, parts: list[str], keys: DataFrame | None = None
    ) -> DataFrame:
        key_columns = list(self.key)
        schema = StructType.fromJson(state.schema)

        def scan(folder_slice: slice) -> DataFrame:
            paths = [
                files.join_path(self.root, folder, part)
                for part in parts
                for folder in state.parts[part][folder_slice]
            ]
            df = (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else create_small_dataframe(self.spark, [], schema)
            )
            return df if keys is None else df.join(keys, key_columns, "left_semi")

        current_df = scan(slice(None))
        if any(len(state.parts[part]) > 1 for part in parts):
            rank = F.struct(*self.precedence, "_version")
            candidates_df = scan(slice(1, None)).filter("change != 'insert'")
            if self.precedence:
                candidates_df = candidates_df.unionByName(
                    scan(slice(1)).join(candidates_df, key_columns, "left_semi")
                )
            max_rank_df = candidates_df.groupBy(*key_columns).agg(
                F.max(rank).alias("_winner")
            )
            current_df = current_df.join(max_rank_df, key_columns, "left").filter(
                F.col("_winner").isNull() | (rank >= F.col("_winner"))
            )
        data_columns = (
            name for name in schema.names if name not in ("change", "_version")
        )
        return current_df.filter("change != 'remove'").selectExpr(*data_columns)

    def _by_partition(self, df: DataFrame) -> DataFrame:
        if not self.partition:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, F.expr(self.partition))
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def _commit(
        self,
        df: DataFrame,
        version: int,
        commit_type: str,
        retained_parts: dict[str, list[str]],
    ) -> _CommitState:
        """Write and commit a version folder, listing it after the retained folders of each partition written."""
        folder = f"{version:012d}-{commit_type}"
        path = files.join_path(self.root, folder)
        versioned_df = df.withColumn("_version", F.lit(version).cast("long"))
        if self.partition:
            partitioned_df = versioned_df.withColumn(
                _PARTITION_COLUMN, F.expr(self.partition)
            )
            partitioned_df.write.parquet(
                path, mode="overwrite", partitionBy=_PARTITION_COLUMN
            )
            written_parts = [
                name
                for name in files.list_names(self.spark, path)
                if name.startswith(_PARTITION_COLUMN)
            ]
        else:
            versioned_df.write.parquet(path, mode="overwrite")
            written_parts = [""]
        parts = retained_parts | {
            part: [*retained_parts.get(part, []), folder] for part in written_parts
        }
        state = _CommitState(version, versioned_df.schema.jsonValue(), parts)
        files.publish_json(
            self.spark, files.join_path(path, _COMMIT_MARKER), vars(state)
        )
        return state

    def _committed(self) -> Iterator[str]:
        """Return the names of the committed folders, newest first."""
        names = filter(
            _VERSION_FOLDER_PATTERN.fullmatch,
            reversed(files.list_names(self.spark, self.root)),
        )
        return (
            name
            for name in names
            if files.exists(
                self.spark, files.join_path(self.root, name, _COMMIT_MARKER)
            )
        )

    def _state(self) -> _CommitState | None:
        latest_folder = next(self._committed(), None)
        return latest_folder and _CommitState(
            **files.read_json(
                self.spark, files.join_path(self.root, latest_folder, _COMMIT_MARKER)
            )
        )
