"""Handle data skew by detecting groups too large for one task and splitting them into ordered chunks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark import settings
from meteospark.execution import materialize
from meteospark.operators.lookups import find_hot_keys, count_group_rows, join_null_safe

CHUNK_ID = "_piece"

# Cap on the number of shuffle partitions. Once it is reached, chunk size grows instead.
_MAX_CHUNKS = 100_000


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into non-skewed rows and, if there are any, rows with hot keys."""

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_rows: int = 0

    def hot_pieces(self, order_by: Sequence[Column | str]) -> DataFrame:
        return cut_into_pieces(self.hot, self.keys, order_by, self.hot_rows)


def cut_into_pieces(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Range-partition the rows and add a ``CHUNK_ID`` that is non-decreasing along ``order_by`` within each group.

    Spark picks range boundaries by sampling, so the result is materialized to give all consumers the same chunks.
    """
    partitioned_df = df.repartitionByRange(
        compute_chunk_count(df.sparkSession, row_count), *keys, *order_by
    )
    return materialize(partitioned_df.withColumn(CHUNK_ID, F.spark_partition_id()))


def compute_chunk_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that keeps chunks within the group row limit, with headroom for uneven ranges."""
    required_chunks = math.ceil(2 * row_count / settings.MAX_GROUP_ROWS.get(spark))
    return min(max(required_chunks, spark.sparkContext.defaultParallelism), _MAX_CHUNKS)


def separate_hot_groups(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> SkewSplit:
    """Separate groups with more than ``spark.meteospark.maxGroupRows`` rows from the rest.

    Runs one count aggregation over the key columns, unless a known ``row_count`` rules out hot groups.
    """
    if row_count is not None and row_count <= settings.MAX_GROUP_ROWS.get(
        df.sparkSession
    ):
        return SkewSplit(keys, df)
    hot_keys = find_hot_keys(count_group_rows(df, keys))
    if hot_keys is None:
        return SkewSplit(keys, df)
    return SkewSplit(
        keys,
        ordinary=join_null_safe(df, hot_keys.sizes, keys, "left_anti"),
        hot=join_null_safe(df, hot_keys.sizes, keys, "left_semi"),
        hot_rows=hot_keys.total_rows,
    )
