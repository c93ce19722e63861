"""Row numbering, running totals and deduplication, without sending an unbounded group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.functions.values import quoted
from meteospark.operators.hot_groups import (
    CHUNK_ID,
    compute_chunk_count,
    separate_hot_groups,
)
from meteospark.operators.lookups import broadcast_if_small, join_null_safe

POSITION = "row_position"
PRECEDING_WEIGHT = "_before"
TOTAL_WEIGHT = "_total"

SortOrder = Sequence[Column | str]


def number_rows(df: DataFrame, order_by: SortOrder) -> tuple[DataFrame, int]:
    """Add a zero-based global row number as ``POSITION``, and return the result with its row count.

    ``order_by`` must define a total order. Rows are range-partitioned, then sorted and numbered within
    each partition; only each partition's size and first ID are collected to the driver.
    """
    chunk_count = compute_chunk_count(df.sparkSession, df.count())
    sorted_df = materialize(
        df.repartitionByRange(chunk_count, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                CHUNK_ID: F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    chunk_stats = (
        sorted_df.groupBy(CHUNK_ID).agg(F.count("*"), F.min("_serial")).collect()
    )
    actual_chunk_count = 1 + max(
        (chunk_id for chunk_id, _, _ in chunk_stats), default=0
    )
    sizes = [0] * actual_chunk_count
    first_ids = [0] * actual_chunk_count
    for chunk_id, size, first_id in chunk_stats:
        sizes[chunk_id], first_ids[chunk_id] = size, first_id
    offsets = (
        start - first_id
        for start, first_id in zip(accumulate(sizes, initial=0), first_ids)
    )
    position = F.expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[{CHUNK_ID}]"
    )
    return sorted_df.withColumn(POSITION, position).drop(CHUNK_ID, "_serial"), sum(
        sizes
    )


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            PRECEDING_WEIGHT: F.sum(weight).over(running_window) - weight,
            TOTAL_WEIGHT: F.sum(weight).over(full_window),
        }
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    weight: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``PRECEDING_WEIGHT``, the group's running total excluding the current row, and its ``TOTAL_WEIGHT``.

    Without a weight, these are the zero-based row number and the group size. Hot groups are summed
    per chunk, and each chunk is then offset by the total of the preceding chunks.
    """
    weight = F.lit(1) if weight is None else weight
    skew_split = separate_hot_groups(df, keys, row_count)
    non_skewed_df = _with_window_totals(skew_split.ordinary, keys, order_by, weight)
    if skew_split.hot is None:
        return non_skewed_df

    chunked_df = skew_split.hot_pieces(order_by)
    chunk_keys = [*keys, CHUNK_ID]
    chunk_weights_df = chunked_df.groupBy(*chunk_keys).agg(
        F.sum(weight).alias("_weight")
    )
    offsets_df = _with_window_totals(
        chunk_weights_df, keys, [CHUNK_ID], F.col("_weight")
    ).select(*chunk_keys, F.col(PRECEDING_WEIGHT).alias("_offset"), TOTAL_WEIGHT)
    local_totals_df = _with_window_totals(
        chunked_df, chunk_keys, order_by, weight
    ).drop(TOTAL_WEIGHT)
    skewed_df = join_null_safe(
        local_totals_df,
        broadcast_if_small(materialize(offsets_df)),
        chunk_keys,
        "inner",
    )
    skewed_df = skewed_df.withColumn(
        PRECEDING_WEIGHT, F.col(PRECEDING_WEIGHT) + F.col("_offset")
    ).drop(CHUNK_ID, "_offset")
    return non_skewed_df.unionByName(skewed_df)


def get_latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values.

    Uses an aggregation, so duplicates are dropped map-side before the shuffle.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in df.columns if name not in keys
    )
    latest = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(map(quoted, order_by))}))"
    )
    columns = (
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    )
    return df.groupBy(*keys).agg(latest.alias("_latest")).selectExpr(*columns)


def get_last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key. Spark applies the limit within each task before the shuffle."""
    descending_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    ranked_df = df.withColumn("_from_end", F.row_number().over(descending_window))
    return ranked_df.filter(F.col("_from_end") <= n).drop("_from_end")


def is_evenly_spaced(position: str, total: str, sample_size: int) -> Column:
    """Return a predicate matching ``sample_size`` evenly spaced positions of ``total``, including both endpoints."""
    if sample_size < 2:
        raise ValueError(
            "An evenly spaced sample holds at least the first and the last row."
        )
    last_position = f"({total} - 1)"
    steps = f"{sample_size - 1}L"
    next_step = f"(({position} * {steps} + {last_position} - 1) div {last_position})"
    return F.expr(
        f"if({total} <= {sample_size}, true, ({next_step} * {last_position}) div {steps} = {position})"
    )


def sample_evenly_spaced(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, evenly spaced along ``order_by``, and add their ``POSITION``."""
    numbered_df = with_running_total(df, keys, order_by)
    return (
        numbered_df.filter(
            is_evenly_spaced(PRECEDING_WEIGHT, TOTAL_WEIGHT, sample_size)
        )
        .withColumnRenamed(PRECEDING_WEIGHT, POSITION)
        .drop(TOTAL_WEIGHT)
    )
