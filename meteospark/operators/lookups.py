"""Join per-group aggregates back to the rows of each group.

A window over the group would send all of its rows to one task. Instead, the aggregates are computed
first, materialized and measured. Small lookup tables are broadcast. Larger ones use a salted shuffle
join, which spreads the rows of each hot key across several tasks and replicates its lookup row to each.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from meteospark import settings
from meteospark.execution import materialize, create_small_dataframe
from meteospark.functions.values import all_present, quoted

GROUP_ROWS = "_group_rows"

_BYTES_PER_FIELD = 8

# Up to this many hot keys are collected to the driver during detection; larger sets stay distributed.
_FEW_HOT_KEYS = 1_000


def _variable_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"coalesce(octet_length({quoted(field.name)}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "0"
    return f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"


def measure_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size in bytes by scanning all rows."""
    fixed_bytes = _BYTES_PER_FIELD * (len(df.schema) + 1)
    row_bytes_sql = " + ".join(
        [f"{fixed_bytes}L", *map(_variable_bytes_sql, df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within ``spark.meteospark.maxBroadcastBytes``."""
    return measure_bytes(materialized_df) <= settings.MAX_BROADCAST_BYTES.get(
        materialized_df.sparkSession
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than ``spark.meteospark.maxGroupRows`` rows, ready to join, and their total row count."""

    sizes: DataFrame
    total_rows: int


def count_group_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS))


def find_hot_keys(sizes: DataFrame) -> HotKeys | None:
    """Find hot keys from per-key ``GROUP_ROWS`` counts. Return ``None`` if there are none."""
    spark = sizes.sparkSession
    oversized_df = sizes.filter(F.col(GROUP_ROWS) > settings.MAX_GROUP_ROWS.get(spark))
    top_keys = (
        oversized_df.orderBy(F.desc(GROUP_ROWS)).limit(_FEW_HOT_KEYS + 1).collect()
    )
    if not top_keys:
        return None
    if len(top_keys) <= _FEW_HOT_KEYS:
        return HotKeys(
            F.broadcast(create_small_dataframe(spark, top_keys, sizes.schema)),
            sum(row[GROUP_ROWS] for row in top_keys),
        )
    oversized_df = materialize(oversized_df)
    return HotKeys(
        broadcast_if_small(oversized_df), oversized_df.agg(F.sum(GROUP_ROWS)).first()[0]
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a large table with one row per key, salting hot keys to spread them across tasks.

    ``sizes`` is an optional precomputed ``count_group_rows`` result for the rows with non-null keys.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(count_group_rows(rows, keys) if sizes is None else sizes)
    may_have_null_skew = sizes is not None and how == "left"
    if hot_keys is None and not may_have_null_skew:
        return rows.join(lookup_df, keys, how)

    def with_fan_out(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_fan_out", F.lit(1))
        salt_buckets = F.ceil(
            F.col(GROUP_ROWS) / settings.MAX_GROUP_ROWS.get(rows.sparkSession)
        )
        return (
            df.join(hot_keys.sizes, keys, "left")
            .withColumn("_fan_out", F.coalesce(salt_buckets, F.lit(1)))
            .drop(GROUP_ROWS)
        )

    # Rows with a null join key never match, so they can go to any partition.
    id_columns = [
        name
        for name in rows.columns
        if name.endswith(("_id", "_no")) and name not in keys
    ]
    row_hash = F.xxhash64(*(id_columns or [F.spark_partition_id()]))
    salt = F.when(all_present(*keys), F.pmod(row_hash, "_fan_out")).otherwise(row_hash)
    salted_df = with_fan_out(rows).withColumn("_salt", salt)
    replicated_df = with_fan_out(lookup_df).withColumn(
        "_salt", F.expr("explode(sequence(0L, _fan_out - 1))")
    )
    return (
        salted_df.drop("_fan_out")
        .join(replicated_df.drop("_fan_out"), [*keys, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """A lookup table with one row per key, computed once and reused across joins. Null keys never match.

    If the table includes each group's size as ``GROUP_ROWS``, joins skip counting rows per key.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self.keys = list(keys)
        materialized_df = materialize_fn(lookup_df)
        self.figures = materialized_df.drop(GROUP_ROWS)
        self._is_small = is_broadcastable(self.figures)
        self._sizes = (
            materialized_df.select(*keys, GROUP_ROWS)
            if GROUP_ROWS in materialized_df.columns
            else None
        )

    def join_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` (left side) to the lookup table. Supports ``left``, ``inner``, ``left_semi`` and ``left_anti``."""
        if self._is_small:
            return rows.join(F.broadcast(self.figures), self.keys, how)
        return salted_join(rows, self.figures, self.keys, how, self._sizes)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``, broadcasting or salting as needed."""
    return Lookup(lookup_df, keys).join_to(rows, how)


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_other_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return rows.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def build_id_range_filter(
    rows: DataFrame, id_column: str, max_ranges: int = 32
) -> Column:
    """Build a predicate for data skipping that covers all IDs in ``rows`` with at most ``max_ranges`` ranges."""
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.expr(
        f"(CAST({quoted(id_column)} AS DECIMAL(20)) - {min_id}) div {(max_id - min_id) // max_ranges + 1}"
    )
    ranges = (
        rows.filter(all_present(id_column))
        .groupBy(bucket)
        .agg(F.min(id_column), F.max(id_column))
        .collect()
    )
    return reduce(or_, (F.col(id_column).between(low, high) for _, low, high in ranges))
