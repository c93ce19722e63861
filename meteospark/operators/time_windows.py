"""Time-based lag and rolling window features.

Rows of a series with the same timestamp get the same features. To handle skew, a hot series is therefore
first aggregated to one row per timestamp and split into chunks of bounded size. Each chunk gets a summary
row with the state it needs from the other chunks, and the results are joined back to the original rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.functions.times import MICROS_PER_HOUR, epoch_micros
from meteospark.operators.hot_groups import (
    CHUNK_ID,
    cut_into_pieces,
    separate_hot_groups,
)
from meteospark.operators.lookups import GROUP_ROWS, join_lookup

_INSTANT = "_instant"
_BLOCK = "_block"

# The two sides of a trailing window, each as (whether its rows come from the current block, sort direction).
_FRAME_DIRECTIONS = {
    "start": (True, F.asc_nulls_first),
    "end": (False, F.desc_nulls_first),
}


def _block_index(span: int) -> Column:
    return F.expr(f"({_INSTANT} - pmod({_INSTANT}, {span}L)) div {span}L")


def with_time_lags(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker_col: str,
    columns: Sequence[str],
    hours: Sequence[int],
) -> DataFrame:
    """Add ``X_lag_Hh``: the series' latest non-null X from at least H hours earlier, with unbounded lookback.

    Timestamp ties are resolved by the highest ``tiebreaker_col`` among rows with a non-null value.
    """
    groups = separate_hot_groups(
        rows.withColumn(_INSTANT, epoch_micros(F.col(time_col))), keys
    )
    window = Window.partitionBy(*keys).orderBy(_INSTANT)
    sort_key = F.struct(_INSTANT, tiebreaker_col)
    frames = {
        lag: window.rangeBetween(Window.unboundedPreceding, -lag * MICROS_PER_HOUR)
        for lag in hours
    }
    result_df = groups.ordinary.withColumns(
        {
            f"{name}_lag_{lag}h": _latest_non_null_value(name, sort_key).over(
                frames[lag]
            )
            for name in columns
            for lag in hours
        }
    )
    if groups.hot is not None:
        latest = (
            _latest_non_null_value(name, F.col(tiebreaker_col)).alias(name)
            for name in columns
        )
        timestamps_df = materialize(
            groups.hot.groupBy(*keys, _INSTANT).agg(
                F.count("*").alias(GROUP_ROWS), *latest
            )
        )
        lags_df = _compute_chunked_lags(timestamps_df, keys, columns, hours)
        result_df = result_df.unionByName(
            join_lookup(groups.hot, lags_df, [*keys, _INSTANT])
        )
    return result_df.drop(_INSTANT)


def _latest_non_null_value(name: str, sort_key: Column) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))


def _compute_chunked_lags(
    timestamps_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    hours: Sequence[int],
) -> DataFrame:
    """Compute lags as an as-of lookup: insert a probe row at each timestamp minus each lag, then forward-fill."""
    is_probe = F.col("_lag").isNotNull()
    events_df = timestamps_df.withColumn(
        "_lag", F.explode(F.lit([None, *hours]))
    ).withColumns(
        {
            "_at": F.expr(f"{_INSTANT} - coalesce(_lag, 0) * {MICROS_PER_HOUR}L"),
            **{name: F.when(~is_probe, F.col(name)) for name in columns},
        }
    )
    chunks_df = cut_into_pieces(
        events_df, keys, ["_at"], timestamps_df.count() * (len(hours) + 1)
    )
    latest_df = chunks_df.groupBy(*keys, CHUNK_ID).agg(
        *(_latest_non_null_value(name, F.col("_at")).alias(name) for name in columns)
    )

    def ffill(frame: WindowSpec) -> dict[str, Column]:
        return {name: F.last(name, ignorenulls=True).over(frame) for name in columns}

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded_df = chunks_df.unionByName(
        latest_df.withColumns(ffill(preceding_chunks)), allowMissingColumns=True
    )
    probes_df = seeded_df.withColumns(
        ffill(Window.partitionBy(*keys, CHUNK_ID).orderBy("_at"))
    ).filter(is_probe)
    lags = {
        f"{name}_lag_{lag}h": F.when(F.col("_lag") == lag, F.col(name))
        for name in columns
        for lag in hours
    }
    return probes_df.groupBy(*keys, _INSTANT, GROUP_ROWS).agg(
        *(F.max(expr).alias(name) for name, expr in lags.items())
    )


def with_trailing_stats(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    hours: int,
) -> DataFrame:
    """Add ``window_rows``, ``X_roll_mean_Hh`` and ``X_roll_std_Hh`` over the past H hours.

    Both window bounds are inclusive. Uses the sample standard deviation, or 0 for fewer than two values.
    """
    groups = separate_hot_groups(
        rows.withColumn(_INSTANT, epoch_micros(F.col(time_col))), keys
    )
    moment_cols = [f"_moments_{name}" for name in columns]

    moments = {
        alias: _moments_struct(
            F.col(name).isNotNull().cast("long"), F.col(name), F.lit(0.0)
        )
        for name, alias in zip(columns, moment_cols)
    }
    result_df = _compute_trailing_stats(
        groups.ordinary.withColumns({"_rows": F.lit(1), **moments}),
        keys,
        columns,
        hours,
    )
    result_df = result_df.drop("_rows", *moment_cols)
    if groups.hot is not None:
        timestamps_df = groups.hot.groupBy(*keys, _INSTANT).agg(
            F.count("*").alias("_rows"),
            *(
                _moments_struct(
                    F.count(name), F.avg(name), F.var_pop(name) * F.count(name)
                ).alias(alias)
                for name, alias in zip(columns, moment_cols)
            ),
        )
        timestamps_df = materialize(timestamps_df)
        stats_df = _compute_trailing_stats(
            timestamps_df, keys, columns, hours, hot_items=timestamps_df.count()
        )
        stats_df = stats_df.drop(*moment_cols).withColumnRenamed("_rows", GROUP_ROWS)
        result_df = result_df.unionByName(
            join_lookup(groups.hot, stats_df, [*keys, _INSTANT])
        )
    return result_df.drop(_INSTANT)


def _moments_struct(count: Column, mean: Column, m2: Column) -> Column:
    """Build a struct of the count, mean and sum of squared deviations from the mean (M2)."""
    return F.struct(count.alias("n"), mean.alias("mean"), m2.alias("squares"))


def _compute_trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    hours: int,
    hot_items: int | None = None,
) -> DataFrame:
    """Compute rolling statistics by merging the moments in each row's trailing window.

    Spark recomputes a sliding frame for every row, which is quadratic in dense series. With time bucketed
    into blocks of the window length, each window is the end of one block plus the start of the next: two
    expanding frames that cost O(1) per row. If ``hot_items`` (the row count of a hot input) is given, blocks
    are further split into chunks.
    """
    span = hours * MICROS_PER_HOUR
    exploded_df = df.withColumn("_own", F.explode(F.lit([True, False]))).withColumns(
        {
            _BLOCK: _block_index(span) + (~F.col("_own")).cast("long"),
            "_offset": F.pmod(_INSTANT, F.lit(span)),
        }
    )
    partition_cols = [*keys, _BLOCK]
    if hot_items is not None:
        chunks_df = cut_into_pieces(
            exploded_df, partition_cols, ["_offset"], 2 * hot_items
        )
        exploded_df = _with_preceding_chunk_moments(chunks_df, partition_cols, columns)
        partition_cols.append(CHUNK_ID)
    for side, (is_current_block, direction) in _FRAME_DIRECTIONS.items():
        frame = Window.partitionBy(*partition_cols).orderBy(direction("_offset"))
        exploded_df = _with_cumulative_moments(
            exploded_df, side, F.col("_own") == is_current_block, frame, columns
        )

    stats = [F.expr("_start_rows + coalesce(_end_rows, 0)").alias("window_rows")]
    for name in columns:
        mean, stddev = _merge_moments(f"_start_{name}", f"_end_{name}")
        stats += [
            mean.alias(f"{name}_roll_mean_{hours}h"),
            stddev.alias(f"{name}_roll_std_{hours}h"),
        ]
    return exploded_df.filter(f"_own AND {_INSTANT} IS NOT NULL").select(
        *df.columns, *stats
    )


def _with_preceding_chunk_moments(
    chunks_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a row per chunk and side with the merged moments of the preceding chunks. Its null offset sorts first."""

    def aggregate_moments(df: DataFrame, side: str, frame: WindowSpec) -> DataFrame:
        is_current = F.lit(_FRAME_DIRECTIONS[side][0])
        moments = (
            F.col(f"_{side}_{name}").alias(f"_moments_{name}") for name in columns
        )
        sums_df = _with_cumulative_moments(
            df, side, F.col("_own") == is_current, frame, columns
        )
        return sums_df.select(
            *keys,
            CHUNK_ID,
            is_current.alias("_own"),
            F.col(f"_{side}_rows").alias("_rows"),
            *moments,
        )

    result_df = chunks_df
    for side, (_, direction) in _FRAME_DIRECTIONS.items():
        totals_df = aggregate_moments(
            chunks_df, side, Window.partitionBy(*keys, CHUNK_ID)
        ).dropDuplicates([*keys, CHUNK_ID])
        window = Window.partitionBy(*keys).orderBy(direction(CHUNK_ID))
        carryover_df = aggregate_moments(totals_df, side, window).withColumn(
            CHUNK_ID, F.lead(CHUNK_ID).over(window)
        )
        result_df = result_df.unionByName(
            carryover_df.filter(F.col(CHUNK_ID).isNotNull()), allowMissingColumns=True
        )
    return result_df


def _with_cumulative_moments(
    df: DataFrame,
    side: str,
    condition: Column,
    frame: WindowSpec,
    columns: Sequence[str],
) -> DataFrame:
    """Add the merged moments of the rows matching ``condition`` over an expanding frame.

    Values are shifted by the frame's first value to avoid catastrophic cancellation in the sums of squares.
    """
    moments = {name: F.when(condition, F.col(f"_moments_{name}")) for name in columns}
    shifts = {
        f"_pivot_{name}": F.first(F.when(m.n > 0, m.mean), True).over(frame)
        for name, m in moments.items()
    }
    sums = {f"_{side}_rows": F.sum(F.when(condition, F.col("_rows"))).over(frame)}
    merged_moments = {}
    for name in columns:
        delta = moments[name].mean - F.col(f"_pivot_{name}")
        sums[f"_n_{name}"] = F.sum(moments[name].n).over(frame)
        sums[f"_sum_{name}"] = F.sum(moments[name].n * delta).over(frame)
        sums[f"_squares_{name}"] = F.sum(
            moments[name].squares + moments[name].n * delta * delta
        ).over(frame)
        mean_delta = F.try_divide(f"_sum_{name}", f"_n_{name}")
        merged_moments[f"_{side}_{name}"] = _moments_struct(
            F.coalesce(f"_n_{name}", F.lit(0)),
            F.coalesce(F.col(f"_pivot_{name}") + mean_delta, F.lit(0.0)),
            F.greatest(
                F.col(f"_squares_{name}") - mean_delta * F.col(f"_sum_{name}"),
                F.lit(0.0),
            ),
        )
    return df.withColumns(shifts).withColumns(sums).withColumns(merged_moments)


def _merge_moments(a: str, b: str) -> tuple[Column, Column]:
    """Return the combined mean and sample standard deviation of two moments structs."""
    count = f"({a}.n + {b}.n)"
    between_m2 = (
        f"({a}.mean - {b}.mean) * ({a}.mean - {b}.mean) * {a}.n * {b}.n / {count}"
    )
    return (
        F.expr(f"try_divide({a}.n * {a}.mean + {b}.n * {b}.mean, {count})"),
        F.expr(
            f"if({count} > 1, sqrt(({a}.squares + {b}.squares + {between_m2}) / ({count} - 1)), 0D)"
        ),
    )
