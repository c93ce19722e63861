"""Lag and rolling features over fixed-size, row-based windows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteospark.functions.values import quoted
from meteospark.operators.hot_groups import CHUNK_ID, separate_hot_groups
from meteospark.operators.ordering import get_last_n_per_key

WindowFeatures = Callable[[WindowSpec], Mapping[str, Column]]


def lag_features(
    series: WindowSpec, columns: Sequence[str], lags: Sequence[int]
) -> dict[str, Column]:
    """Build ``X_lag_Nd`` columns with the value N rows earlier. The ``d`` suffix comes from daily-reporting stations."""
    return {
        f"{name}_lag_{lag}d": F.lag(name, lag).over(series)
        for name in columns
        for lag in lags
    }


def rolling_features(
    series: WindowSpec, columns: Sequence[str], window_size: int
) -> dict[str, Column]:
    """Build the mean and sample standard deviation (0 for a single value) over the last ``window_size`` rows."""
    rolling_window = series.rowsBetween(1 - window_size, Window.currentRow)
    features = {}
    for name in columns:
        features[f"{name}_roll_mean_{window_size}d"] = F.avg(name).over(rolling_window)
        features[f"{name}_roll_std_{window_size}d"] = F.coalesce(
            F.stddev_samp(name).over(rolling_window), F.lit(0.0)
        )
    return features


def with_row_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_features: WindowFeatures,
) -> DataFrame:
    """Add window features that use at most ``lookback`` preceding rows, sorted ascending by ``order_by``.

    A non-skewed series is one window partition. A skewed series is split into chunks, and each chunk is
    padded with the rows that precede it, so the results match a window over the whole series.
    """
    skew_split = separate_hot_groups(df, keys)
    non_skewed_df = skew_split.ordinary.withColumns(
        build_features(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if skew_split.hot is None:
        return non_skewed_df

    chunked_df = skew_split.hot_pieces(order_by)
    lookback_df = _get_chunk_lookback_rows(chunked_df, keys, order_by, lookback)
    skewed_df = (
        chunked_df.withColumn("_own", F.lit(True))
        .unionByName(lookback_df.withColumn("_own", F.lit(False)))
        .withColumns(
            build_features(Window.partitionBy(*keys, CHUNK_ID).orderBy(*order_by))
        )
        .filter("_own")
    )
    return non_skewed_df.unionByName(skewed_df.drop("_own", CHUNK_ID))


def _get_chunk_lookback_rows(
    chunked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> DataFrame:
    """Return copies of the rows that precede each chunk, tagged with that chunk's ID.

    A chunk may contain only one row, so trailing rows are taken from the previous ``lookback`` chunks.
    """
    chunk_keys = [*keys, CHUNK_ID]
    row_struct = F.struct(
        *(quoted(name) for name in chunked_df.columns if name not in chunk_keys)
    )
    tails_df = get_last_n_per_key(chunked_df, chunk_keys, order_by, lookback)
    tails_df = tails_df.groupBy(*chunk_keys).agg(
        F.collect_list(row_struct).alias("_end")
    )
    lookback_window = (
        Window.partitionBy(*keys).orderBy(CHUNK_ID).rowsBetween(-lookback, -1)
    )
    lookback_df = tails_df.select(
        *chunk_keys,
        F.flatten(F.collect_list("_end").over(lookback_window)).alias("_rows"),
    )
    return lookback_df.select(*chunk_keys, F.inline("_rows"))
