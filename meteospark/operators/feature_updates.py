"""Compute incremental feature table updates for a batch of new readings.

A new reading affects its own row, the lags of the next two readings at its location, and the baseline of all
readings with the same country and timestamp. Only those readings' locations are recomputed, each from its earliest
affected timestamp, with the two preceding readings as lookback.

Joins and windows use only the few columns that features are derived from. Full readings are shuffled once, when
they are combined with their features in the task that writes them.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.functions.values import null_count
from meteospark.operators.features import (
    LOOKBACK,
    SERIES_KEY,
    compute_country_baselines,
    select_series_rows,
    series_features,
    with_feature_names,
    with_row_local_features,
)
from meteospark.operators.hot_groups import compute_chunk_count
from meteospark.operators.lookups import join_lookup
from meteospark.operators.ordering import get_last_n_per_key
from meteospark.operators.row_windows import with_row_features
from meteospark.sources.schemas import FEATURE_COLUMNS, LAG_COLUMNS

_ORDER_COLUMNS = ["datetime", "obs_id"]
_BASELINE_KEY = ["country", "datetime"]
_DERIVED_COLUMNS = [
    name
    for name in FEATURE_COLUMNS
    if any(infix in name for infix in ("_daily_mean_", "_lag_", "_roll_"))
]


def find_affected_series(readings_df: DataFrame) -> DataFrame:
    """Return the series with a reading that is ``_new`` or ``_rebased`` (same country and timestamp as a new one).

    ``_recent`` flags the rows from the first such reading onward, whose features may change. Country baselines are
    joined to those rows.
    """
    series_df = select_series_rows(readings_df)
    new_keys_df = readings_df.filter("_new").select(*_BASELINE_KEY).distinct()
    affected_df = series_df.filter("_new").unionByName(
        join_lookup(
            series_df.filter("NOT _new"), new_keys_df, _BASELINE_KEY, "left_semi"
        )
    )
    start_times_df = affected_df.groupBy(*SERIES_KEY).agg(
        F.min("datetime").alias("_from")
    )
    flagged_df = join_lookup(series_df, start_times_df, SERIES_KEY, "inner").withColumn(
        "_recent", F.col("datetime") >= F.col("_from")
    )
    recent_df = flagged_df.filter("_recent")
    baseline_input_df = join_lookup(
        readings_df,
        recent_df.select(*_BASELINE_KEY).distinct(),
        _BASELINE_KEY,
        "left_semi",
    )
    with_baselines_df = join_lookup(
        recent_df,
        compute_country_baselines(
            baseline_input_df, "datetime", F.max("_new").alias("_rebased")
        ),
        _BASELINE_KEY,
    )
    return materialize(with_baselines_df).unionByName(
        flagged_df.filter("NOT _recent"), allowMissingColumns=True
    )


def build_rows_by_id_range(changes_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Combine derived columns with their readings into full feature rows, range-partitioned by ``obs_id``.

    A join would hash-partition the ids, so the rows would need another shuffle before being written.
    """
    renamed_df = with_feature_names(readings_df)
    union_df = renamed_df.select(
        "obs_id", F.struct(*renamed_df.drop("obs_id").columns).alias("reading")
    ).unionByName(
        changes_df.select(
            "obs_id", F.struct(*_DERIVED_COLUMNS, "change").alias("derived")
        ),
        allowMissingColumns=True,
    )
    partitioned_df = union_df.repartitionByRange(
        compute_chunk_count(readings_df.sparkSession, readings_df.count()), "obs_id"
    )
    matched_df = partitioned_df.withColumn(
        "reading",
        F.first("reading", ignorenulls=True).over(Window.partitionBy("obs_id")),
    )
    flattened_df = matched_df.filter("derived IS NOT NULL").select(
        "obs_id", "reading.*", "derived.*"
    )
    return with_row_local_features(flattened_df).selectExpr(
        "obs_id", *FEATURE_COLUMNS, "change"
    )


def compute_feature_changes(readings_df: DataFrame, is_new: Column) -> DataFrame:
    """Return the feature rows that change when the readings matching ``is_new`` are added.

    ``change`` is ``insert`` for a new reading, ``upsert`` for an existing one, and
    ``remove`` for an existing reading that now has a missing lag value.
    """
    renamed_df = with_feature_names(
        readings_df.withColumns(
            {"_new": is_new, "_gaps": null_count(readings_df.columns)}
        )
    )
    affected_df = find_affected_series(
        renamed_df.select(
            "country", *SERIES_KEY, *_ORDER_COLUMNS, *LAG_COLUMNS, "_new", "_gaps"
        )
    )

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        return series_features(window) | {
            "_near_new": F.max("_new").over(window.rowsBetween(-LOOKBACK, 0))
        }

    history_df = affected_df.filter("NOT _recent").select(
        *SERIES_KEY, *_ORDER_COLUMNS, *LAG_COLUMNS, "_new"
    )
    lookback_df = materialize(
        get_last_n_per_key(history_df, SERIES_KEY, _ORDER_COLUMNS, LOOKBACK)
    )
    window_input_df = affected_df.filter("_recent").unionByName(
        lookback_df, allowMissingColumns=True
    )
    series_df = with_row_features(
        window_input_df, SERIES_KEY, _ORDER_COLUMNS, LOOKBACK, build_window_features
    )
    lag_null_count = null_count(name for name in series_df.columns if "_lag_" in name)
    series_df, is_complete = series_df.withColumn(
        "_complete", F.col("_gaps") + lag_null_count == 0
    ), F.col("_complete")
    change_type = (
        F.when(F.col("_new"), F.when(is_complete, "insert"))
        .when(F.col("_near_new"), F.when(is_complete, "upsert").otherwise("remove"))
        .when(F.col("_rebased") & is_complete, "upsert")
    )
    changes_df = materialize(
        series_df.select(
            "obs_id", *_DERIVED_COLUMNS, change_type.alias("change")
        ).filter("change IS NOT NULL")
    )
    existing_ids_df = (
        changes_df.filter("change != 'insert'").select("obs_id").distinct()
    )
    existing_df = join_lookup(
        readings_df.filter(~is_new), existing_ids_df, ["obs_id"], "left_semi"
    )
    return build_rows_by_id_range(
        changes_df, readings_df.filter(is_new).unionByName(existing_df)
    )
