"""Scalability tests for large and skewed tables: bounded chunks, size-based broadcasts and pruned scans."""

import contextlib
import io
import re
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark import settings
from meteospark.errors import ConfigurationError
from meteospark.execution import get_checkpoint_dir
from meteospark.operators import lookups, time_windows
from meteospark.operators.hot_groups import CHUNK_ID, cut_into_pieces
from meteospark.operators.lookups import join_lookup, build_id_range_filter
from meteospark.operators.ordering import (
    PRECEDING_WEIGHT,
    POSITION,
    TOTAL_WEIGHT,
    sample_evenly_spaced,
    number_rows,
    with_running_total,
)
from meteospark.operators.row_windows import with_row_features
from meteospark.operators.time_windows import with_time_lags, with_trailing_stats
from meteospark.plans import evaluation, features
from tests.support import spark_settings

ROWS = 30_000
GROUP_ROW_LIMIT = 500


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame: a third of the rows have key 0, a third a null key, and the rest unique keys."""
    conf = {
        settings.MAX_GROUP_ROWS.key: GROUP_ROW_LIMIT,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with spark_settings(spark, conf):
        yield spark.range(ROWS).selectExpr(
            "id AS row_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("size"))
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(skewed, lookup_df, ["key"])
    )
    with spark_settings(spark, {settings.MAX_BROADCAST_BYTES.key: 100_000}):
        joined_df = join_lookup(skewed, lookup_df, ["key"])
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert dict(joined_df.groupBy("size").count().collect()) == {
        ROWS // 3: ROWS // 3,
        1: ROWS // 3,
        None: ROWS // 3,
    }
    assert max_partition_rows(joined_df) < ROWS / 8


def test_hot_key_window_partitions_stay_within_row_limit(skewed):
    def lag_and_row_number(window):
        return {
            "earlier": F.lag("row_id", 2).over(window),
            "place": F.row_number().over(window),
        }

    result = with_row_features(
        skewed, ["key"], ["row_id"], 2, lag_and_row_number
    ).toPandas()
    hot_rows = result[(result.row_id % 3 != 1) & (result.row_id >= 6)]
    assert len(result) == ROWS and (hot_rows.earlier == hot_rows.row_id - 6).all()
    assert result.place.max() <= GROUP_ROW_LIMIT


@pytest.mark.parametrize("few_hot_keys", [1_000, 1])
def test_running_totals_carry_across_hot_group_chunks(
    monkeypatch, skewed, few_hot_keys
):
    monkeypatch.setattr(lookups, "_FEW_HOT_KEYS", few_hot_keys)
    totals_df = with_running_total(skewed, ["key"], [F.desc("row_id")])
    hot_rows = totals_df.where("row_id % 3 != 1").toPandas()
    assert (hot_rows[PRECEDING_WEIGHT] == (ROWS - 1 - hot_rows.row_id) // 3).all() and (
        hot_rows[TOTAL_WEIGHT] == ROWS // 3
    ).all()
    assert max_partition_rows(totals_df) < ROWS / 8


def test_row_numbering_avoids_single_partition(skewed):
    numbered_df, count = number_rows(skewed, [F.desc("row_id")])
    assert (
        count == ROWS
        and numbered_df.where(F.col(POSITION) != ROWS - 1 - F.col("row_id")).isEmpty()
    )
    assert max_partition_rows(numbered_df) <= GROUP_ROW_LIMIT


def test_dense_series_time_features_are_exact_across_blocks(skewed):
    """The series has three rows with the same timestamp each minute and starts before the Unix epoch."""
    time_expr = (
        "TIMESTAMP_NTZ'1969-12-29 00:00:00' + make_dt_interval(0, 0, row_id div 3)"
    )
    series_df = skewed.selectExpr(
        "row_id",
        "'Hub' AS place",
        f"{time_expr} AS time",
        "CAST(row_id AS DOUBLE) AS x",
    )
    lagged = (
        with_time_lags(series_df, ["place"], "time", "row_id", ["x"], [1, 6])
        .where("row_id >= 1080")
        .toPandas()
    )
    assert (lagged.x_lag_1h == (lagged.row_id // 3 - 60) * 3 + 2).all()
    assert (lagged.x_lag_6h == (lagged.row_id // 3 - 360) * 3 + 2).all()

    rolling = (
        with_trailing_stats(series_df, ["place"], "time", ["x"], 2)
        .where("row_id >= 360")
        .toPandas()
    )
    assert (rolling.window_rows == 363).all()
    assert rolling.x_roll_mean_2h.tolist() == pytest.approx(
        ((rolling.row_id // 3 - 60) * 3 + 1).tolist()
    )
    assert rolling.x_roll_std_2h.tolist() == pytest.approx(
        [(363 * 364 / 12) ** 0.5] * len(rolling)
    )


def test_burst_of_distinct_timestamps_is_chunked_by_row_count(
    monkeypatch, spark, skewed
):
    """Use 60,000 timestamps in one minute, plus rows an hour later whose lookback windows start in that minute."""
    max_chunk_sizes = []

    def chunk_and_record_size(*args) -> DataFrame:
        chunked_df = cut_into_pieces(*args)
        max_chunk_sizes.append(
            chunked_df.groupBy(CHUNK_ID).count().agg(F.max("count")).first()[0]
        )
        return chunked_df

    monkeypatch.setattr(time_windows, "cut_into_pieces", chunk_and_record_size)
    hour_micros = 3_600_000_000
    series_df = spark.range(60_500).selectExpr(
        "id AS row_id",
        "'Hub' AS place",
        f"if(id < 60000, id * 1000, {hour_micros} + (id - 60000) * 119500) AS micros",
        "TIMESTAMP_NTZ'2024-01-01 00:59:30' + make_dt_interval(0, 0, 0, micros * 0.000001) AS time",
        "if(id % 7000 < 2000, NULL, 1e6 + sin(id)) AS x",
    )
    lagged = (
        with_time_lags(series_df, ["place"], "time", "row_id", ["x"], [1])
        .toPandas()
        .sort_values("row_id")
    )
    rolling = (
        with_trailing_stats(series_df, ["place"], "time", ["x"], 1)
        .toPandas()
        .sort_values("row_id")
    )
    assert len(max_chunk_sizes) == 2 and max(max_chunk_sizes) <= GROUP_ROW_LIMIT

    for row in [*range(0, 60_000, 997), *range(60_000, 60_500, 7)]:
        start = lagged.micros.iloc[row] - hour_micros
        prior = lagged.x[lagged.micros <= start].dropna()
        window = lagged.x[lagged.micros.between(start, start + hour_micros)]
        assert_allclose(
            lagged.x_lag_1h.iloc[row],
            prior.iloc[-1] if len(prior) else np.nan,
            rtol=1e-15,
        )
        stats = rolling[["window_rows", "x_roll_mean_1h", "x_roll_std_1h"]].iloc[row]
        assert_allclose(
            stats, [len(window), window.mean(), np.nan_to_num(window.std())], rtol=1e-9
        )


def test_late_arriving_id_does_not_widen_batch_range_filter(spark):
    batch_df = spark.range(99_000, 99_100).union(spark.range(5, 6))
    assert (
        spark.range(100_000).where(build_id_range_filter(batch_df, "id")).count() == 101
    )
    assert (
        spark.range(10).where(build_id_range_filter(batch_df.limit(0), "id")).isEmpty()
    )


def test_evenly_spaced_sample_has_exact_size(spark):
    df = spark.range(1, 41).selectExpr(
        "id AS total", "explode(sequence(1, id)) AS item"
    )
    sample = sample_evenly_spaced(df, ["total"], ["item"], 7).toPandas()
    for total, positions in sample.groupby("total")[POSITION]:
        size = min(total, 7)
        assert sorted(positions) == [
            step * (total - 1) // max(size - 1, 1) for step in range(size)
        ]


def test_unskewed_series_use_one_shuffle_with_column_pruning(spark, small_dir):
    plan = get_query_plan(features.rolling_row_stats(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "PushedFilters: [IsNotNull(location_name), IsNotNull(last_updated)]" in plan
    assert "humidity" not in plan + get_query_plan(
        evaluation.regression_metrics(spark, small_dir)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
