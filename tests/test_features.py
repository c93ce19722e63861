from datetime import timedelta

import pandas as pd
import pytest

from meteospark.catalog import get_reference_queries
from meteospark.operators.feature_updates import find_affected_series
from meteospark.operators.features import build_feature_table, with_feature_names
from meteospark.plans.features import refresh_features
from meteospark.settings import MAX_BROADCAST_BYTES
from meteospark.sources.keyed_table import KeyedTable
from meteospark.sources.schemas import WEATHER_OBS
from meteospark.sources.tables import read_table
from tests.odd_tables import START, reading
from tests.support import assert_same_rows, run_sql, spark_settings, write_table


def make_reading_at(
    obs_id: int, hour: float, location: str = "Hub", **overrides
) -> dict:
    return reading(
        obs_id=obs_id,
        location_name=location,
        last_updated=START + timedelta(hours=hour),
        **overrides,
    )


def test_series_key_and_baseline_period_are_configurable(spark, data):
    rows = [
        make_reading_at(hour, hour, country="AB"[hour % 2], wind_kph=float(hour))
        for hour in range(6)
    ]
    write_table(data, WEATHER_OBS, rows)
    readings_df = read_table(spark, data, WEATHER_OBS)

    def get_latest_features(**options) -> tuple:
        features_df = build_feature_table(readings_df, **options).where("obs_id = 5")
        return tuple(
            features_df.select("wind_kph_lag_1d", "country_daily_mean_wind").first()
        )

    assert get_latest_features() == (4.0, 5.0)
    assert get_latest_features(
        series_key=("country", "location_name"), baseline_period="day"
    ) == (3.0, 3.0)


def test_refresh_writes_only_rows_changed_by_late_readings(spark, data, out):
    initial_rows = [
        make_reading_at(10 * hour + i, hour, f"Farm {i}")
        for hour in range(20)
        for i in range(3)
    ]
    write_table(data, WEATHER_OBS, initial_rows, part="early")
    refresh_features(spark, data, out, batches=1)

    late_rows = [
        make_reading_at(1000, 5.5, "Farm 0", wind_kph=None),
        make_reading_at(1001, -1, "Farm 1"),
        make_reading_at(1002, 12, None, temperature_celsius=9.0),
    ]
    write_table(data, WEATHER_OBS, late_rows, part="late")
    for _ in range(2):
        refresh_features(spark, data, out, batches=1)

    table = KeyedTable(spark, str(out / "weather_features"), ["obs_id"])
    assert table.version == 1
    assert_same_rows(
        table.read(), run_sql(data, get_reference_queries()["build_features"])
    )
    changes = pd.read_parquet(out / "weather_features" / "000000000001-changes")
    # Observations 60 and 70 now have a null lag; observation 1 gains one preceding row, but its lags need two.
    expected = {"upsert": [11, 120, 121, 122], "remove": [1, 60, 70]}
    assert changes.groupby("change").obs_id.agg(sorted).to_dict() == expected


def test_late_reading_backfills_only_affected_locations(spark, data):
    country_by_location = {
        "Late": "A",
        "Neighbour": "A",
        "Punctual": "B",
        "Silent": "C",
    }
    rows = [
        make_reading_at(10 * hour + i, hour, location, country=country)
        for hour in range(20)
        for i, (location, country) in enumerate(country_by_location.items())
    ]
    write_table(
        data,
        WEATHER_OBS,
        [
            *rows,
            make_reading_at(1000, 2, "Late", country="A"),
            make_reading_at(1001, 20, "Punctual", country="B"),
        ],
    )
    readings_df = with_feature_names(read_table(spark, data, WEATHER_OBS)).selectExpr(
        "*", "obs_id >= 1000 AS _new"
    )
    affected_df = find_affected_series(readings_df)
    assert sorted(row.obs_id for row in affected_df.where("_rebased").collect()) == [
        20,
        21,
        1000,
        1001,
    ]
    recomputed_counts = dict(
        affected_df.where("_recent").groupBy("location_name").count().collect()
    )
    assert recomputed_counts == {"Late": 19, "Neighbour": 18, "Punctual": 1}


def count_shuffles_with_column(column: str, plan) -> int:
    children = plan.children()
    child_shuffles = sum(
        count_shuffles_with_column(column, children.apply(index))
        for index in range(children.size())
    )
    return child_shuffles + (
        plan.nodeName() == "Exchange" and column in plan.schema().json()
    )


def test_refresh_shuffles_full_rows_once_per_batch(spark, monkeypatch, data, out):
    rows = [
        make_reading_at(10 * hour + i, hour, f"Farm {i}")
        for hour in range(20)
        for i in range(3)
    ]
    write_table(data, WEATHER_OBS, rows)
    original_commit, counts = KeyedTable._commit, []

    def count_shuffles_and_commit(table, changes, *args):
        counts.append(
            count_shuffles_with_column(
                "moon_phase", changes._jdf.queryExecution().executedPlan().initialPlan()
            )
        )
        return original_commit(table, changes, *args)

    monkeypatch.setattr(KeyedTable, "_commit", count_shuffles_and_commit)
    with spark_settings(
        spark,
        {MAX_BROADCAST_BYTES.key: 100, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        refresh_features(spark, data, out, batches=2)
    assert counts == [1, 1]
    stored_df = KeyedTable(spark, str(out / "weather_features"), ["obs_id"]).read()
    assert_same_rows(
        stored_df, run_sql(data, get_reference_queries()["build_features"])
    )


def test_failed_refresh_resumes_with_same_batches(spark, monkeypatch, odd_dir, out):
    original_apply = KeyedTable.apply
    attempted_versions = []

    def fail_once_on_second_batch(table, changes, version):
        attempted_versions.append(version)
        if attempted_versions == [0, 1]:
            raise OSError("stopped")
        original_apply(table, changes, version)

    monkeypatch.setattr(KeyedTable, "apply", fail_once_on_second_batch)
    with pytest.raises(OSError, match="stopped"):
        refresh_features(spark, odd_dir, out)
    refresh_features(spark, odd_dir, out)
    assert attempted_versions == [0, 1, 1, 2]
    stored_df = KeyedTable(spark, str(out / "weather_features"), ["obs_id"]).read()
    assert_same_rows(
        stored_df, run_sql(odd_dir, get_reference_queries()["build_features"])
    )
