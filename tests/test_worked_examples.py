"""Small test cases with hand-computed expected results. All data, including the malformed CSV lines, is synthetic."""

import math
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from meteospark.plans import (
    cleaning,
    dashboard,
    evaluation,
    exploration,
    features,
    ingestion,
    preparation,
    splitting,
)
from meteospark.sources import schemas
from tests.odd_tables import NAN, START, format_csv_line, reading
from tests.support import write_table

HOUR = timedelta(hours=1)


def write_rows(
    data_dir: Path, table: schemas.Table, columns: str, *rows: tuple
) -> None:
    write_table(
        data_dir, table, (dict(zip(columns.split(), row, strict=True)) for row in rows)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    write_rows(
        data_dir,
        schemas.WEATHER_OBS,
        "obs_id country location_name last_updated wind_kph temperature_celsius uv_index cloud",
        (1, "A", "Hill", START, 1.0, 10.0, 4.0, 50.0),
        (2, "A", "Hill", START + HOUR / 2, 3.0, 20.0, 8.0, 25.0),
        (3, "A", "Hill", START + HOUR, 2.0, NAN, None, 0.0),
        (4, "A", "Bay", START + 24 * HOUR, 4.0, None, 1.0, -0.0),
        (5, None, "Hill", START + 24 * HOUR, 5.0, None, 0.0, 100.0),
        (6, "B", "bay", None, None, 90.0, 2.0, 0.0),
    )
    write_rows(
        data_dir,
        schemas.PREDICTION_LOG,
        "prediction_id model_name obs_id predicted_wind_power_proxy predicted_solar_power_proxy",
        (1, "tree", 1, 100.0, 2.0),
        (2, "tree", 1, -2.0, 3.0),
        (3, "tree", 2, 24.0, NAN),
        (4, "linear", 1, 1.0, 1.0),
        (5, "linear", 2, 32.0, 7.0),
        (6, "linear", 99, 1.0, 1.0),
        (7, "tree", 4, 61.0, None),
    )
    write_rows(
        data_dir,
        schemas.WEATHER_FEED,
        "feed_id received_at country location_name last_updated wind_kph wind_mph temperature_fahrenheit precip_in",
        (1, START + HOUR, "A", "Hill", "2024-03-09 00:00", NAN, 10.0, 212.0, 2.0),
        (1, START + HOUR, "A", "Hill", "2024-03-09 00:00", NAN, 10.0, 212.0, 2.0),
        (
            2,
            START + 2 * HOUR,
            "A",
            "Hill",
            "2024-03-09 00:00:00",
            7.0,
            10.0,
            None,
            None,
        ),
        (3, START, "A", "Hill", "2024-02-30 00:00", None, None, 32.0, None),
    )
    limits = [("temperature_celsius", 15.0, 20.0), ("wind_kph", NAN, None)]
    write_rows(
        data_dir, schemas.MEASURE_LIMITS, "column_name min_valid max_valid", *limits
    )

    header = format_csv_line(
        [schemas.csv_header(name) for name in schemas.WEATHER_COLUMNS]
    )
    valid_line, invalid_time_line = (
        format_csv_line(
            [reading(last_updated=time)[name] for name in schemas.WEATHER_COLUMNS]
        )
        for time in ("2024-03-09 23:59", "2024-03-09 24:00")
    )
    csv_files = {
        1: [header, valid_line, invalid_time_line, "", f'"{valid_line}'],
        2: [header.replace("humidity", "Humidity"), valid_line],
        3: [header, valid_line],
        4: ['a,"b,c",d,e', "-1,2,1e3, 4", '"+7",,NaN,5', "short,line"],
    }
    rows = [
        (file_id, i, line)
        for file_id, lines in csv_files.items()
        for i, line in enumerate(lines, start=1)
    ]
    write_rows(data_dir, schemas.CSV_LINES, "file_id line_no line_text", *rows)

    # Humidity alternates between 1 and 5 (median 3, stddev 2). Imputing the one null country brings "A" to 20 rows.
    countries = ["A"] * 19 + [None, "a", "B"]
    columns = "row_id datetime country humidity gust_kph"
    train = [
        (row_id, START, country, 1.0 + row_id % 2 * 4, 6.0)
        for row_id, country in enumerate(countries)
    ]
    write_rows(data_dir, schemas.X_TRAIN, columns, *train)
    test = [
        (0, START, None, NAN, 0.0),
        (1, START, "B", 8.0, 9.0),
        (2, START, "C", 0.0, None),
    ]
    write_rows(data_dir, schemas.X_TEST, columns, *test)
    labels = [(0, 1.0, 0.0), (1, 125.0, 0.0), (2, 1.0, 1.0), (3, 343.0, 1.0)]
    write_rows(
        data_dir, schemas.Y_TRAIN, "row_id wind_power_proxy solar_power_proxy", *labels
    )
    return str(data_dir)


def assert_rows_approx_equal(actual_df: DataFrame, *expected: tuple) -> None:
    rows = actual_df.orderBy(*actual_df.columns).collect()
    expected_approx = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert list(map(tuple, rows)) == expected_approx


def test_audit_csv_files(spark, folder):
    assert_rows_approx_equal(
        ingestion.audit_csv_files(spark, folder).filter("file_id < 4"),
        (1, [], [], 4, 2, 1, False),
        (2, ["humidity"], ["Humidity"], 1, 0, 0, False),
        (3, [], [], 1, 0, 0, True),
    )


def test_infer_csv_types(spark, folder):
    assert_rows_approx_equal(
        ingestion.infer_csv_types(spark, folder).filter("file_id = 4"),
        (4, 1, "a", "bigint", 0),
        (4, 2, "b,c", "double", 1),
        (4, 3, "d", "double", 1),
        (4, 4, "e", "string", 0),
    )


def test_dedupe_feed(spark, folder):
    assert_rows_approx_equal(
        cleaning.dedupe_feed(spark, folder),
        ("A", "Hill", START, 2, START + 2 * HOUR, START + HOUR, 2, 3),
    )


def test_standardize_units(spark, folder):
    assert_rows_approx_equal(
        cleaning.standardize_units(spark, folder),
        (1, 100.0, None, 16.09344, None, None, 50.8, None, 3),
        (2, None, None, 7.0, None, None, None, None, 0),
        (3, 0.0, None, None, None, None, None, None, 1),
    )


def test_out_of_range_readings(spark, folder):
    assert_rows_approx_equal(
        cleaning.out_of_range_readings(spark, folder),
        (1, "temperature_celsius", 10.0, "low", 15.0),
        (6, "temperature_celsius", 90.0, "high", 20.0),
    )


def test_fill_missing_values(spark, folder):
    filled_df = cleaning.fill_missing_values(spark, folder).filter("obs_id > 1")
    assert_rows_approx_equal(
        filled_df.select(
            "obs_id",
            "temperature_celsius",
            "wind_kph",
            "uv_index",
            "humidity",
            "filled_count",
        ),
        (2, 20.0, 3.0, 8.0, None, 0),
        (3, 15.0, 2.0, 6.0, None, 2),
        (4, 15.0, 4.0, 1.0, None, 1),
        (5, 20.0, 5.0, 0.0, None, 1),
        (6, 90.0, 3.0, 2.0, None, 1),
    )


def test_country_day_baselines(spark, folder):
    assert_rows_approx_equal(
        features.country_day_baselines(spark, folder).filter("obs_id > 2"),
        (3, "A", date(2024, 3, 9), 15.0, 2.0, 3),
        (4, "A", date(2024, 3, 10), None, 4.0, 1),
        (5, None, date(2024, 3, 10), None, None, None),
        (6, "B", None, None, None, None),
    )


def test_build_hourly_features(spark, folder):
    hourly_df = features.build_hourly_features(spark, folder).filter(
        "location_name = 'Hill'"
    )
    assert_rows_approx_equal(
        hourly_df.select(
            "hour_start",
            "wind",
            "solar",
            "wind_lag_1h",
            "wind_lag_24h",
            "wind_mean_24h",
            "wind_std_24h",
        ),
        (START, 14.0, 4.0, None, None, 14.0, 0.0),
        (START + HOUR, 8.0, None, 14.0, None, 11.0, 6 / math.sqrt(2)),
        (START + 24 * HOUR, 125.0, 0.0, None, 14.0, 66.5, 117 / math.sqrt(2)),
    )


def test_global_time_split(spark, folder):
    expected_splits = enumerate(["train", "train", "train", "test", "test"], start=1)
    result_df = splitting.global_time_split(spark, folder).drop("datetime")
    assert_rows_approx_equal(
        result_df,
        *((obs_id, START + 24 * HOUR, split) for obs_id, split in expected_splits),
    )


def test_leakage_screen(spark, folder):
    assert_rows_approx_equal(
        splitting.leakage_screen(spark, folder).filter("pair_count > 0"),
        ("solar", "gust_kph", 4, None, False),
        ("solar", "humidity", 4, 0.0, False),
        ("wind", "gust_kph", 4, None, False),
        ("wind", "humidity", 4, 20 / math.sqrt(16 * 27), True),
    )


def test_column_profile(spark, folder):
    assert_rows_approx_equal(
        exploration.column_profile(spark, folder).filter(
            "column_position IN (3, 8, 15, 16)"
        ),
        ("cloud", 16, "double", 6, 6, 0, 4),
        ("humidity", 15, "double", 6, 0, 6, 0),
        ("location_name", 3, "string", 6, 6, 0, 3),
        ("temperature_celsius", 8, "double", 6, 3, 3, 3),
    )


def test_category_vocabulary(spark, folder):
    assert_rows_approx_equal(
        preparation.category_vocabulary(spark, folder),
        ("country", "A", 20, 1, "frequent", 0),
        ("country", "B", 1, 1, "rare", 1),
        ("country", "C", 0, 1, "unseen", None),
        ("country", "a", 1, 0, "rare", 1),
    )


def test_sparse_design_matrix(spark, folder):
    assert_rows_approx_equal(
        preparation.sparse_design_matrix(spark, folder),
        (0, "country=A", 1.0),
        (0, "humidity", 1.5),
        (1, "country:rare", 1.0),
        (1, "gust_kph", 9.0),
        (1, "humidity", 4.0),
        (2, "gust_kph", 6.0),
    )


def test_prediction_residuals(spark, folder):
    assert_rows_approx_equal(
        evaluation.prediction_residuals(spark, folder).filter(
            "prediction_id IN (2, 3, 6)"
        ),
        (2, "solar", "tree", 1, 2.0, 3.0, -1.0, False),
        (2, "wind", "tree", 1, 1.0, 0.0, 1.0, True),
        (3, "solar", "tree", 2, 6.0, None, None, False),
        (3, "wind", "tree", 2, 27.0, 24.0, 3.0, False),
    )


def test_compare_on_common_rows(spark, folder):
    assert_rows_approx_equal(
        evaluation.compare_on_common_rows(spark, folder),
        ("solar", "linear", 1, 1.0, 1.0, None, 1, 1),
        ("solar", "tree", 1, 1.0, 1.0, None, 1, 1),
        ("wind", "linear", 2, 2.5, math.sqrt(12.5), 1 - 25 / 338, 1, 2),
        ("wind", "tree", 2, 3.0, 3.0, 1 - 18 / 338, 2, 1),
    )


def test_best_model_per_country(spark, folder):
    assert_rows_approx_equal(
        evaluation.best_model_per_country(spark, folder),
        ("A", "solar", "linear", 1.0, 1.0, 2, 2),
        ("A", "wind", "tree", 3.0, 3.0, 3, 2),
    )


def test_dashboard_latest_by_location(spark, folder):
    assert_rows_approx_equal(
        dashboard.dashboard_latest_by_location(spark, folder),
        (
            "solar",
            "A",
            "Hill",
            "linear",
            2,
            START + HOUR / 2,
            7.0,
            20.0,
            3.0,
            8.0,
            25.0,
        ),
        ("wind", "A", "Bay", "tree", 4, START + 24 * HOUR, 61.0, None, 4.0, 1.0, 0.0),
        ("wind", "A", "Hill", "tree", 2, START + HOUR / 2, 24.0, 20.0, 3.0, 8.0, 25.0),
    )
