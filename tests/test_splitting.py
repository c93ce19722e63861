import json
import shutil
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError, MissingInputError, SchemaError
from meteospark.execution import create_small_dataframe
from meteospark.functions.power import LABELS
from meteospark.plans import preparation, splitting
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import PREDICTOR_COLUMNS, X_TEST, csv_header
from tests import brute_force
from tests.odd_tables import START
from tests.support import write_table


@pytest.fixture
def features(spark):
    rows = [
        (obs_id, "A", "Hub", START + timedelta(days=obs_id), 1.0, 2.0, 3.0)
        for obs_id in range(10)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "obs_id long, country string, location_name string, datetime timestamp_ntz, humidity double,"
        " wind_power_proxy double, solar_power_proxy double",
    )


def test_written_split_has_no_leakage_and_passes_validation(spark, odd_dir, out):
    splits = splitting.split_train_test(spark, odd_dir, out).toPandas()
    metadata = json.loads((out / "split_metadata.json").read_text())
    assert (
        metadata["feature_columns"] == list(PREDICTOR_COLUMNS)
        and len(metadata["leakage_columns_removed"]) == 8
    )
    assert (metadata["training_rows"], metadata["overlapping_countries"]) == (
        (splits.split == "train").sum(),
        0,
    )
    assert list(pd.read_parquet(out / "x_test.parquet").columns) == [
        "obs_id",
        *PREDICTOR_COLUMNS,
    ]

    splitting.validate_shared_split(spark, out, strict=True)
    loaded = splitting.load_shared_split(spark, out).toPandas()
    assert set(zip(loaded.split, loaded.row_id)) == set(
        zip(splits.split, splits.obs_id)
    )


def test_csv_tables_without_ids_are_joined_by_position(spark, small_dir, data):
    for split in ("train", "test"):
        rows = brute_force.read_labeled_rows(small_dir, split).rename(
            columns=csv_header
        )
        rows.drop(columns=["row_id", *LABELS]).to_csv(
            data / f"x_{split}.csv", index=False
        )
        rows[list(LABELS)].to_csv(data / f"y_{split}.csv", index=False)
    loaded = (
        splitting.load_shared_split(spark, data)
        .where("split = 'train'")
        .toPandas()
        .sort_values("row_id")
    )
    expected = brute_force.read_labeled_rows(small_dir, "train")
    columns = ["datetime", "aq_pm2_5", "gust_kph", *LABELS]
    assert loaded.row_id.tolist() == list(range(len(expected)))
    pd.testing.assert_frame_equal(
        loaded[columns].reset_index(drop=True), expected[columns], check_dtype=False
    )


def test_split_reports_missing_input_tables(spark, data):
    with pytest.raises(
        MissingInputError, match="neither weather_features nor weather_obs"
    ):
        splitting.split_train_test(spark, data)


@pytest.mark.parametrize(
    ("spoil", "error", "text"),
    [
        (
            lambda df: df.drop("datetime", "wind_power_proxy"),
            SchemaError,
            "datetime, wind_power_proxy",
        ),
        (
            lambda df: df.withColumn("datetime", F.lit("soon")),
            DataQualityError,
            "10 invalid times",
        ),
        (
            lambda df: df.withColumn("humidity", F.lit(None).cast("double")),
            DataQualityError,
            "10 missing values",
        ),
        (
            lambda df: df.where("obs_id = 0"),
            DataQualityError,
            "train side of the split is empty",
        ),
    ],
)
def test_split_rejects_invalid_feature_table(spark, features, out, spoil, error, text):
    with pytest.raises(error, match=text):
        splitting.write_split(spoil(features), OutputFolder(spark, str(out)))
    assert not out.exists()


def test_custom_train_ratio_is_applied_exactly(spark, features, out):
    splits_df = splitting.write_split(
        features, OutputFolder(spark, str(out)), train_ratio=0.7
    )
    assert splits_df.where("split = 'train'").count() == 7


@pytest.mark.parametrize("fixture", ["odd_dir", "medium_dir"])
def test_approx_cutoffs_are_observed_timestamps_near_quantile(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    by_country = (
        brute_force.read_pandas_table(data_dir, "weather_obs")
        .dropna(subset="last_updated")
        .groupby("country")
        .last_updated
    )
    result = splitting.approx_country_cutoffs(spark, data_dir).collect()
    assert len(result) == by_country.ngroups
    for country, total, cutoff, train_count, test_count in result:
        times = by_country.get_group(country)
        assert (times == cutoff).any()
        assert (total, train_count, test_count) == (
            len(times),
            (times < cutoff).sum(),
            (times >= cutoff).sum(),
        )
        assert (
            train_count <= 0.801 * total + 1
            and (times <= cutoff).sum() >= 0.799 * total - 1
        )


def test_validation_reports_missing_columns_and_empty_tables(spark, odd_dir, data):
    shutil.copytree(odd_dir, data, dirs_exist_ok=True)
    write_table(data, X_TEST.only(*list(X_TEST.columns)[:-2]), [])
    report = (
        splitting.validate_shared_split(spark, data).where("split = 'test'").first()
    )
    assert (report.x_rows, report.y_unpaired, report.absent_columns, report.passed) == (
        0,
        report.y_rows,
        2,
        False,
    )
    with pytest.raises(
        DataQualityError,
        match="train: x_unpaired = 1.*test: x_rows = 0.*test: absent_columns = 2",
    ):
        splitting.validate_shared_split(spark, data, strict=True)
    with pytest.raises(
        SchemaError, match="x_test lacks the columns: temperature_celsius_roll_mean_3d"
    ):
        splitting.load_shared_split(spark, data)


def test_training_set_statistics_are_saved(spark, odd_dir, out):
    train = brute_force.read_pandas_table(odd_dir, "x_train")
    for job in (
        preparation.impute_from_train,
        preparation.scale_from_train,
        splitting.split_metadata,
    ):
        job(spark, odd_dir, out)
    fill_values, scaling, metadata = (
        json.loads((out / f"{name}.json").read_text())
        for name in ("fill_values", "scaling", "split_metadata")
    )
    assert (fill_values["humidity"], fill_values["location_name"]) == (
        pytest.approx(train.humidity.median()),
        "Hub",
    )
    assert "aq_so2" not in fill_values and scaling["means"]["aq_so2"] is None
    assert (
        scaling["means"]["visibility_km"],
        scaling["deviations"]["visibility_km"],
    ) == (0.1, 1.0)
    assert metadata["training_rows"] == len(train)
