import json
import shutil

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from meteospark.catalog import get_reference_queries
from meteospark.errors import (
    ConfigurationError,
    DataQualityError,
    MissingInputError,
    SchemaError,
)
from meteospark.functions.power import LABELS, LabelTransform
from meteospark.models.linear import LinearModel
from meteospark.plans import linear_models
from meteospark.plans.evaluation import compare_models
from meteospark.plans.preparation import select_features_f_test
from meteospark.sources.schemas import WEATHER_OBS, X_TRAIN, Y_TRAIN
from tests import brute_force
from tests.brute_force import TARGET_NAMES, NumericFit
from tests.support import run_sql, write_table


@pytest.fixture(params=["odd_dir", "small_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_coefficients_match_minimum_norm_solution(spark, folder):
    result = (
        linear_models.linear_coefficients(spark, folder)
        .toPandas()
        .set_index(["target", "feature"])
    )
    train = brute_force.read_labeled_rows(folder, "train")
    assert len(result) == 68
    assert (result.absolute_coefficient == result.coefficient.abs()).all()
    for target in TARGET_NAMES:
        fit = NumericFit(train, target)
        expected = fit.weights * fit.filled(train).std(ddof=0)
        intercept = (
            brute_force.transform_label(train, target).mean()
            - fit.weights @ fit.filled(train).mean()
        )
        assert_allclose(result.coefficient[target][expected.index], expected, atol=1e-8)
        assert result.coefficient[target, "(intercept)"] == pytest.approx(
            intercept, abs=1e-8
        )


def test_saved_model_scores_without_training_tables(spark, odd_dir, data, out):
    train = brute_force.read_labeled_rows(odd_dir, "train")
    test = brute_force.read_pandas_table(odd_dir, "x_test").sort_values("row_id")
    scored = (
        linear_models.score_with_saved_model(spark, odd_dir, out)
        .toPandas()
        .sort_values("row_id")
    )
    for target in TARGET_NAMES:
        assert_allclose(
            scored[f"predicted_{target}_power_proxy"],
            NumericFit(train, target).predict(test),
            atol=1e-6,
        )

    test.head(5).to_parquet(data / "x_test.parquet", index=False)
    rescored = linear_models.score_with_saved_model(
        spark, data, out, model_dir=str(out / "model")
    )
    assert (
        rescored.toPandas().sort_values("row_id").values.tolist()
        == scored.head(5).values.tolist()
    )

    test.drop(columns="humidity").to_parquet(data / "x_test.parquet", index=False)
    with pytest.raises(SchemaError, match="humidity"):
        linear_models.score_with_saved_model(
            spark, data, out, model_dir=str(out / "model")
        )
    with pytest.raises(MissingInputError, match="No model"):
        linear_models.score_with_saved_model(
            spark, data, out, model_dir=str(out / "nothing")
        )


def test_fit_raises_on_empty_training_data(spark, data):
    write_table(data, X_TRAIN, [])
    write_table(data, Y_TRAIN, [])
    with pytest.raises(DataQualityError, match="no rows"):
        linear_models.linear_coefficients(spark, data)
    assert linear_models.linear_backtest(spark, data).count() == 0


def test_backtest_refits_each_fold_on_expanding_window(spark, odd_dir):
    result = linear_models.linear_backtest(spark, odd_dir).collect()
    pdf = brute_force.read_labeled_rows(odd_dir, "train").sort_values(
        ["datetime", "row_id"]
    )
    fold_size = len(pdf) // 4
    assert {(row.fold, row.target) for row in result} == {
        (fold, t) for fold in (1, 2, 3) for t in TARGET_NAMES
    }
    for row in result:
        fold_start = len(pdf) - (4 - row.fold) * fold_size
        validation_pdf = pdf.iloc[fold_start : fold_start + fold_size]
        actual = validation_pdf[f"{row.target}_power_proxy"]
        errors = actual - NumericFit(pdf.iloc[:fold_start], row.target).predict(
            validation_pdf
        )
        mse = (errors**2).mean()
        assert (row.training_rows, row.validation_rows) == (fold_start, fold_size)
        assert row[4:] == pytest.approx(
            (errors.abs().mean(), mse**0.5, 1 - mse / actual.var(ddof=0))
        )


def test_shap_values_equal_weights_times_centered_features(spark, odd_dir, out):
    summary = (
        linear_models.linear_shap_values(spark, odd_dir, out)
        .toPandas()
        .set_index(["target", "feature"])
    )
    shap_values = (
        pd.read_parquet(out / "shap_values.parquet")
        .set_index(["target", "row_id"])
        .sort_index()
    )
    test = (
        brute_force.read_pandas_table(odd_dir, "x_test")
        .set_index("row_id")
        .sort_index()
    )
    assert len(summary) == 66
    for target in TARGET_NAMES:
        expected = NumericFit(
            brute_force.read_labeled_rows(odd_dir, "train"), target
        ).effects(test)
        assert_allclose(shap_values.loc[target][expected.columns], expected, atol=1e-8)
        assert_allclose(
            summary.mean_shap[target][expected.columns], expected.mean(), atol=1e-8
        )
        assert_allclose(
            summary.mean_abs_shap[target][expected.columns],
            expected.abs().mean(),
            atol=1e-8,
        )


def test_f_test_selects_top_percentile_of_encoded_features(spark, folder):
    result = select_features_f_test(spark, folder).collect()
    train = brute_force.read_labeled_rows(folder, "train")
    for target in TARGET_NAMES:
        scores = {row.feature: row.f_score for row in result if row.target == target}
        assert scores == pytest.approx(
            brute_force.select_best_features(train, target), rel=1e-9
        )
    for row in result:
        assert row.p_value == pytest.approx(
            brute_force.f_upper_tail(row.f_score, len(train) - 2), abs=1e-7
        )


def dense_predictions(data_dir: str, target: str) -> np.ndarray:
    train = brute_force.read_labeled_rows(data_dir, "train")
    test = brute_force.read_labeled_rows(data_dir, "test")
    selected_features = list(brute_force.select_best_features(train, target))
    x = brute_force.encode(train, train)[selected_features]
    y = brute_force.transform_label(train, target)
    y_pred = (
        brute_force.encode(train, test)[selected_features] - x.mean()
    ) @ brute_force.solve_min_norm(x, y) + y.mean()
    return brute_force.potential(y_pred.to_numpy(), target)


def test_compares_target_transforms_on_numeric_and_boolean_predictors(spark, odd_dir):
    def build_predictors(pdf: pd.DataFrame) -> pd.DataFrame:
        is_raining = (pdf.precip_mm > 0).where(pdf.precip_mm.notna())
        is_daytime = pdf.datetime.dt.hour.between(6, 17)
        return (
            pdf[brute_force.LINEAR_PREDICTORS]
            .assign(rain=is_raining, day=is_daytime)
            .astype(float)
        )

    train = brute_force.read_labeled_rows(odd_dir, "train")
    test = brute_force.read_labeled_rows(odd_dir, "test")
    medians = build_predictors(train).dropna(axis=1, how="all").median()
    x, x_test = (
        build_predictors(pdf).fillna(medians).fillna(0.0) for pdf in (train, test)
    )
    transforms = {
        "identity": (np.array, np.array),
        "cube_root": (np.cbrt, lambda y: y**3),
        "asinh": (np.arcsinh, np.sinh),
    }

    result = linear_models.compare_target_transforms(spark, odd_dir).toPandas()
    assert len(result) == 6
    assert (
        result.is_best
        == (result.rmse == result.groupby("target").rmse.transform("min"))
    ).all()
    for row in result.itertuples():
        (forward, inverse), label = (
            transforms[row.transform_name],
            f"{row.target}_power_proxy",
        )
        y = forward(train[label])
        errors = test[label] - np.maximum(
            inverse((x_test - x.mean()) @ brute_force.solve_min_norm(x, y) + y.mean()),
            0,
        )
        expected = (len(test), errors.abs().mean(), (errors**2).mean() ** 0.5)
        assert (row.testing_rows, row.mae, row.rmse) == pytest.approx(expected)


def test_model_round_trips_with_custom_label_transform(spark, out):
    log_transform = LabelTransform("log", F.log, F.exp)
    df = spark.range(8).selectExpr(
        "id AS row_id",
        "id < 3 AS flag",
        *(f"if(id < 3, 20D, 5D) AS {y}" for y in LABELS),
    )
    LinearModel.fit(df, transform=log_transform).save(spark, str(out))
    with pytest.raises(ConfigurationError, match="log"):
        LinearModel.load(spark, str(out))
    model = LinearModel.load(spark, str(out), [log_transform])
    assert model.weights["wind"] == {"flag": pytest.approx(np.log(4))}
    assert_allclose(
        model.predict(df).toPandas().predicted_solar_power_proxy, [20] * 3 + [5] * 5
    )


def test_scores_new_readings_with_lag_features_from_history(spark, odd_dir, data, out):
    new_readings = run_sql(
        odd_dir, get_reference_queries()["clean_weather"]
    ).to_pandas()
    history = brute_force.read_pandas_table(odd_dir, "weather_obs").merge(
        new_readings[["country", "location_name", "last_updated"]],
        how="left",
        indicator="source",
    )
    pdf = pd.concat(
        [history[history.source == "left_only"], new_readings], ignore_index=True
    )
    pdf = pdf.rename(
        columns={"last_updated": "datetime", "cloud": "cloud_cover"}
    ).dropna(subset="datetime")
    pdf = pdf.sort_values(["datetime", "feed_id", "obs_id"], na_position="first")
    series = pdf.groupby("location_name")
    features = {
        name: series[name[:-7]].shift(int(name[-2]))
        for name in brute_force.NUMERIC_PREDICTORS
        if "_lag_" in name
    }
    features["country_daily_mean_temp"] = pdf.groupby(
        ["country", "datetime"]
    ).temperature_celsius.transform("mean")
    rolling_std = series.temperature_celsius.transform(
        lambda values: values.rolling(3, min_periods=1).std()
    )
    features["temperature_celsius_roll_std_3d"] = rolling_std.fillna(0.0)
    for unit, phase in {
        "hour": pdf.datetime.dt.hour / 24,
        "day": pdf.datetime.dt.dayofyear / 365.25,
    }.items():
        features |= {
            f"{unit}_sin": np.sin(2 * np.pi * phase),
            f"{unit}_cos": np.cos(2 * np.pi * phase),
        }
    pdf = pdf.assign(**features).dropna(subset="feed_id").sort_values("feed_id")

    result = (
        linear_models.score_new_readings(spark, odd_dir, out)
        .orderBy("feed_id")
        .toPandas()
    )
    train = run_sql(odd_dir, get_reference_queries()["build_features"]).to_pandas()
    assert result.feed_id.tolist() == pdf.feed_id.tolist()
    assert (
        result.filled_predictors.tolist()
        == pdf[brute_force.LINEAR_PREDICTORS].isna().sum(axis=1).tolist()
    )
    for target in TARGET_NAMES:
        assert_allclose(
            result[f"predicted_{target}_power_proxy"],
            NumericFit(train, target).predict(pdf),
            atol=1e-5,
        )

    shutil.copytree(odd_dir, data, dirs_exist_ok=True)
    write_table(data, WEATHER_OBS, [])
    assert linear_models.score_new_readings(
        spark, data, out, model_dir=str(out / "model")
    ).count() == len(result)
    with pytest.raises(DataQualityError, match="no rows"):
        linear_models.score_new_readings(spark, data, out)
