import json
import math
import shutil
import weakref

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark import SparkContext
from meteospark.functions.power import SOLAR, TARGETS
from meteospark.models.trees import BoostingSettings, ForestSettings, TrainingSet
from meteospark.plans.linear_models import score_with_saved_model
from meteospark.settings import PARALLEL_ACTIONS
from meteospark.sources.schemas import X_TEST
from meteospark.sources.shared_split import read_training_rows
from meteospark.sources.tables import read_table
from tests import brute_force


@pytest.fixture(scope="module")
def odd_training(spark, odd_dir) -> TrainingSet:
    return TrainingSet.of(read_training_rows(spark, odd_dir))


def assert_beats_mean_baseline(predictions: pd.DataFrame, data_dir: str) -> None:
    train = brute_force.read_labeled_rows(data_dir, "train")
    test = brute_force.read_labeled_rows(data_dir, "test")
    predictions = predictions.sort_values("row_id", ignore_index=True)
    assert predictions.row_id.tolist() == test.row_id.tolist()
    for target in TARGETS:
        assert predictions[target.actual].tolist() == test[target.label].tolist()
        baseline_mae = (test[target.label] - train[target.label].mean()).abs().mean()
        assert (predictions[target.actual] - predictions[target.predicted]).abs().mean(
            skipna=False
        ) < 0.75 * baseline_mae


def test_seeded_forest_is_deterministic_across_core_counts(spark, monkeypatch):
    def fit_and_predict(num_cores: int) -> np.ndarray:
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        df = spark.range(20_000, numPartitions=num_cores).selectExpr(
            "id AS row_id",
            "sin(id) AS x",
            "id % 3 = 0 AS flag",
            *(f"sin(id) + id % 3 AS {t.label}" for t in TARGETS),
        )
        model = TrainingSet.of(df).fit(SOLAR, ForestSettings(3, 3, 1, "all"))
        assert (
            model.predictors == ["x", "flag"]
            and model.regressor.featureImportances[1] > 0
        )
        return model.predict(df).orderBy("row_id").toPandas()[SOLAR.predicted]

    assert_allclose(fit_and_predict(2), fit_and_predict(4))


def test_boosting_step_equals_learning_rate_times_mean_residual(odd_training):
    model = odd_training.fit(
        SOLAR, BoostingSettings(learning_rate=0.1, max_depth=1, n_estimators=2)
    )
    before, after = (
        model.first_rounds(rounds).regressor.transform(odd_training.vectors).toPandas()
        for rounds in (1, 2)
    )
    steps = (after.prediction - before.prediction).round(12)
    mean_residuals = (before[SOLAR.label] - before.prediction).groupby(steps).mean()
    assert_allclose(mean_residuals.index, 0.1 * mean_residuals)
