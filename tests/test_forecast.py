import json
import shutil

import pandas as pd
import pytest

from meteospark.errors import MissingInputError
from meteospark.models.trees import BoostingSettings, ForestSettings, TreeSettings
from meteospark.plans import forecast
from meteospark.plans.dashboard import dashboard_daily_potential
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import WEATHER_FEED
from tests.support import read_rows, write_table


def test_resumed_run_skips_completed_stages_and_reruns_failed_stage(
    spark, monkeypatch, odd_dir, out
):
    original_train_family = forecast._train_family
    trained_families = []

    def fail_once_after_writing_tree_model(run, family, *args):
        original_train_family(run, family, *args)
        trained_families.append(family)
        if family == "tree" and trained_families.count("tree") == 1:
            raise OSError("stopped")

    monkeypatch.setattr(forecast, "_train_family", fail_once_after_writing_tree_model)
    with pytest.raises(OSError, match="stopped"):
        forecast.forecast_end_to_end(spark, odd_dir, out)
    split_files = sorted((out / "split").rglob("*"))
    result = forecast.forecast_end_to_end(spark, odd_dir, out).toPandas()

    assert sorted(trained_families) == ["boosted", "forest", "linear", "tree", "tree"]
    assert sorted((out / "split").rglob("*")) == split_files
    metadata = json.loads((out / "split" / "split_metadata.json").read_text())
    assert len(result) == 8 and (result.mae <= result.rmse).all()
    assert all(
        (result[column] == metadata[column]).all()
        for column in ("training_rows", "testing_rows")
    )
    for _, scores in result.sort_values("rmse").groupby("target"):
        assert (
            scores.is_best.tolist() == [True, False, False, False]
            and scores.r2_score.is_monotonic_decreasing
        )
    assert (
        len(pd.read_parquet(out / "models" / "tree" / "predictions.parquet"))
        == metadata["testing_rows"]
    )
    assert (
        pd.read_parquet(out / "dashboard" / "daily_potential.parquet").readings.sum()
        == metadata["testing_rows"]
    )


def test_new_feed_data_triggers_retraining(spark, odd_dir, data, out):
    shutil.copy(f"{odd_dir}/measure_limits.parquet", data)
    messages = read_rows(f"{odd_dir}/weather_feed.parquet")
    counts = []
    model_settings = [
        TreeSettings(1),
        ForestSettings(2, 1),
        BoostingSettings(0.1, 1, 2),
    ]
    for part in (0, 1):
        write_table(data, WEATHER_FEED, messages[part::2], part=f"part-{part}")
        counts.append(
            forecast.forecast_end_to_end(spark, data, out, settings=model_settings)
            .first()
            .training_rows
        )
    assert (
        counts[0]
        < counts[1]
        == json.loads((out / "models" / "tree" / "metrics.json").read_text())[
            "training_rows"
        ]
    )


def test_stage_is_skipped_only_when_inputs_match_last_run(spark, out):
    output = OutputFolder.for_job(spark, out, "stages")
    processed_inputs = []
    for inputs in "aabba":
        output.run_stage(
            "stage",
            lambda _, inputs=inputs: processed_inputs.append(inputs),
            inputs=inputs,
        )
    assert processed_inputs == ["a", "b", "a"]


def test_first_stage_reports_missing_input(spark, data, out):
    with pytest.raises(MissingInputError, match="weather_feed"):
        forecast.forecast_end_to_end(spark, data, out)


def test_dashboard_writes_model_performance_and_orphan_predictions(spark, odd_dir, out):
    wind_only_pdf = dashboard_daily_potential(
        spark, odd_dir, out, wind_weight=1.0
    ).toPandas()
    for _, daily_pdf in wind_only_pdf.sort_values("predicted_wind").groupby(
        "model_name"
    ):
        assert (
            daily_pdf.overall_potential.is_monotonic_increasing
            and daily_pdf.overall_potential.iloc[-1] == 1
        )
    assert len(pd.read_parquet(out / "model_performance.parquet")) == 6
    assert set(pd.read_parquet(out / "orphan_predictions.parquet").obs_id) == {10**15}
