from pathlib import Path

import pandas as pd
import pytest

from meteospark import cli
from meteospark.catalog import discover_jobs, get_reference_queries


def test_runs_job_with_options_and_writes_result(spark, small_dir, out):
    assert cli.main(["top_correlations", small_dir, str(out), "--pairs", "3"]) == 0
    assert sorted(pd.read_parquet(out / "result.parquet").pair_rank) == [1, 2, 3]


def test_failed_job_reports_error_on_stderr(spark, data, out, capsys):
    assert cli.main(["build_features", str(data), str(out)]) == 1
    assert "weather_obs" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["export_weather_csv", "column_profile"])
def test_rejects_output_dir_with_unrelated_files(spark, small_dir, data, capsys, job):
    (data / "weather_obs.csv").write_text("someone's own file")
    assert cli.main([job, small_dir, str(data)]) == 1
    assert "neither empty" in capsys.readouterr().err
    assert (data / "weather_obs.csv").read_text() == "someone's own file"


def test_jobs_are_documented_and_reference_queries_map_to_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in discover_jobs().items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []
    assert set(get_reference_queries()) <= set(discover_jobs())
