"""Check that streaming jobs produce the same tables regardless of input batching or interruptions."""

import random
import shutil
from pathlib import Path

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from meteospark.errors import ChangedInputError
from meteospark.sources import files
from meteospark.sources.csv_files import csv_writer
from meteospark.sources.schemas import (
    PREDICTION_LOG,
    WEATHER_FEED,
    WEATHER_OBS,
    X_TEST,
    Table,
)
from meteospark.sources.tables import read_table
from meteospark.streaming import runner
from meteospark.streaming.feed import stream_ingest_feed
from meteospark.streaming.predictions import stream_score
from meteospark.streaming.readings import stream_country_daily_potential
from tests import brute_force
from tests.support import read_rows, write_table


def run_with_interruptions(
    spark,
    monkeypatch,
    job,
    table: Table,
    source_dir: str,
    data_dir: Path,
    output_dir: Path,
):
    """Feed the table to the job in three batches, injecting one failure before a commit and one after a commit."""
    shutil.copytree(
        source_dir,
        data_dir,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns(f"{table.name}.*"),
    )
    rows = read_rows(f"{source_dir}/{table.name}.parquet")
    random.Random(3).shuffle(rows)
    original_publish = files.publish_json

    def fail_before_commit(*_):
        raise OSError("stopped")

    def fail_after_commit(*args):
        original_publish(*args)
        raise OSError("stopped")

    write_table(data_dir, table, rows[0::3], part="first")
    job(spark, data_dir, output_dir)
    for part, failing_publish in ((1, fail_before_commit), (2, fail_after_commit)):
        write_table(data_dir, table, rows[part::3], part=f"later-{part}")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(files, "publish_json", failing_publish)
            job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


def test_stream_scores_each_row_exactly_once(spark, monkeypatch, odd_dir, data, out):
    daily_stats = run_with_interruptions(
        spark, monkeypatch, stream_score, X_TEST, odd_dir, data, out
    ).toPandas()
    train, test = brute_force.read_labeled_rows(
        odd_dir, "train"
    ), brute_force.read_pandas_table(odd_dir, "x_test")
    assert sorted(pd.read_parquet(out / "predictions.parquet").row_id) == sorted(
        test.row_id
    )

    test = test.assign(
        **{
            name: brute_force.NumericFit(train, name).predict(test)
            for name in ("wind", "solar")
        }
    )
    expected = test.groupby([test.country, test.datetime.dt.date])
    daily_stats = daily_stats.set_index(["country", "obs_date"]).sort_index()
    assert daily_stats.scored_rows.to_dict() == expected.size().to_dict()
    assert_allclose(
        daily_stats[["predicted_wind", "predicted_solar"]],
        expected[["wind", "solar"]].mean(),
        atol=1e-6,
    )


def test_stream_reads_appended_csv_files_and_preserves_caller_session_conf(
    spark, monkeypatch, odd_dir, data, out
):
    obs_df = read_table(spark, odd_dir, WEATHER_OBS).where(
        "country != '' AND last_updated IS NOT NULL"
    )
    original_writer = runner._writer
    shuffle_partitions = []

    def record_shuffle_partitions(stream_df, *args):
        shuffle_partitions.append(
            [
                s.conf.get("spark.sql.shuffle.partitions")
                for s in (spark, stream_df.sparkSession)
            ]
        )
        return original_writer(stream_df, *args)

    monkeypatch.setattr(runner, "_writer", record_shuffle_partitions)
    for part in (0, 1):
        csv_writer(obs_df.where(f"pmod(obs_id, 2) = {part}")).mode("append").save(
            str(data / "weather_obs.csv")
        )
        daily_stats = stream_country_daily_potential(spark, data, out).toPandas()
        assert (
            daily_stats.readings.sum()
            == obs_df.where(f"pmod(obs_id, 2) <= {part}").count()
        )
    assert shuffle_partitions == [["8", "4"]] * 2


def test_stream_accepts_appended_split_but_fails_on_overwrite(
    spark, odd_dir, data, out
):
    shutil.copytree(
        odd_dir, data, dirs_exist_ok=True, ignore=shutil.ignore_patterns("x_test.*")
    )
    df = read_table(spark, odd_dir, X_TEST).withColumnRenamed("row_id", "obs_id")
    path = str(data / "x_test.parquet")
    for part in (0, 1):
        df.where(f"pmod(hash(obs_id), 2) = {part}").write.parquet(path, mode="append")
        stream_score(spark, data, out)
    assert sorted(pd.read_parquet(out / "predictions.parquet").row_id) == sorted(
        df.toPandas().obs_id
    )

    df.write.parquet(path, mode="overwrite")
    with pytest.raises(ChangedInputError, match="x_test.parquet"):
        stream_score(spark, data, out)
