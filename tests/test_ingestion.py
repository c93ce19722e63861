import json
from collections import Counter

import pandas as pd
import pytest

from meteospark.errors import DataQualityError, MissingInputError, SchemaError
from meteospark.plans import cleaning, ingestion
from meteospark.plans.evaluation import compare_models, load_metrics_files
from meteospark.sources.schemas import (
    MEASURE_LIMITS,
    METRICS_FILES,
    WEATHER_COLUMNS,
    WEATHER_FEED,
    WEATHER_OBS,
    Y_TEST,
    Y_TRAIN,
    csv_header,
)
from meteospark.sources.tables import read_table
from tests.odd_tables import NAN, START, format_csv_line, reading
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    spark_settings,
    write_table,
)


def make_message(feed_id: int, minute: int, **overrides) -> dict:
    return (
        reading(
            feed_id=feed_id,
            received_at=START,
            last_updated=f"2024-03-09 00:{minute:02d}",
        )
        | overrides
    )


def test_reports_missing_tables_and_columns(spark, data):
    with pytest.raises(MissingInputError, match="csv_lines"):
        ingestion.ingest_weather_csv(spark, data)
    with pytest.raises(MissingInputError, match="weather_feed, measure_limits"):
        cleaning.clean_weather(spark, data)
    write_table(data, WEATHER_OBS.only("obs_id", "country"), [{"obs_id": 1}])
    with pytest.raises(
        SchemaError, match="weather_obs lacks the columns: location_name, latitude"
    ):
        read_table(spark, data, WEATHER_OBS)


def test_csv_lines_are_accepted_or_rejected_with_reason(spark, odd_dir, out):
    ingestion.ingest_weather_csv(spark, odd_dir, out)
    accepted = ingestion.ingest_weather_csv(spark, odd_dir, out).toPandas()
    assert accepted.file_id.value_counts().to_dict() == {1: 3, 3: 5, 4: 2}
    assert {'a "quoted", part; ' * 3000, '"', " x ", None, "NaN"} == set(
        accepted[accepted.file_id == 3].condition_text
    )
    assert Counter(
        row["reason"] for row in read_rows(out / "rejected_lines.parquet")
    ) == {
        "wrong_field_count": 3,
        "open_quote": 1,
        "bad_number": 4,
        "unreadable_time": 3,
        "file_lacks_columns": 3,
        "file_without_header": 2,
    }


def test_export_is_idempotent_and_readable_as_input(spark, odd_dir, out):
    ingestion.export_weather_csv(spark, odd_dir, out)
    ingestion.export_weather_csv(spark, odd_dir, out)
    assert_matches_sql(
        read_table(spark, out, WEATHER_OBS), "export_weather_csv", odd_dir
    )
    first_file = next((out / "weather_obs.csv").glob("part-*"))
    assert "air_quality_PM2.5" in pd.read_csv(first_file).columns


def test_export_round_trips_edge_case_values(spark, data):
    # Synthetic strings that a CSV parser could mistake for syntax.
    strings = ['"', '""', '"a"', ",", "\\", '\\"', "\r", "\n", "\r\n", "\n\n"]
    strings += [" ", "\t", "#x", "\0", "\ufeff", "x" * 50_000]
    numbers = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, float("inf"), float("-inf")]
    rows = [
        reading(obs_id=index, country=text, moon_phase=text)
        for index, text in enumerate(strings)
    ]
    rows += [
        reading(obs_id=-(2**62) - index, wind_kph=number)
        for index, number in enumerate(numbers)
    ]
    rows += [
        reading(obs_id=100 + year, last_updated=START.replace(year, microsecond=1))
        for year in (1, 1500, 9999)
    ]
    write_table(data, WEATHER_OBS, [*rows, {"obs_id": 99}])
    assert_same_rows(
        ingestion.export_weather_csv(spark, data),
        read_table(spark, data, WEATHER_OBS),
        tolerance=0,
    )


def test_incremental_upsert_applies_only_newer_messages(spark, data, out):
    write_table(
        data,
        WEATHER_OBS,
        [
            reading(obs_id=1),
            reading(obs_id=2, country="B"),
            reading(obs_id=3, country=None),
        ],
    )

    def run_upsert(*messages: dict) -> list[tuple]:
        write_table(data, WEATHER_FEED, messages)
        merged_df = ingestion.upsert_feed(spark, data, out)
        return sorted(
            map(tuple, merged_df.select("source_id", "outcome", "cloud").collect())
        )

    batch = [make_message(10, 0, cloud=10.0), make_message(11, 5, cloud=11.0)]
    assert (
        run_upsert(*batch)
        == run_upsert(*batch)
        == [(2, "kept", 1.0), (10, "updated", 10.0), (11, "inserted", 11.0)]
    )
    result = run_upsert(make_message(9, 0, cloud=9.0), make_message(12, 5, cloud=None))
    assert result == [(2, "kept", 1.0), (10, "updated", 10.0), (12, "inserted", None)]
    assert [
        row["reason"] for row in read_rows(out / "rejected_observations.parquet")
    ] == ["missing_country"]


def test_cleaning_reports_every_change(spark, data, out):
    write_table(
        data,
        MEASURE_LIMITS,
        [{"column_name": "wind_kph", "unit_name": "km/h", "max_valid": 400.0}],
    )
    write_table(
        data,
        WEATHER_FEED,
        [
            make_message(1, 0, wind_kph=99.0),
            make_message(2, 0, wind_kph=NAN, wind_mph=10.0),
            make_message(3, 1, wind_kph=3000.0, moon_phase=None),
            make_message(4, 2, wind_kph=20.0),
            make_message(5, 3, location_name="Alone", humidity=None),
            make_message(6, 60),
        ],
    )
    cleaned = cleaning.clean_weather(spark, data, out).toPandas().set_index("feed_id")
    assert cleaned.wind_kph.to_dict() == pytest.approx(
        {2: 16.09344, 3: 18.04672, 4: 20.0, 5: 1.0}
    )
    assert [row["reason"] for row in read_rows(out / "rejected_messages.parquet")] == [
        "unreadable_time"
    ]
    assert json.loads((out / "cleaning_report.json").read_text()) == {
        "messages": 6,
        "rejected_messages": 1,
        "duplicates": 1,
        "readings": 4,
        "outliers": 1,
        "filled_values": 2,
        "unfilled_values": 1,
    }


def test_upsert_includes_observations_added_after_initial_load(
    spark, odd_dir, data, out
):
    write_table(data, WEATHER_FEED, read_rows(f"{odd_dir}/weather_feed.parquet"))
    for part in (0, 1):
        write_table(
            data,
            WEATHER_OBS,
            read_rows(f"{odd_dir}/weather_obs.parquet")[part::2],
            part=f"part-{part}",
        )
        assert_matches_sql(ingestion.upsert_feed(spark, data, out), "upsert_feed", data)


def test_csv_without_multiline_fields_is_read_in_multiple_partitions(spark, data):
    lines = ["wind_power_proxy,solar_power_proxy", *(f'{i},"0"' for i in range(300))]
    (data / "y_train.csv").write_text("\n".join(lines))
    (data / "y_test.csv").write_text(
        "\n".join(f"{i or 'row_id'},{line}" for i, line in enumerate(lines))
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert (
            read_table(spark, data, Y_TRAIN).where("row_id = wind_power_proxy").count()
            == 300
        )
        assert (
            read_table(spark, data, Y_TEST)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 3
        )


def test_strict_parsing_reports_unparseable_timestamp_count(spark, data):
    write_table(
        data,
        WEATHER_FEED,
        [
            make_message(1, 0),
            make_message(2, 61),
            make_message(2, 61),
            make_message(3, 0, last_updated=""),
        ],
    )
    with pytest.raises(DataQualityError, match="2 unreadable times"):
        cleaning.parse_feed_times(spark, data, strict=True)


def test_clip_outliers_writes_fences(spark, odd_dir, out):
    cleaning.clip_outliers(spark, odd_dir, out)
    fences = pd.read_parquet(out / "outlier_fences.parquet").set_index(
        ["country", "column_name"]
    )
    assert fences.loc[
        ("Aland", "pressure_mb"), ["fence_low", "fence_high"]
    ].tolist() == [1008.0, 1016.0]


def test_metrics_load_deduplicates_records_and_preserves_param_formatting(
    spark, data, out
):
    def load_metrics(*ids: int) -> list:
        params_json = '{"b": 1e-05, "x__a": 0.10, "c": "7 \\"q\\"", "d": false, "d": true, "e": [64, 3.50, "1"]}'
        body = '{"model_type": "M", "wind_model": {"best_params": ' + params_json + "}}"
        write_table(
            data,
            METRICS_FILES,
            [{"metrics_id": i, "experiment_id": 1, "body": body} for i in ids],
        )
        return load_metrics_files(spark, data, out).collect()

    load_metrics(1, 2)
    rows = load_metrics(2, 3)
    assert sorted(row.metrics_id for row in rows) == [1, 2, 3]
    assert rows[0].best_params == 'a=0.10,b=1e-05,c=7 "q",d=true,e=[64,3.50,"1"]'


def test_malformed_metrics_files_are_quarantined(spark, odd_dir, out):
    compare_models(spark, odd_dir, out)
    reason_counts = Counter(
        row["reason"] for row in read_rows(out / "unreadable_files.parquet")
    )
    assert reason_counts == {"invalid_json": 4, "no_model_type": 3}


def test_ingests_csv_drop_folder_across_multiple_partitions(spark, data, out):
    header = format_csv_line([csv_header(name) for name in WEATHER_COLUMNS])
    lines = [
        format_csv_line(
            [make_message(0, 0, humidity=i)[name] for name in WEATHER_COLUMNS]
        )
        for i in range(40)
    ]
    (data / "csv_drops").mkdir()
    (data / "csv_drops" / "long.csv").write_text(
        "\n".join([header, *lines[:30], "short,line", *lines[30:]])
    )
    (data / "csv_drops" / "windows.csv").write_bytes(
        f"\ufeff{header}\r\n{lines[0]}\r\n".encode()
    )

    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        readings = ingestion.ingest_weather_csv(spark, data, out).toPandas()
    names = {
        row["file_id"]: row["file_path"].rpartition("/")[2]
        for row in read_rows(out / "dropped_files.parquet")
    }
    assert readings.file_id.map(names).value_counts().to_dict() == {
        "long.csv": 40,
        "windows.csv": 1,
    }
    [rejected] = read_rows(out / "rejected_lines.parquet")
    assert (rejected["line_no"], rejected["line_text"]) == (32, "short,line")
