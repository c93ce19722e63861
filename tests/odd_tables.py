"""Small edge-case tables for tests. All data is synthetic, including the malformed CSV and JSON."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from meteospark.functions.units import IMPERIAL_CONVERSIONS
from meteospark.sources import schemas
from meteospark.sources.schemas import (
    MEASURES,
    NUMBER,
    PREDICTOR_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_TEXT_COLUMNS,
)
from tests.support import write_table

NAN = float("nan")

# DST starts the next day in the test time zone, when clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 9)

# The fullwidth letter sorts before the emoji by code point, but after it by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "Ａ",
    "😀",
    "NaN",
)


def reading(**values) -> dict:
    """Return a reading populated with defaults, overridden by the given values."""
    defaults = (
        dict.fromkeys(MEASURES, 1.0)
        | dict.fromkeys(WEATHER_TEXT_COLUMNS, "text")
        | {"last_updated": START}
    )
    return defaults | values


def _random_reading(
    rng: random.Random,
    country: str | None,
    location: str | None,
    timestamp: datetime | None,
) -> dict:
    row = {name: round(rng.uniform(0, 40), 1) for name in MEASURES}
    row |= {name: rng.choice(("a", "b", "c")) for name in WEATHER_TEXT_COLUMNS}
    row |= {
        "gust_kph": row["wind_kph"] * 1.4 + rng.random(),
        "visibility_km": 0.1,
        "precip_mm": rng.choice((0.0, 0.0, 0.0, -0.0, -0.0, 2.5)),
        "pressure_mb": rng.choice((1011.0, 1012.0, 1013.0) * 9 + (3006.0,)),
        "aq_co": rng.choice((row["aq_co"],) * 30 + (-9999.0,)),
        "condition_text": rng.choice(EDGE_CASE_TEXTS),
    }
    if rng.random() < 0.25:
        row[
            rng.choice(
                ("wind_kph", "uv_index", "cloud", "temperature_celsius", *MEASURES)
            )
        ] = rng.choice((None, NAN))
    if rng.random() < 0.05:
        row["moon_phase"] = None
    return row | {
        "country": country,
        "location_name": location,
        "last_updated": timestamp,
    }


def make_edge_case_readings(rng: random.Random) -> list[dict]:
    """Generate skewed readings: one location has a third of the rows, 30 of which share a timestamp."""

    def sample_timestamp(hours: int) -> datetime:
        return START + timedelta(minutes=30 * rng.randrange(2 * hours))

    keys = [("Aland", "Hub", sample_timestamp(96)) for _ in range(70)]
    keys += [("Aland", "Hub", START + timedelta(hours=26, minutes=30))] * 30
    keys += [
        ("Aland", "Hub", START + timedelta(days=20, microseconds=offset))
        for offset in range(4)
    ]
    keys += [("Aland", "Hub", START + timedelta(days=21, microseconds=2))]
    for country, location in [
        ("Aland", "Twin"),
        ("Borduria", "Twin"),
        ("Borduria", "twin "),
        ("", ""),
        ("😀", "Ａ"),
    ]:
        keys += [
            (country, location, sample_timestamp(240))
            for _ in range(rng.randint(5, 25))
        ]
    keys += [
        ("Ceria", f"Farm {index}", sample_timestamp(48))
        for index in range(10)
        for _ in range(8)
    ]
    keys += [(None, "Hub", sample_timestamp(96)) for _ in range(4)] + [
        ("Aland", None, sample_timestamp(96)) for _ in range(15)
    ]
    keys += [("Aland", "Twin", None)] * 3 + [
        ("Solo", "Farm 1", START + timedelta(days=9))
    ]
    keys += [("Frozen", "Pole", START)] * 5 + [
        ("Pair", "Farm 2", sample_timestamp(240)) for _ in range(2)
    ]
    rng.shuffle(keys)
    rows = [_random_reading(rng, *key) for key in keys]
    for row in rows:
        if row["country"] == "Frozen" or row["location_name"] == "Farm 3":
            row["aq_o3"] = None
    return rows


def _make_feed(rng: random.Random, archive: list[dict]) -> list[dict]:
    invalid_timestamps = (
        "",
        None,
        "pending",
        "2024-02-30 10:00",
        "2024-03-09 24:00",
        "2024-03-09 10:00:60",
    )
    invalid_timestamps += (
        " 2024-03-09 10:00",
        "2024-03-09 10:00\n",
        "2024-3-9 10:00",
        "0000-01-01 00:00",
        "2024-03-09T10:00",
    )
    messages = []
    for index, row in enumerate(rng.sample(archive, 60) + make_edge_case_readings(rng)):
        timestamp = row["last_updated"] and row["last_updated"].strftime(
            rng.choice(("%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"))
        )
        message = row | {
            "feed_id": 2**33 + 3 * index,
            "received_at": START + timedelta(hours=rng.randrange(120)),
            "last_updated": (
                invalid_timestamps[index]
                if index < len(invalid_timestamps)
                else timestamp
            ),
        }
        for metric_column, conversion in IMPERIAL_CONVERSIONS.items():
            if rng.random() < 0.2:
                message[conversion.column] = rng.choice(
                    (round(rng.uniform(20, 35), 2), NAN)
                )
                message[metric_column] = rng.choice((message[metric_column], None, NAN))
        messages.append(message)
    messages += rng.choices(messages, k=25) + [messages[20]] * 20
    rng.shuffle(messages)
    return messages


def format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_csv_lines(rng: random.Random) -> list[dict]:
    def make_line(columns: list[str], **values) -> str:
        row = (
            reading(last_updated="2024-03-10 02:30", humidity=rng.randrange(100))
            | values
        )
        return format_csv_line([row.get(name, 7) for name in columns])

    def make_header(columns: list[str]) -> str:
        return format_csv_line([schemas.csv_header(name) for name in columns])

    base_cols = list(WEATHER_COLUMNS)
    shuffled_cols = rng.sample(
        [*base_cols, "note, free", "Country", "big"], len(base_cols) + 3
    )
    partial_cols = [
        name for name in base_cols if name not in ("last_updated", "aq_pm2_5")
    ]
    long_text = 'a "quoted", part; ' * 3000
    lines_by_file = {
        1: [
            make_header(base_cols),
            make_line(base_cols),
            make_line(base_cols, humidity=5),
            make_line(base_cols, humidity=5),
            make_header(base_cols),
            "",
        ],
        2: [
            make_header(base_cols),
            make_line(base_cols) + ",1",
            make_line(base_cols)[:-9],
            make_line(base_cols) + ',"open',
            make_line(base_cols, cloud="n/a"),
        ],
        3: [
            make_header(shuffled_cols),
            *(
                make_line(shuffled_cols, condition_text=text)
                for text in (long_text, '"', " x ", "", "NaN")
            ),
        ],
        4: [
            make_header(shuffled_cols),
            make_line(shuffled_cols, big=2**63),
            make_line(shuffled_cols, wind_kph="NaN", cloud="", uv_index="-1e-3"),
        ],
        5: [
            make_header(base_cols),
            make_line(base_cols, last_updated="2023-02-29 10:00"),
            make_line(base_cols, wind_kph=" 1", cloud="+4"),
        ],
        6: [make_header(partial_cols), make_line(partial_cols), make_line(base_cols)],
        7: [make_header(base_cols)],
        8: [None, make_line(base_cols), ""],
        9: [
            make_header(base_cols),
            make_line(base_cols, wind_kph="Infinity"),
            make_line(base_cols, wind_kph="1d"),
            make_line(base_cols, last_updated=""),
        ],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def make_split_subset(
    rng: random.Random, num_rows: int, start_day_offset: int, exclusive_location: str
) -> tuple[list[dict], list[dict]]:
    """Generate feature and target rows for a train or test split.

    The wind target depends on gusts and location; the solar target on humidity and weather condition.
    Numeric features are noisy proxies for location and condition, which only the categorical features
    identify exactly. One feature is constant, one duplicates another and one is always null. Some
    feature and target rows have no matching row_id in the other table.
    """
    numeric_cols = [
        name for name, dtype in PREDICTOR_COLUMNS.items() if dtype == NUMBER
    ]
    location_effects = {
        "Hub": 0.0,
        "Hill": 4.0,
        "Coast": 8.0,
        "Vale": -2.0,
        "": 1.0,
        exclusive_location: 0.0,
    }
    x, y = [], []
    for index in range(num_rows):
        row = {name: round(rng.uniform(5, 30), 1) for name in numeric_cols}
        row |= {
            name: rng.choice(("a", "b", "c", f"rare {rng.randrange(40)}"))
            for name in WEATHER_TEXT_COLUMNS
        }
        row |= {
            "row_id": 7 * index - 100,
            "datetime": START + timedelta(days=start_day_offset + rng.randrange(10)),
            "location_name": rng.choices(list(location_effects), (8, 4, 4, 4, 3, 1))[0],
            "condition_text": rng.choice(("Clear", "Overcast", "😀", "Ａ")),
            "visibility_km": 0.1,
            "aq_so2": None,
        }
        row["latitude"] = location_effects[row["location_name"]] + rng.uniform(-2, 2)
        row["cloud_cover_lag_1d"] += 20 * (row["condition_text"] != "Clear")
        row["country"] = "Aland" if row["location_name"] == "Hub" else "Borduria"
        wind = (
            0.7 * row["gust_kph"]
            + location_effects[row["location_name"]]
            + rng.gauss(0, 0.3)
        )
        solar = max(
            6
            - 0.2 * row["humidity"]
            + 3 * (row["condition_text"] == "Clear")
            + rng.gauss(0, 0.2),
            0.0,
        )
        if rng.random() < 0.3:
            row[rng.choice(numeric_cols)] = rng.choice((None, NAN))
            row[rng.choice(WEATHER_TEXT_COLUMNS)] = None
        row["country_daily_mean_temp"] = row["temperature_celsius"]
        x.append(row)
        y.append(
            {
                "row_id": row["row_id"],
                "wind_power_proxy": wind**3,
                "solar_power_proxy": solar,
            }
        )
    x, y = x[2:], y[:-1]
    rng.shuffle(x)
    return x, y


def _make_prediction_log(rng: random.Random, archive: list[dict]) -> list[dict]:
    obs_ids = [row["obs_id"] for row in archive]
    prediction_keys = [
        (model, obs_id)
        for model in ("linear", "tree", "Tree")
        for obs_id in rng.sample(obs_ids, 200)
    ]
    prediction_keys += (
        [("tree", obs_ids[0])] * 100
        + [("linear", 10**15)]
        + rng.choices(prediction_keys, k=30)
    )
    rng.shuffle(prediction_keys)

    def sample_prediction(scale: float) -> float | None:
        return rng.choices((rng.uniform(-0.2, 1) * scale, None, NAN), (18, 1, 1))[0]

    return [
        {
            "prediction_id": 5 * index,
            "model_name": model,
            "obs_id": obs_id,
            "predicted_wind_power_proxy": sample_prediction(20_000),
            "predicted_solar_power_proxy": sample_prediction(20),
        }
        for index, (model, obs_id) in enumerate(prediction_keys)
    ]


def _make_metrics_files() -> list[dict]:
    def make_payload(
        model_type: object, training_rows: int | None = 80, **targets
    ) -> str:
        return json.dumps(
            {
                "model_type": model_type,
                "training_rows": training_rows,
                "testing_rows": 20,
                **targets,
            },
            indent=2,
        )

    def make_metrics(rmse: object, **extra_fields) -> dict:
        return {"mae": 1.5, "rmse": rmse, "r2_score": -0.25, **extra_fields}

    hyperparams = {
        "regressor__model__max_depth": None,
        "model__max_features": "sqrt",
        "max": 0.1,
        "max2": 7,
    }
    payloads = [
        (1, make_payload("Tree", wind_model=make_metrics(9.0))),
        (
            1,
            make_payload(
                "Tree",
                wind_model=make_metrics(2, best_params=hyperparams),
                solar_model=make_metrics(None),
            ),
        ),
        (
            1,
            make_payload(
                "Forest",
                wind_model=make_metrics(2.0, best_parameters={"rate": 0.01}),
                solar_model=None,
            ),
        ),
        (
            1,
            make_payload(
                "forest",
                81,
                wind_model=make_metrics(3.0, selected_feature_count=12, best_params={}),
            ),
        ),
        (1, make_payload("Tree", wind_model=make_metrics(0.1))[:-5]),
        (
            2,
            make_payload(
                "Linear", None, wind_model=make_metrics("1.0"), solar_model={}
            ),
        ),
        (2, make_payload("Boost", wind_model=make_metrics(4.0), solar_model=[1])),
        (2, make_payload("Boost")),
        (
            3,
            make_payload(
                "Tree",
                wind_model=make_metrics(
                    1e-7, best_cv_score=0.5, training_time_seconds=3
                ),
            ),
        ),
        (3, make_payload(5, wind_model=make_metrics(1.0))),
        (3, make_payload("Tail", wind_model=make_metrics(1.0)) + " and more"),
        (
            3,
            make_payload("Twice", wind_model=make_metrics(1.0))
            + ","
            + make_payload("Twice"),
        ),
        (3, "[" + make_payload("Listed", wind_model=make_metrics(1.0)) + "]"),
        (3, ""),
        (4, "null"),
    ]
    return [
        {
            "metrics_id": metrics_id,
            "experiment_id": experiment_id,
            "written_at": START,
            "body": payload,
        }
        for metrics_id, (experiment_id, payload) in enumerate(payloads)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    archive = [
        row | {"obs_id": 11 * index**2 - 500}
        for index, row in enumerate(make_edge_case_readings(rng))
    ]
    limits = [
        ("pressure_mb", 850.0, 1090.0),
        ("aq_co", 0.0, None),
        ("cloud", NAN, 35.0),
        ("other", 0.0, 0.0),
    ]
    limits += [("visibility_km", 0.1, 0.1), ("humidity", None, None)]
    write_table(output_dir, schemas.WEATHER_OBS, archive)
    write_table(output_dir, schemas.WEATHER_FEED, _make_feed(rng, archive))
    write_table(output_dir, schemas.CSV_LINES, _make_csv_lines(rng))
    write_table(output_dir, schemas.PREDICTION_LOG, _make_prediction_log(rng, archive))
    write_table(output_dir, schemas.METRICS_FILES, _make_metrics_files())
    write_table(
        output_dir,
        schemas.MEASURE_LIMITS,
        (
            {
                "column_name": name,
                "unit_name": "unit",
                "min_valid": min_valid,
                "max_valid": max_valid,
            }
            for name, min_valid, max_valid in limits
        ),
    )
    splits = (
        *make_split_subset(rng, 300, 0, "Old mast"),
        *make_split_subset(rng, 80, 8, "New mast"),
    )
    for table, rows in zip(
        (schemas.X_TRAIN, schemas.Y_TRAIN, schemas.X_TEST, schemas.Y_TEST), splits
    ):
        write_table(output_dir, table, rows)
