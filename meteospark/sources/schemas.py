"""Schema definitions for all job input tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meteospark.functions.power import LABELS
from meteospark.functions.units import IMPERIAL_CONVERSIONS

ID = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

# The columns of a weather reading, in table order.
WEATHER_COLUMNS: dict[str, DataType] = {
    "country": TEXT,
    "location_name": TEXT,
    "latitude": NUMBER,
    "longitude": NUMBER,
    "timezone": TEXT,
    "last_updated": TIME,
    "temperature_celsius": NUMBER,
    "condition_text": TEXT,
    "wind_kph": NUMBER,
    "wind_degree": NUMBER,
    "wind_direction": TEXT,
    "pressure_mb": NUMBER,
    "precip_mm": NUMBER,
    "humidity": NUMBER,
    "cloud": NUMBER,
    "feels_like_celsius": NUMBER,
    "visibility_km": NUMBER,
    "uv_index": NUMBER,
    "gust_kph": NUMBER,
    "aq_co": NUMBER,
    "aq_o3": NUMBER,
    "aq_no2": NUMBER,
    "aq_so2": NUMBER,
    "aq_pm2_5": NUMBER,
    "aq_pm10": NUMBER,
    "aq_us_epa_index": NUMBER,
    "aq_gb_defra_index": NUMBER,
    "sunrise": TEXT,
    "sunset": TEXT,
    "moonrise": TEXT,
    "moonset": TEXT,
    "moon_phase": TEXT,
    "moon_illumination": NUMBER,
}
MEASURES = tuple(
    name for name, data_type in WEATHER_COLUMNS.items() if data_type == NUMBER
)
WEATHER_TEXT_COLUMNS = tuple(
    name for name, data_type in WEATHER_COLUMNS.items() if data_type == TEXT
)
LOCATION_KEY = ("country", "location_name")
READING_KEY = (*LOCATION_KEY, "last_updated")

# CSV header names of the air quality columns.
AIR_QUALITY_HEADERS = {
    "aq_co": "air_quality_Carbon_Monoxide",
    "aq_o3": "air_quality_Ozone",
    "aq_no2": "air_quality_Nitrogen_dioxide",
    "aq_so2": "air_quality_Sulphur_dioxide",
    "aq_pm2_5": "air_quality_PM2.5",
    "aq_pm10": "air_quality_PM10",
    "aq_us_epa_index": "air_quality_us-epa-index",
    "aq_gb_defra_index": "air_quality_gb-defra-index",
}

# Weather columns that are renamed in the feature table.
FEATURE_RENAMES = {"last_updated": "datetime", "cloud": "cloud_cover"}
LAG_COLUMNS = ("wind_kph", "uv_index", "cloud_cover", "temperature_celsius")
ROLLING_COLUMNS = ("wind_kph", "temperature_celsius")

# Features excluded from the predictors because they leak a label.
LEAKAGE_COLUMNS = (
    "wind_kph",
    "uv_index",
    "cloud_cover",
    "country_daily_mean_wind",
    "wind_kph_roll_mean_3d",
    "wind_kph_roll_std_3d",
)

_DERIVED_COLUMNS = (
    *LABELS,
    "country_daily_mean_temp",
    "country_daily_mean_wind",
    *(
        f"{unit}_{component}"
        for unit in ("hour", "day")
        for component in ("sin", "cos")
    ),
    *(f"{name}_lag_{lag}d" for name in LAG_COLUMNS for lag in (1, 2)),
    *(
        f"{name}_roll_{statistic}_3d"
        for name in ROLLING_COLUMNS
        for statistic in ("mean", "std")
    ),
)
FEATURE_COLUMNS = {
    **{
        FEATURE_RENAMES.get(name, name): data_type
        for name, data_type in WEATHER_COLUMNS.items()
    },
    **dict.fromkeys(_DERIVED_COLUMNS, NUMBER),
}
PREDICTOR_COLUMNS = {
    name: data_type
    for name, data_type in FEATURE_COLUMNS.items()
    if name not in (*LABELS, *LEAKAGE_COLUMNS)
}


def csv_header(column: str) -> str:
    """Return the CSV header name for a column."""
    return AIR_QUALITY_HEADERS.get(column, column)


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as ``<name>.parquet`` or ``<name>.csv``, either a file or a folder.

    ``other_names`` are aliases for the table name, and ``other_ids`` are aliases for its ID (the first column).
    They allow one job to read another job's output.
    """

    name: str
    columns: dict[str, DataType]
    other_names: tuple[str, ...] = ()
    other_ids: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    def stored_id(self, stored_columns: Sequence[str]) -> str | None:
        """Return the ID column or alias found in ``stored_columns``, or ``None`` if there is none."""
        return next(
            (
                name
                for name in (self.id_column, *self.other_ids)
                if name in stored_columns
            ),
            None,
        )

    def only(self, *column_names: str) -> "Table":
        """Return a copy of the table definition with only the given columns."""
        return replace(
            self, columns={name: self.columns[name] for name in column_names}
        )


WEATHER_CLEAN = Table("weather_clean", {"feed_id": ID, **WEATHER_COLUMNS})
WEATHER_OBS = Table(
    "weather_obs",
    {"obs_id": ID, **WEATHER_COLUMNS},
    (WEATHER_CLEAN.name,),
    ("feed_id",),
)
WEATHER_FEED = Table(
    "weather_feed",
    {
        "feed_id": ID,
        "received_at": TIME,
        **WEATHER_COLUMNS,
        "last_updated": TEXT,
        **{conversion.column: NUMBER for conversion in IMPERIAL_CONVERSIONS.values()},
    },
)
WEATHER_FEATURES = Table("weather_features", {"obs_id": ID, **FEATURE_COLUMNS})
CSV_LINES = Table("csv_lines", {"file_id": ID, "line_no": ID, "line_text": TEXT})
MEASURE_LIMITS = Table(
    "measure_limits",
    {"column_name": TEXT, "unit_name": TEXT, "min_valid": NUMBER, "max_valid": NUMBER},
)
X_TRAIN = Table("x_train", {"row_id": ID, **PREDICTOR_COLUMNS}, other_ids=("obs_id",))
X_TEST = replace(X_TRAIN, name="x_test")
Y_TRAIN = Table(
    "y_train", {"row_id": ID, **dict.fromkeys(LABELS, NUMBER)}, other_ids=("obs_id",)
)
Y_TEST = replace(Y_TRAIN, name="y_test")
PREDICTION_LOG = Table(
    "prediction_log",
    {
        "prediction_id": ID,
        "model_name": TEXT,
        "obs_id": ID,
        "datetime": TIME,
        "predicted_wind_power_proxy": NUMBER,
        "predicted_solar_power_proxy": NUMBER,
    },
)
METRICS_FILES = Table(
    "metrics_files",
    {"metrics_id": ID, "experiment_id": ID, "written_at": TIME, "body": TEXT},
)
