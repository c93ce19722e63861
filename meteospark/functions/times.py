"""Timestamp expressions. Readings use local wall-clock time; the session time zone is never applied."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.values import quoted

MICROS_PER_HOUR = 3_600_000_000
HOURS_PER_DAY = 24
DAYS_PER_YEAR = 365.25

_READING_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?\z"


def parse_reading_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH:mm:ss``, returning null for invalid timestamps."""
    return F.when(text.rlike(_READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def time_column(df: DataFrame, name: str) -> Column:
    """Return the named timestamp column, parsing it if it is stored as a string."""
    column = F.col(quoted(name))
    return parse_reading_time(column) if dict(df.dtypes)[name] == "string" else column


def epoch_hours(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, ignoring daylight saving time."""
    return F.unix_date(timestamp.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, ignoring daylight saving time."""
    micros_of_minute = (F.extract(F.lit("SECOND"), timestamp) * 1_000_000).cast("long")
    return (
        epoch_hours(timestamp) * 60 + F.minute(timestamp)
    ) * 60_000_000 + micros_of_minute


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which would apply the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def cyclic_time_features(timestamp: Column) -> dict[str, Column]:
    """Encode hour of day and day of year as sine/cosine pairs, so that 23:00 is adjacent to 00:00."""
    hour_angle = F.hour(timestamp) * math.tau / HOURS_PER_DAY
    day_angle = F.dayofyear(timestamp) * math.tau / DAYS_PER_YEAR
    return {
        "hour_sin": F.sin(hour_angle),
        "hour_cos": F.cos(hour_angle),
        "day_sin": F.sin(day_angle),
        "day_cos": F.cos(day_angle),
    }
