"""Imperial-to-metric unit conversions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

KILOMETRES_PER_MILE = 1.609344
MILLIBARS_PER_INCH_OF_MERCURY = 33.8639
MILLIMETRES_PER_INCH = 25.4


@dataclass(frozen=True)
class ImperialConversion:
    """An imperial column reported by some sources, and the SQL template that converts it to metric."""

    column: str
    formula: str

    def converted(self) -> Column:
        return F.expr(self.formula.format(self.column))


_FROM_FAHRENHEIT = "({} - 32) / 1.8"
_FROM_MILES = f"{{}} * {KILOMETRES_PER_MILE}"

IMPERIAL_CONVERSIONS = {
    "temperature_celsius": ImperialConversion(
        "temperature_fahrenheit", _FROM_FAHRENHEIT
    ),
    "feels_like_celsius": ImperialConversion("feels_like_fahrenheit", _FROM_FAHRENHEIT),
    "wind_kph": ImperialConversion("wind_mph", _FROM_MILES),
    "gust_kph": ImperialConversion("gust_mph", _FROM_MILES),
    "pressure_mb": ImperialConversion(
        "pressure_in", f"{{}} * {MILLIBARS_PER_INCH_OF_MERCURY}"
    ),
    "precip_mm": ImperialConversion("precip_in", f"{{}} * {MILLIMETRES_PER_INCH}"),
    "visibility_km": ImperialConversion("visibility_miles", _FROM_MILES),
}


def coalesce_metric_values() -> dict[str, Column]:
    """Return expressions that fill nulls in each metric column with the converted imperial value."""
    return {
        metric: F.coalesce(metric, imperial.converted())
        for metric, imperial in IMPERIAL_CONVERSIONS.items()
    }


def converted_count() -> Column:
    """Count the metric values in each row that must be filled from an imperial column."""
    return F.expr(
        " + ".join(
            f"CAST({metric} IS NULL AND {imperial.column} IS NOT NULL AS INT)"
            for metric, imperial in IMPERIAL_CONVERSIONS.items()
        )
    )
