"""Prediction targets: wind and solar power potential."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def wind_power(wind_kph: str = "wind_kph") -> Column:
    """Compute the wind power proxy: power is proportional to the cube of wind speed."""
    return F.pow(wind_kph, 3)


def solar_power(uv_index: str = "uv_index", cloud_percent: str = "cloud") -> Column:
    """Compute the solar power proxy: the UV index scaled by the clear-sky fraction."""
    return F.col(uv_index) * (1 - F.col(cloud_percent) / 100)


@dataclass(frozen=True)
class LabelTransform:
    """A transform applied to labels before training, and its inverse for predictions."""

    name: str
    forward: Callable[[Column], Column]
    inverse: Callable[[Column], Column]


IDENTITY = LabelTransform(
    "identity", lambda label: label, lambda prediction: prediction
)
CUBE_ROOT = LabelTransform("cube_root", F.cbrt, lambda prediction: F.pow(prediction, 3))
ASINH = LabelTransform("asinh", F.asinh, F.sinh)
TRANSFORMS = (IDENTITY, CUBE_ROOT, ASINH)


@dataclass(frozen=True)
class Target:
    """A prediction target. ``cubic`` targets have a long tail that a cube-root transform removes."""

    name: str
    label: str
    cubic: bool

    @property
    def actual(self) -> str:
        return f"actual_{self.label}"

    @property
    def predicted(self) -> str:
        return f"predicted_{self.label}"

    @property
    def transform(self) -> LabelTransform:
        return CUBE_ROOT if self.cubic else IDENTITY

    def flattened(self) -> Column:
        """Return the label column, transformed to remove any long tail."""
        return self.transform.forward(F.col(self.label))


WIND = Target("wind", "wind_power_proxy", cubic=True)
SOLAR = Target("solar", "solar_power_proxy", cubic=False)
TARGETS = (WIND, SOLAR)
LABELS = tuple(target.label for target in TARGETS)


def power_labels(cloud_percent: str = "cloud") -> dict[str, Column]:
    """Return the wind and solar label expressions, keyed by column name."""
    return {
        WIND.label: wind_power(),
        SOLAR.label: solar_power(cloud_percent=cloud_percent),
    }
