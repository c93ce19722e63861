"""Plain pandas and numpy versions of the model jobs, to compare the distributed ones with."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from meteospark.sources.schemas import NUMBER, PREDICTOR_COLUMNS, WEATHER_TEXT_COLUMNS

NUMERIC_PREDICTORS = [
    name for name, kind in PREDICTOR_COLUMNS.items() if kind == NUMBER
]
LINEAR_PREDICTORS = [
    name for name in NUMERIC_PREDICTORS if name != "temperature_celsius_roll_mean_3d"
]
TARGET_NAMES = ("wind", "solar")


def read_pandas_table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def read_labeled_rows(folder: str, side: str) -> pd.DataFrame:
    paired = read_pandas_table(folder, f"x_{side}").merge(
        read_pandas_table(folder, f"y_{side}"), on="row_id"
    )
    return paired.sort_values("row_id", ignore_index=True)


def transform_label(rows: pd.DataFrame, target: str) -> np.ndarray:
    return (
        np.cbrt(rows.wind_power_proxy.to_numpy())
        if target == "wind"
        else rows.solar_power_proxy.to_numpy()
    )


def potential(output: np.ndarray, target: str) -> np.ndarray:
    return np.maximum(output**3 if target == "wind" else output, 0)


def solve_min_norm(x: pd.DataFrame, y: np.ndarray) -> pd.Series:
    """The weights per unit, from the singular values of the standardized rows themselves."""
    varying = x.loc[:, x.nunique() > 1]
    deviations = varying.std(ddof=0)
    weights = np.linalg.lstsq(
        (varying - varying.mean()) / deviations, y - y.mean(), rcond=1e-8
    )[0]
    return (weights / deviations).reindex(x.columns, fill_value=0.0)


@dataclass
class NumericFit:
    train: pd.DataFrame
    target: str

    def filled(self, rows: pd.DataFrame) -> pd.DataFrame:
        medians = self.train[LINEAR_PREDICTORS].dropna(axis=1, how="all").median()
        return rows[LINEAR_PREDICTORS].fillna(medians).fillna(0.0)

    @property
    def weights(self) -> pd.Series:
        return solve_min_norm(
            self.filled(self.train), transform_label(self.train, self.target)
        )

    def effects(self, rows: pd.DataFrame) -> pd.DataFrame:
        return (self.filled(rows) - self.filled(self.train).mean()) * self.weights

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        output = (
            self.effects(rows).sum(axis=1)
            + transform_label(self.train, self.target).mean()
        )
        return potential(output.to_numpy(), self.target)


def encode(train: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The dense matrix of filled numbers and indicators."""
    features = dict(
        rows[NUMERIC_PREDICTORS]
        .fillna(train[NUMERIC_PREDICTORS].dropna(axis=1, how="all").median())
        .fillna(0.0)
        .items()
    )
    for name in WEATHER_TEXT_COLUMNS:
        mode = min(train[name].mode())
        counts, values = train[name].fillna(mode).value_counts(), rows[name].fillna(
            mode
        )
        features |= {
            f"{name}={value}": values == value for value in counts.index[counts >= 20]
        }
        if (counts < 20).any():
            features[f"{name}:rare"] = values.isin(counts.index[counts < 20])
    return pd.DataFrame(features).astype(float)


def select_best_features(train: pd.DataFrame, target: str) -> dict[str, float]:
    x = encode(train, train)
    y = transform_label(train, target)
    r = {
        name: np.corrcoef(column, y)[0, 1] if column.nunique() > 1 else 0.0
        for name, column in x.items()
    }
    scores = {
        name: (len(y) - 2) * value**2 / (1 - value**2) for name, value in r.items()
    }
    ranked = sorted(scores, key=lambda name: (-float(f"{scores[name]:.8e}"), name))
    return {name: scores[name] for name in ranked[: len(ranked) * 3 // 10]}


def f_upper_tail(score: float, freedom: int) -> float:
    """By integrating Student's density, since F with one degree of freedom is the square of t."""
    t = np.linspace(0, math.sqrt(score), 200_001)
    scale = math.exp(
        math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)
    ) / math.sqrt(freedom * math.pi)
    return 1 - 2 * np.trapezoid(scale * (1 + t**2 / freedom) ** (-(freedom + 1) / 2), t)
