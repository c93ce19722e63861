"""Least-squares regression on the numeric predictors, fitting both targets in a single scan.

Spark aggregates the rows into a covariance matrix, whose size depends only on the schema, and the normal
equations are solved from it. Unlike Spark ML's solver, this gives the minimum-norm weights when predictors
are collinear, e.g. a country's mean temperature and the temperature at its only station.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.errors import ConfigurationError, DataQualityError
from meteospark.execution import create_small_dataframe
from meteospark.functions.power import TARGETS, TRANSFORMS, Target, LabelTransform
from meteospark.functions.values import double_literal, fill_missing_sql
from meteospark.operators.correlation import compute_pairwise_moments
from meteospark.operators.imputation import FillValues, fill_nulls, learn_fill_values
from meteospark.sources import files
from meteospark.sources.shared_split import numeric_predictors
from meteospark.sources.tables import require_columns

INTERCEPT = "(intercept)"

# The mean of a temperature and its two lags is collinear with them, so it adds nothing to a linear model.
REDUNDANT_FEATURES = ("temperature_celsius_roll_mean_3d",)

# Singular values below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-12
_MODEL_FILE = "linear_model.json"


def with_transformed_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({target.label: target.flattened() for target in TARGETS})


@dataclass(frozen=True)
class Covariances:
    """The row count, means and population covariance matrix of columns with no missing values."""

    columns: list[str]
    rows: int
    means: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Covariances":
        """Compute the statistics for ``columns``. An all-null column is treated as constant."""
        row_count = 0
        means = np.zeros(len(columns))
        matrix = np.zeros((len(columns), len(columns)))
        for pair in compute_pairwise_moments(df, columns).collect():
            row_count, means[pair.a] = pair.pair_count, pair.mean_a
            matrix[pair.a, pair.b] = matrix[pair.b, pair.a] = (
                pair.products / pair.pair_count
            )
        if row_count == 0:
            raise DataQualityError("There are no rows to train on.")
        return cls(list(columns), row_count, means, matrix)

    def mean(self, column: str) -> float:
        return float(self.means[self.columns.index(column)])

    def between(self, col_a: str, col_b: str) -> float:
        return float(self.matrix[self.columns.index(col_a), self.columns.index(col_b)])

    def deviation(self, column: str) -> float:
        return self.between(column, column) ** 0.5

    def regress(self, label_col: str, predictors: Sequence[str]) -> dict[str, float]:
        """Return the least-squares weights, in original units, that have minimum norm on the standardized scale."""
        non_constant_cols = [name for name in predictors if self.deviation(name) > 0]
        indices = [self.columns.index(name) for name in non_constant_cols]
        stddevs = np.sqrt(np.diag(self.matrix)[indices])
        correlations = self.matrix[np.ix_(indices, indices)] / np.outer(
            stddevs, stddevs
        )
        label_covariances = (
            self.matrix[indices, self.columns.index(label_col)] / stddevs
        )
        scaled_weights = np.linalg.lstsq(
            correlations, label_covariances, rcond=_RANK_TOLERANCE
        )[0]
        return dict.fromkeys(predictors, 0.0) | dict(
            zip(non_constant_cols, (scaled_weights / stddevs).tolist())
        )


@dataclass(frozen=True)
class LinearModel:
    """A baseline and weights on the mean-centred predictors, keyed by target name.

    Each target is modelled on its transformed scale. The model stores its imputation values, so it can score
    rows with missing values.
    """

    fill_values: FillValues
    means: dict[str, float]
    deviations: dict[str, float]
    baselines: dict[str, float]
    weights: dict[str, dict[str, float]]
    transforms: dict[str, LabelTransform]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        predictors: Sequence[str] | None = None,
        transform: LabelTransform | None = None,
    ) -> "LinearModel":
        """Fit the model on rows that have both labels.

        ``predictors`` defaults to all non-redundant numeric and boolean predictors. Without a ``transform``,
        the wind label is cube-root transformed and the solar label is left untransformed.
        """
        return cls.fit_each(
            df,
            [{target: transform or target.transform for target in TARGETS}],
            predictors,
        )[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        variants: Sequence[Mapping[Target, LabelTransform]],
        predictors: Sequence[str] | None = None,
    ) -> list["LinearModel"]:
        """Fit one model per target-to-transform mapping in ``variants``, all from the same scan."""
        if predictors is None:
            predictors = [
                name
                for name in numeric_predictors(df)
                if name not in REDUNDANT_FEATURES
            ]
        fill_values = learn_fill_values(df, predictors)
        target_transforms = dict.fromkeys(
            pair for variant in variants for pair in variant.items()
        )
        label_cols = {
            pair: f"_label_{index}" for index, pair in enumerate(target_transforms)
        }
        label_exprs = {
            label_col: transform.forward(F.col(target.label))
            for (target, transform), label_col in label_cols.items()
        }
        stats = Covariances.of(
            fill_nulls(df, fill_values).withColumns(label_exprs),
            [*predictors, *label_exprs],
        )
        return [
            cls(
                fill_values,
                means={name: stats.mean(name) for name in predictors},
                deviations={name: stats.deviation(name) for name in predictors},
                baselines={
                    t.name: stats.mean(label_cols[t, variant[t]]) for t in variant
                },
                weights={
                    t.name: stats.regress(label_cols[t, variant[t]], predictors)
                    for t in variant
                },
                transforms={t.name: variant[t] for t in variant},
            )
            for variant in variants
        ]

    @property
    def predictors(self) -> list[str]:
        return list(self.means)

    @property
    def targets(self) -> list[Target]:
        return [target for target in TARGETS if target.name in self.weights]

    def only(self, target: Target) -> "LinearModel":
        name = target.name
        return replace(
            self,
            baselines={name: self.baselines[name]},
            weights={name: self.weights[name]},
        )

    def _distance(self, name: str) -> str:
        """Return SQL that imputes a predictor's missing values and subtracts its training mean."""
        mean = self.means[name]
        return f"({fill_missing_sql(name, self.fill_values.get(name, mean))} - {double_literal(mean)})"

    def effects(self, target: Target) -> dict[str, Column]:
        """Return each predictor's SHAP value: its contribution relative to the baseline, on the transformed scale."""
        weights = self.weights[target.name]
        return {
            name: F.expr(
                f"{double_literal(weights[name])} * {self._distance(name)}"
                if name in weights
                else "0D"
            )
            for name in self.predictors
        }

    def potential(self, target: Target, raw_prediction: Column) -> Column:
        """Inverse-transform a raw prediction to the label's scale and clip negative values to 0."""
        return F.greatest(
            self.transforms[target.name].inverse(raw_prediction), F.lit(0.0)
        )

    def output(self, target: Target) -> Column:
        """Return the raw prediction on the transformed scale."""
        terms = (
            f"{double_literal(w)} * {self._distance(name)}"
            for name, w in self.weights[target.name].items()
        )
        return F.expr(" + ".join([double_literal(self.baselines[target.name]), *terms]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each target's non-negative predicted potential. Raise an error listing any missing predictor columns."""
        require_columns(df, self.predictors, "The table to score")
        return df.withColumns(
            {t.predicted: self.potential(t, self.output(t)) for t in self.targets}
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and the weights per standard deviation of the uncentred predictors."""
        rows = []
        for target, weights in self.weights.items():
            intercept = self.baselines[target] - sum(
                weight * self.means[name] for name, weight in weights.items()
            )
            scaled_weights = {
                name: weight * self.deviations[name] for name, weight in weights.items()
            }
            rows += [
                (target, name, value, abs(value))
                for name, value in {INTERCEPT: intercept, **scaled_weights}.items()
            ]
        schema = "target string, feature string, coefficient double, absolute_coefficient double"
        return create_small_dataframe(spark, rows, schema)

    def shap_values(self, df: DataFrame, target: Target) -> DataFrame:
        """Return ``row_id``, ``base_value``, ``model_output`` and a SHAP value column named after each predictor."""
        require_columns(df, self.predictors, "The table to explain")
        return df.select(
            "row_id",
            F.lit(self.baselines[target.name]).alias("base_value"),
            self.output(target).alias("model_output"),
            *(
                shap_value.alias(name)
                for name, shap_value in self.effects(target).items()
            ),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        transform_names = {
            target: transform.name for target, transform in self.transforms.items()
        }
        files.write_json(
            spark,
            files.join_path(model_dir, _MODEL_FILE),
            vars(self) | {"transforms": transform_names},
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        known_transforms: Sequence[LabelTransform] = TRANSFORMS,
    ) -> "LinearModel":
        """Load a saved model. Transforms are saved by name, so custom ones must be in ``known_transforms``."""
        model_data = files.read_json(spark, files.join_path(model_dir, _MODEL_FILE))
        transforms_by_name = {t.name: t for t in known_transforms}
        if unknown_names := sorted(
            set(model_data["transforms"].values()) - set(transforms_by_name)
        ):
            raise ConfigurationError(
                f"The model in {model_dir} needs the transforms: {', '.join(unknown_names)}"
            )
        return cls(
            **model_data
            | {
                "transforms": {
                    target: transforms_by_name[name]
                    for target, name in model_data["transforms"].items()
                }
            }
        )
