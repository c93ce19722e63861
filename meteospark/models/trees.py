"""Regression trees, random forests and gradient-boosted trees, saved and applied as Spark ML models.

The settings classes hold all of a model's hyperparameters. Their positional fields are the ones tuned by
hyperparameter search. ``max_bins``, the maximum number of bins per predictor when finding splits, is the same for
all candidates of a model family.
"""

import math
import threading
import time
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import ClassVar

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError
from meteospark.execution import materialize, get_checkpoint_dir, create_small_dataframe
from meteospark.functions.power import LABELS, TARGETS, Target
from meteospark.functions.values import fill_missing_sql, quoted
from meteospark.models.binned_rows import STORAGE_LEVEL, BinnedRows, to_binned_blocks
from meteospark.models.tree_export import Regressor, build_regressor, build_node_table
from meteospark.models.tree_growth import DistributedTrees, boost_trees, grow_trees
from meteospark.models.tree_nodes import Block, GrowthParams, outputs
from meteospark.operators.imputation import FillValues, learn_fill_values
from meteospark.sources.files import join_path
from meteospark.sources.shared_split import numeric_predictors
from meteospark.sources.tables import require_columns

SEED = 42
MAX_TREE_DEPTH = 30
TOP_FEATURES = 10

_MIN_PARTITION_ROWS = 4_000
_MAX_PARTITION_ROWS = 1_000_000

_IMPUTED_PREFIX = "_filled_"

# Label order in binned rows, as (target, whether the cube-root transform is applied).
_SCALES = [
    *((target, False) for target in TARGETS),
    *((target, True) for target in TARGETS if target.cubic),
]


@dataclass(frozen=True)
class TreeSettings:
    """Regression tree hyperparameters. A depth of ``MAX_TREE_DEPTH``, Spark's maximum, means unlimited."""

    max_depth: int = 10
    min_samples_leaf: int = 10
    max_bins: int = field(default=64, kw_only=True)

    family: ClassVar[str] = "tree"
    flattens: ClassVar[bool] = False
    clips: ClassVar[bool] = True
    kind: ClassVar[type] = DecisionTreeRegressionModel

    def tree_weights(self) -> list[float]:
        return [1.0]

    def own_params(self) -> dict:
        return {}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    The wind target is cube-root transformed for training. ``max_features`` is a Spark ML feature subset strategy.
    """

    n_estimators: int = 30
    max_depth: int = 10
    min_samples_leaf: int = 4
    max_features: str = "sqrt"
    max_bins: int = field(default=32, kw_only=True)

    family: ClassVar[str] = "forest"
    flattens: ClassVar[bool] = True
    clips: ClassVar[bool] = True
    kind: ClassVar[type] = RandomForestRegressionModel

    def tree_weights(self) -> list[float]:
        return [1 / self.n_estimators for _ in range(self.n_estimators)]

    def own_params(self) -> dict:
        return {
            "numTrees": self.n_estimators,
            "featureSubsetStrategy": self.max_features,
        }

    def features_per_split(self, num_features: int) -> int:
        strategy = self.max_features.lower()
        subset_sizes = {
            "all": num_features,
            "sqrt": math.sqrt(num_features),
            "log2": max(1, math.log2(num_features)),
            "onethird": num_features / 3,
        }
        subset_sizes["auto"] = subset_sizes[
            "all" if self.n_estimators == 1 else "onethird"
        ]
        if strategy in subset_sizes:
            return math.ceil(subset_sizes[strategy])
        return (
            min(num_features, int(strategy))
            if strategy.isdigit()
            else math.ceil(float(strategy) * num_features)
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters (squared error). Boosting starts from a full-weight tree, not the mean."""

    learning_rate: float = 0.1
    max_depth: int = 3
    n_estimators: int = 100
    min_samples_leaf: int = field(default=1, kw_only=True)
    max_bins: int = field(default=64, kw_only=True)

    family: ClassVar[str] = "boosted"
    flattens: ClassVar[bool] = False
    clips: ClassVar[bool] = False
    kind: ClassVar[type] = GBTRegressionModel

    def tree_weights(self) -> list[float]:
        return [
            self.learning_rate if index else 1.0 for index in range(self.n_estimators)
        ]

    def own_params(self) -> dict:
        # Spark ML applies the step size to twice the residual.
        return {"maxIter": self.n_estimators, "stepSize": self.learning_rate / 2}


Settings = TreeSettings | ForestSettings | BoostingSettings
FitSpec = tuple[Target, Settings]
SETTINGS_BY_FAMILY = {
    settings_cls.family: settings_cls
    for settings_cls in (BoostingSettings, ForestSettings, TreeSettings)
}


def get_tuned_params(settings: Settings) -> dict[str, int | float | str]:
    return {
        param.name: getattr(settings, param.name)
        for param in fields(settings)
        if not param.kw_only
    }


def group_compatible_fits(specs: Iterable[FitSpec]) -> list[list[FitSpec]]:
    """Group fits that can share passes over the data: boosted models with the same ``max_bins``."""
    groups = defaultdict(list)
    for target, settings in specs:
        key = (
            settings.max_bins
            if isinstance(settings, BoostingSettings)
            else (target, settings)
        )
        groups[key].append((target, settings))
    return list(groups.values())


def partition_training_data(
    df: DataFrame, row_count: int, num_folds: int = 1
) -> DataFrame:
    """Select the ids, numeric predictors and labels, and repartition evenly. Partitioning does not affect the models.

    Each tree level with large nodes runs one job over all partitions, so the partition count grows with the square
    root of ``row_count`` up to one per core, and beyond that only when partitions are full. Every partition sends its
    own histograms, so the cores are divided among the ``num_folds`` folds that are fitted concurrently.
    """
    cores = max(
        2, math.ceil(df.sparkSession.sparkContext.defaultParallelism / num_folds)
    )
    max_partitions = cores * math.ceil(row_count / _MAX_PARTITION_ROWS / cores)
    num_partitions = math.ceil(
        max(
            min(math.sqrt(row_count / _MIN_PARTITION_ROWS), max_partitions),
            row_count / _MAX_PARTITION_ROWS,
        )
    )
    numeric_df = df.selectExpr("row_id", *map(quoted, numeric_predictors(df)), *LABELS)
    return numeric_df.repartition(num_partitions, F.xxhash64("row_id"))


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors and labels with fixed partitioning. Missing values are imputed with the training medians."""

    vectors: DataFrame
    row_count: int
    predictors: list[str]
    preparation: PipelineModel
    _binned: dict[int, BinnedRows] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        row_count = df.count()
        if row_count == 0:
            raise DataQualityError("There are no rows to train on.")
        return cls.of_stored(
            materialize(partition_training_data(df, row_count)), row_count
        )

    @classmethod
    def of_stored(cls, df: DataFrame, row_count: int) -> "TrainingSet":
        """Build a training set from materialized ``partition_training_data`` output, optionally filtered.

        The data is not materialized again.
        """
        predictors = numeric_predictors(df)
        preprocessor = _build_preprocessing_pipeline(
            predictors, learn_fill_values(df, predictors)
        )
        return cls(
            preprocessor.transform(df).select("row_id", "features", *LABELS),
            row_count,
            predictors,
            preprocessor,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add ``features`` to another DataFrame using this training set's preprocessing."""
        return self.preparation.transform(df)

    def binned(self, max_bins: int) -> BinnedRows:
        """Return the binned rows, cached per ``max_bins`` and reused across fits."""
        with self._lock:
            if max_bins not in self._binned:
                labels = [
                    target.flattened() if use_cube_root else F.col(target.label)
                    for target, use_cube_root in _SCALES
                ]
                self._binned[max_bins] = BinnedRows.of(
                    self.vectors, self.row_count, max_bins, labels
                )
            return self._binned[max_bins]

    def fit(self, target: Target, settings: Settings) -> "TreeModel":
        if isinstance(settings, BoostingSettings):
            return self.fit_together([(target, settings)])[0]
        start_time = time.perf_counter()
        growth_params = [self._rule(target, settings)]
        if isinstance(settings, ForestSettings):
            growth_params = [
                replace(growth_params[0], seed=SEED + index)
                for index in range(settings.n_estimators)
            ]
        trees = grow_trees(self.binned(settings.max_bins), growth_params)
        if trees.branches is not None:
            trees.branches.persist(STORAGE_LEVEL).count()
        return self._model(target, settings, trees, time.perf_counter() - start_time)

    def fit_together(self, specs: Sequence[FitSpec]) -> list["TreeModel"]:
        """Fit one group from ``group_compatible_fits``. Each model reports the whole group's training time."""
        if not isinstance(specs[0][1], BoostingSettings):
            return [self.fit(*spec) for spec in specs]
        start_time = time.perf_counter()
        get_checkpoint_dir(self.vectors.sparkSession)
        growth_params = [self._rule(*spec) for spec in specs]
        weights = [settings.tree_weights() for _, settings in specs]
        ensembles = boost_trees(
            self.binned(specs[0][1].max_bins), growth_params, weights
        )
        return [
            self._model(*spec, trees, time.perf_counter() - start_time)
            for spec, trees in zip(specs, ensembles)
        ]

    def _rule(self, target: Target, settings: Settings) -> GrowthParams:
        label_index = _SCALES.index((target, settings.flattens and target.cubic))
        num_features = len(self.predictors)
        subset_size = (
            settings.features_per_split(num_features)
            if isinstance(settings, ForestSettings)
            else num_features
        )
        max_depth = settings.max_depth
        min_leaf = settings.min_samples_leaf
        max_bins = settings.max_bins
        weights_valid = (weights := settings.tree_weights()) and all(
            0 < weight <= 2 for weight in weights
        )
        if not (
            0 <= max_depth <= MAX_TREE_DEPTH
            and min_leaf >= 1
            and max_bins >= 2
            and 0 < subset_size <= num_features
            and weights_valid
        ):
            raise ValueError(
                f"No model can be fitted on {num_features} predictors with {settings}"
            )
        return GrowthParams(
            label_index,
            self.binned(max_bins).unit(label_index),
            max_depth,
            min_leaf,
            max_bins,
            num_features,
            subset_size,
        )

    def _model(
        self,
        target: Target,
        settings: Settings,
        trees: DistributedTrees,
        seconds: float,
    ) -> "TreeModel":
        growth_params = self._rule(target, settings)
        binned_rows = self.binned(settings.max_bins)
        bounds = (
            (-math.inf, math.inf)
            if isinstance(settings, BoostingSettings)
            else binned_rows.extents[growth_params.label, :2]
        )
        fitted = FittedTrees(
            self.vectors.sparkSession,
            settings,
            growth_params,
            binned_rows.borders,
            tuple(bounds),
            trees,
        )
        return TreeModel(
            target, settings, self.predictors, self.preparation, fitted, seconds
        )


@dataclass(eq=False)
class FittedTrees:
    """Fitted trees in their internal format.

    Hyperparameter search scores this format directly; only selected models are converted to Spark ML regressors.
    Node predictions are clipped to ``span``, because rounding could otherwise push a mean outside that range.
    """

    spark: SparkSession
    settings: Settings
    rule: GrowthParams
    borders: list[np.ndarray]
    span: tuple[float, float]
    grown: DistributedTrees
    _regressor: Regressor | None = field(default=None, init=False)
    _lock: threading.Lock = field(default_factory=threading.Lock, init=False)

    def regressor(self) -> Regressor:
        with self._lock:
            if self._regressor is None:
                self._regressor = self._exported()
            return self._regressor

    def _exported(self) -> Regressor:
        growth_params = self.rule
        settings = self.settings
        trees = []
        weights = []
        for index, (tree, weight) in enumerate(
            zip(self.grown.trees(), settings.tree_weights())
        ):
            # Spark ML stores boosting rounds after the first as fits to twice the residual at half the weight.
            # This scaling also applies to feature importances.
            scale = 2 if index and isinstance(settings, BoostingSettings) else 1
            tree["gain"] *= scale**2
            trees.append(
                build_node_table(
                    tree,
                    scale * growth_params.means(tree).clip(*self.span),
                    self.borders,
                )
            )
            weights.append(weight / scale)
        ml_params = {
            "maxDepth": growth_params.max_depth,
            "minInstancesPerNode": growth_params.min_leaf,
            "maxBins": growth_params.bins,
            "seed": SEED,
        }
        return build_regressor(
            self.spark,
            settings.kind,
            ml_params | settings.own_params(),
            growth_params.width,
            trees,
            weights,
        )

    def outputs(self, blocks: RDD, candidates: Sequence[Settings]) -> RDD:
        """Return the label arrays and one prediction array per candidate.

        Each candidate must match this model's settings, apart from a lower depth or fewer rounds.
        """
        growth_params = self.rule
        weights = self.settings.tree_weights()
        if isinstance(self.settings, TreeSettings):
            return self.grown.outputs_by_depth(
                growth_params, blocks, [candidate.max_depth for candidate in candidates]
            )
        broadcast_trees = blocks.context.broadcast(self.grown.trees())
        tree_counts = [candidate.n_estimators for candidate in candidates]

        def score_block(block: Block) -> list[np.ndarray]:
            total, staged_predictions = 0.0, {}
            for num_trees, (weight, tree) in enumerate(
                zip(weights, broadcast_trees.value), start=1
            ):
                total = total + weight * outputs(growth_params, tree, block["bins"])
                if num_trees in tree_counts:
                    staged_predictions[num_trees] = total
            return [*block["labels"], *map(staged_predictions.get, tree_counts)]

        return blocks.map(score_block)


def _build_preprocessing_pipeline(
    predictors: Sequence[str], fill_values: FillValues
) -> PipelineModel:
    input_cols = [_IMPUTED_PREFIX + name for name in predictors]
    impute_sql = ", ".join(
        f"{fill_missing_sql(name, fill_values.get(name, 0.0))} AS {alias}"
        for name, alias in zip(predictors, input_cols)
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ]
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree, forest or boosted model for one target, with its preprocessing."""

    target: Target
    settings: Settings
    predictors: list[str]
    preparation: PipelineModel
    fitted: FittedTrees | Regressor
    seconds: float | None = None

    @property
    def regressor(self) -> Regressor:
        return (
            self.fitted.regressor()
            if isinstance(self.fitted, FittedTrees)
            else self.fitted
        )

    @classmethod
    def load(cls, model_dir: str, target: Target, settings: Settings) -> "TreeModel":
        imputer, assembler, regressor, _ = PipelineModel.load(
            join_path(model_dir, target.name)
        ).stages
        predictors = [
            name.removeprefix(_IMPUTED_PREFIX) for name in assembler.getInputCols()
        ]
        return cls(
            target, settings, predictors, PipelineModel([imputer, assembler]), regressor
        )

    def _on_label_scale(self, prediction_sql: str) -> str:
        return (
            f"pow({prediction_sql}, 3)"
            if self.settings.flattens and self.target.cubic
            else prediction_sql
        )

    def pipeline(self) -> PipelineModel:
        """Build the end-to-end pipeline from predictors to predicted potential. Plain Spark ML can load and apply it."""
        temp_cols = ", ".join(
            [*self.preparation.stages[-1].getInputCols(), "features", "prediction"]
        )
        potential_sql = self._on_label_scale(
            "greatest(prediction, 0D)" if self.settings.clips else "prediction"
        )
        postprocess_sql = f"SELECT * EXCEPT ({temp_cols}), {potential_sql} AS {self.target.predicted} FROM __THIS__"
        return PipelineModel(
            [
                *self.preparation.stages,
                self.regressor,
                SQLTransformer(statement=postprocess_sql),
            ]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted potential. Raise an error listing any missing predictor columns."""
        require_columns(df, self.predictors, "The table to score")
        return self.pipeline().transform(df)

    def predict_prepared(
        self, features_df: DataFrame, candidates: Sequence[Settings]
    ) -> DataFrame:
        """Return the label and each candidate's unclipped prediction for rows that already have ``features``.

        Requires a freshly fitted model. A single tree is not collected to the driver, regardless of its size.
        """
        return self.predict_binned(
            to_binned_blocks(
                features_df, self.fitted.borders, [F.col(self.target.label)]
            ),
            0,
            candidates,
        )

    def predict_binned(
        self, blocks: RDD, label_index: int, candidates: Sequence[Settings]
    ) -> DataFrame:
        """Like ``predict_prepared``, for rows binned with this model's edges. ``label_index`` selects its target's label."""
        target_blocks = blocks.map(
            lambda block: block | {"labels": block["labels"][[label_index]]}
        )
        outputs_rdd = self.fitted.outputs(target_blocks, candidates).map(
            lambda arrays: [values.tolist() for values in arrays]
        )
        prediction_cols = [f"prediction_{index}" for index in range(len(candidates))]
        schema = ", ".join(
            f"{name} array<double>" for name in ("label", *prediction_cols)
        )
        arrays_df = self.fitted.spark.createDataFrame(
            outputs_rdd, schema, verifySchema=False
        )
        return arrays_df.select(F.inline(F.arrays_zip(*arrays_df.columns))).selectExpr(
            f"nanvl(label, NULL) AS {self.target.label}",
            *(f"{self._on_label_scale(name)} AS {name}" for name in prediction_cols),
        )

    def save(self, model_dir: str) -> None:
        """Save the pipeline in a subdirectory named after the target."""
        self.pipeline().write().overwrite().save(join_path(model_dir, self.target.name))

    def first_rounds(self, num_rounds: int) -> "TreeModel":
        """Return this boosted model truncated to its first ``num_rounds`` rounds, without refitting."""
        java_model = self.regressor._java_obj
        constructor = (
            SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
        )
        truncated = constructor(
            java_model.uid(),
            java_model.trees()[:num_rounds],
            java_model.treeWeights()[:num_rounds],
            java_model.numFeatures(),
        )
        settings = replace(self.settings, n_estimators=num_rounds)
        return replace(self, settings=settings, fitted=GBTRegressionModel(truncated))


def build_importance_table(
    spark: SparkSession, models: Iterable[TreeModel]
) -> DataFrame:
    """Rank each model's predictors by feature importance (share of the total squared error reduction)."""
    rows = []
    for model in models:
        importances = zip(
            model.predictors, model.regressor.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
        rows += [
            (
                model.settings.family,
                model.target.name,
                name,
                importance,
                rank,
                rank <= TOP_FEATURES,
            )
            for rank, (name, importance) in enumerate(ranked, start=1)
        ]
    return create_small_dataframe(
        spark,
        rows,
        "model_name string, target string, feature string, importance double, importance_rank int,"
        " in_top_ten boolean",
    )
