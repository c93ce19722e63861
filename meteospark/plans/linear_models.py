"""Jobs that fit, apply and evaluate least-squares linear models on the numeric predictors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteospark.execution import (
    map_concurrently,
    materialize,
    run_concurrently,
    create_small_dataframe,
)
from meteospark.functions.power import LABELS, TARGETS, TRANSFORMS, LabelTransform
from meteospark.functions.values import null_count
from meteospark.models.families import prediction_metrics, prediction_table
from meteospark.models.linear import REDUNDANT_FEATURES, LinearModel
from meteospark.models.storage import load_model, save_model
from meteospark.models.tree_shap import summarize_shap
from meteospark.operators import features, scoring
from meteospark.operators.folds import Fold, cut_expanding
from meteospark.operators.ordering import POSITION, number_rows
from meteospark.operators.quantiles import stack_non_null_values, with_column_name
from meteospark.plans.cleaning import clean_weather
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import (
    MEASURE_LIMITS,
    NUMBER,
    PREDICTOR_COLUMNS,
    WEATHER_FEED,
    WEATHER_OBS,
    X_TEST,
    X_TRAIN,
    Y_TRAIN,
)
from meteospark.sources.shared_split import (
    SharedSplit,
    read_split_tables,
    read_training_rows,
    text_predictors,
)
from meteospark.sources.tables import find_tables, read_table

_PREDICTORS = [
    name
    for name, dtype in PREDICTOR_COLUMNS.items()
    if dtype == NUMBER and name not in REDUNDANT_FEATURES
]


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients for wind speed and solar potential per standard deviation of each predictor."""
    return LinearModel.fit(read_training_rows(spark, data_dir)).coefficients(spark)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score ``x_test`` with the models saved in ``model_dir`` by any job, and write ``predictions``.

    If ``model_dir`` is omitted, linear models are first trained and saved as ``model`` in the output
    folder. In both cases, scoring uses only the models loaded from storage.
    """
    find_tables(
        spark, data_dir, *([X_TEST] if model_dir else [X_TRAIN, Y_TRAIN, X_TEST])
    )
    output = OutputFolder.for_job(spark, out_dir, "score_with_saved_model")
    if model_dir is None:
        model_dir = output.path("model")
        save_model(
            spark, LinearModel.fit(read_training_rows(spark, data_dir)), model_dir
        )
    [test] = read_split_tables(spark, data_dir, X_TEST)
    scored = load_model(spark, model_dir).predict(test)
    prediction_cols = [
        target.predicted for target in TARGETS if target.predicted in scored.columns
    ]
    return output.write_table(
        "predictions", scored.select("row_id", "datetime", *prediction_cols)
    )


def score_new_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict wind and solar potential for each raw feed reading, using the archive as history for lag features.

    The cleaned feed and its rejected messages are written to the ``clean`` subfolder. If ``model_dir`` is omitted,
    linear models are first trained on the archive's feature table and saved as ``model``. ``predictions`` is
    overwritten on every run, and ``filled_predictors`` counts the predictors imputed with their training median.
    """
    find_tables(spark, data_dir, WEATHER_OBS, WEATHER_FEED, MEASURE_LIMITS)
    archive = read_table(spark, data_dir, WEATHER_OBS)
    output = OutputFolder.for_job(spark, out_dir, "score_new_readings")

    def train_and_save() -> str:
        train = materialize(
            features.build_feature_table(archive).select(*_PREDICTORS, *LABELS)
        )
        save_model(spark, LinearModel.fit(train), output.path("model"))
        return output.path("model")

    model_path, features_df = run_concurrently(
        spark,
        lambda: model_dir or train_and_save(),
        lambda: features.build_feed_features(
            archive, clean_weather(spark, data_dir, output.path("clean"))
        ),
    )
    scored = load_model(spark, model_path).predict(
        features_df.withColumn("filled_predictors", null_count(_PREDICTORS))
    )
    columns = [
        "feed_id",
        "country",
        "location_name",
        "datetime",
        "filled_predictors",
        *(t.predicted for t in TARGETS),
    ]
    return output.write_table("predictions", scored.select(columns))


def compare_target_transforms(
    spark: SparkSession,
    data_dir: str,
    *,
    transforms: Sequence[LabelTransform] = TRANSFORMS,
) -> DataFrame:
    """Fit linear models for each label transform, and flag the transform with the lowest test RMSE per target.

    Uses the split's numeric and boolean predictors plus rain and daytime flags. All models are
    fitted in a single scan of the training set and scored in a single scan of the test set.
    """
    split = SharedSplit.read(spark, data_dir)
    train, test = (
        features.with_weather_flags(subset.paired())
        for subset in (split.train, split.test)
    )
    models = LinearModel.fit_each(
        train, [dict.fromkeys(TARGETS, transform) for transform in transforms]
    )
    prediction_structs = {
        f"_outcome_{index}_{target.name}": F.struct(
            F.lit(target.name).alias("target"),
            F.lit(model.transforms[target.name].name).alias("transform_name"),
            F.col(target.label).alias("actual"),
            model.potential(target, model.output(target)).alias("predicted"),
        )
        for index, model in enumerate(models)
        for target in TARGETS
    }
    scored = test.withColumns(prediction_structs).select(
        F.inline(F.array(*prediction_structs))
    )
    metrics = scoring.compute_error_metrics(scored, ["target", "transform_name"])
    rank = F.row_number().over(
        Window.partitionBy("target").orderBy("rmse", "transform_name")
    )
    return metrics.withColumnRenamed("scored_rows", "testing_rows").withColumn(
        "is_best", rank == 1
    )


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear models on three expanding-window folds, each validated on the next 25% of rows.

    Errors that increase across folds indicate model drift.
    """
    train = read_training_rows(spark, data_dir)
    numbered, row_count = number_rows(
        materialize(train.drop(*text_predictors(train))), ["datetime", "row_id"]
    )

    def evaluate_fold(fold: Fold) -> list[tuple]:
        model = LinearModel.fit(numbered.filter(fold.trains).drop(POSITION))
        metrics = prediction_metrics(
            prediction_table(model, numbered.filter(fold.validates))
        )
        return [
            (
                fold.number,
                m.target,
                fold.training_rows,
                m.scored_rows,
                m.mae,
                m.rmse,
                m.r2_score,
            )
            for m in metrics.values()
        ]

    return create_small_dataframe(
        spark,
        (
            row
            for rows in map_concurrently(
                spark, evaluate_fold, cut_expanding(range(row_count))
            )
            for row in rows
        ),
        "fold int, target string, training_rows long, validation_rows long, mae double, rmse double,"
        " r2_score double",
    )


def linear_shap_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each test row's SHAP values to ``shap_values`` and return their averages per target and predictor."""
    find_tables(spark, data_dir, X_TRAIN, Y_TRAIN, X_TEST)
    model = LinearModel.fit(read_training_rows(spark, data_dir))
    [test] = read_split_tables(spark, data_dir, X_TEST)
    output = OutputFolder.for_job(spark, out_dir, "linear_shap_values")
    wide_df = reduce(
        DataFrame.union,
        (
            model.shap_values(test, t).withColumn("target", F.lit(t.name))
            for t in TARGETS
        ),
    )
    long_df = stack_non_null_values(
        output.write_table("shap_values", wide_df), model.predictors, ["target"]
    )
    summary = summarize_shap(
        long_df.withColumnRenamed("value", "shap_value"), ["target", "column_index"]
    )
    return with_column_name(summary, model.predictors).withColumnRenamed(
        "column_name", "feature"
    )
