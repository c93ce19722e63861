"""Feature preprocessing jobs. All parameters are fitted on the training set only, to avoid data leakage."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from meteospark.models import categories
from meteospark.models.scaling import Scaling
from meteospark.models.selection import SELECTED_PERCENT, EncodedRows, select_features
from meteospark.operators.imputation import fill_nulls, learn_fill_values
from meteospark.operators.splitting import union_with_split_label
from meteospark.sources.output import OutputFolder
from meteospark.sources.shared_split import (
    numeric_predictors,
    read_predictors,
    read_training_rows,
    text_predictors,
)


def impute_from_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values in both splits with the training set's medians (numeric) and modes (categorical).

    The values are saved to ``fill_values.json`` for use with ``DataFrame.fillna`` on new data.
    """
    train, test = read_predictors(spark, data_dir)
    fill_values = learn_fill_values(
        train, numeric_predictors(train), text_predictors(train)
    )
    OutputFolder.for_job(spark, out_dir, "impute_from_train").write_json(
        "fill_values", fill_values
    )
    return fill_nulls(union_with_split_label(train, test), fill_values)


def scale_from_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric predictors of both splits using training statistics, saved to ``scaling.json``."""
    train, test = read_predictors(spark, data_dir)
    numeric_cols = numeric_predictors(train)
    scaling = Scaling.learn(train, numeric_cols)
    OutputFolder.for_job(spark, out_dir, "scale_from_train").write_json(
        "scaling", asdict(scaling)
    )
    return scaling.apply(
        union_with_split_label(train, test).select("split", "row_id", *numeric_cols)
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``vocabulary``: which categories have their own one-hot column, share one or are unseen in training."""
    train, test = read_predictors(spark, data_dir)
    string_cols = text_predictors(train)
    modes = learn_fill_values(train, [], string_cols)
    vocabulary = categories.vocabulary(
        fill_nulls(train, modes), fill_nulls(test, modes), string_cols
    )
    return OutputFolder.for_job(spark, out_dir, "category_vocabulary").write_table(
        "vocabulary", vocabulary
    )


def sparse_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set as the linear model's sparse design matrix, with one row per nonzero entry."""
    train, test = read_predictors(spark, data_dir)
    numeric_cols = numeric_predictors(train)
    string_cols = text_predictors(train)
    fill_values = learn_fill_values(train, numeric_cols, string_cols)
    train = fill_nulls(train, fill_values)
    test = fill_nulls(test, fill_values)
    scaled = Scaling.learn(train, numeric_cols).apply(test, centre=False)
    return categories.nonzero_features(
        scaled,
        numeric_cols,
        string_cols,
        categories.build_indicator_table(train, string_cols),
    )


def select_features_f_test(
    spark: SparkSession, data_dir: str, *, percent: int = SELECTED_PERCENT
) -> DataFrame:
    """Score each encoded predictor against each target with an F-test and select the top ``percent`` (default 30%)."""
    return select_features(
        EncodedRows.learn(read_training_rows(spark, data_dir)), percent
    ).drop("column_name")
