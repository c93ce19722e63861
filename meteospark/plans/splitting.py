"""Jobs that create, load and validate the train/test split, and generate cross-validation folds for tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError, MissingInputError
from meteospark.execution import run_concurrently, create_small_dataframe
from meteospark.functions.power import LABELS, TARGETS
from meteospark.functions.times import time_column
from meteospark.functions.values import null_count, quoted
from meteospark.operators import folds, splitting
from meteospark.operators.correlation import Correlations
from meteospark.operators.ordering import POSITION, number_rows
from meteospark.operators.splitting import TEST, TRAIN, TRAIN_RATIO
from meteospark.plans.features import build_features
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import (
    LEAKAGE_COLUMNS,
    WEATHER_FEATURES,
    WEATHER_OBS,
    X_TEST,
    X_TRAIN,
)
from meteospark.sources.shared_split import (
    SharedSplit,
    numeric_predictors,
    read_split_tables,
    read_training_rows,
    require_checks_passed,
)
from meteospark.sources.tables import (
    find_table_path,
    read_as_stored,
    read_table,
    require_columns,
)

# Minimum absolute correlation with a target at which a predictor is flagged for target leakage.
LEAKAGE_THRESHOLD = 0.9


def _require_no_missing_values(features_df: DataFrame) -> None:
    invalid_time_count, missing_value_count = features_df.agg(
        F.count_if(F.col("datetime").isNull()), F.sum(null_count(features_df.columns))
    ).first()
    if invalid_time_count:
        raise DataQualityError(
            f"The feature table has {invalid_time_count} invalid times."
        )
    if missing_value_count:
        raise DataQualityError(
            f"The feature table has {missing_value_count} missing values."
        )


def write_split(
    features_df: DataFrame,
    output: OutputFolder,
    train_ratio: float = TRAIN_RATIO,
    leakage_columns: Sequence[str] = LEAKAGE_COLUMNS,
) -> DataFrame:
    """Split a feature table chronologically per country and write the four tables the model jobs read.

    Nothing is written if the table has missing values or if the train or test set is empty.
    """
    id_columns = ["obs_id", "country", "location_name", "datetime"]
    require_columns(features_df, [*id_columns, *LABELS], "The feature table")
    features_df = features_df.withColumn(
        "datetime", time_column(features_df, "datetime")
    )
    excluded_columns = [
        name for name in (*LABELS, *leakage_columns) if name in features_df.columns
    ]
    predictors = [
        name
        for name in features_df.columns
        if name not in ("obs_id", *excluded_columns)
    ]

    split_df, _ = run_concurrently(
        output.spark,
        lambda: splitting.split_chronologically(
            features_df, "datetime", ["country"], train_ratio
        ),
        lambda: _require_no_missing_values(features_df),
    )
    summary = splitting.describe_split(split_df, predictors, train_ratio).first()
    tables = {}
    for split_name, row_count in (
        (TRAIN, summary.training_rows),
        (TEST, summary.testing_rows),
    ):
        if row_count == 0:
            raise DataQualityError(f"The {split_name} side of the split is empty.")
        subset_df = split_df.filter(F.col("split") == split_name)
        tables[f"x_{split_name}"] = subset_df.selectExpr(
            "obs_id", *map(quoted, predictors)
        )
        tables[f"y_{split_name}"] = subset_df.select("obs_id", *LABELS)
    output.write_tables(tables)
    output.write_json(
        "split_metadata",
        {
            "split_method": "per_country_chronological",
            **summary.asDict(),
            "target_columns": list(LABELS),
            "leakage_columns_removed": excluded_columns,
        },
    )
    return split_df.select(*id_columns, "cutoff_datetime", "split", *LABELS)


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Hold out each country's latest feature rows (20% by default) and return each row's split assignment.

    Uses ``weather_features`` from the data folder, or builds it from the observations if it is missing.
    Writes ``x_train``, ``y_train``, ``x_test`` and ``y_test`` without the columns that leak a label,
    plus ``split_metadata.json``. The output folder can be passed to any model job as its data folder.
    """
    output = OutputFolder.for_job(spark, out_dir, "split_train_test")
    if find_table_path(spark, data_dir, WEATHER_FEATURES):
        table_without_datetime = WEATHER_FEATURES.only(
            *(name for name in WEATHER_FEATURES.columns if name != "datetime")
        )
        features_df = read_as_stored(spark, data_dir, table_without_datetime)
    elif find_table_path(spark, data_dir, WEATHER_OBS):
        features_df = build_features(spark, data_dir, output.root)
    else:
        raise MissingInputError(
            f"{data_dir} has neither {WEATHER_FEATURES.name} nor {WEATHER_OBS.name}."
        )
    return write_split(features_df, output, train_ratio)


def country_cutoffs(
    spark: SparkSession, data_dir: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Return each country's train/test cutoff and identify countries with no training rows."""
    observations_df = read_table(spark, data_dir, WEATHER_OBS)
    return splitting.compute_chronological_cutoffs(
        observations_df, "last_updated", ["country"], train_ratio
    )


def approx_country_cutoffs(
    spark: SparkSession, data_dir: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Approximate each country's cutoff to within 0.1% of its rows, without sorting."""
    observations_df = read_table(spark, data_dir, WEATHER_OBS)
    return splitting.approximate_cutoffs(
        observations_df, "last_updated", ["country"], train_ratio
    )


def global_time_split(
    spark: SparkSession, data_dir: str, *, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Split all readings at a single cutoff so that train and test do not overlap in time."""
    timestamps_df = read_table(spark, data_dir, WEATHER_OBS).selectExpr(
        "obs_id", "last_updated AS datetime"
    )
    return splitting.split_chronologically(
        timestamps_df, "datetime", train_ratio=train_ratio
    )


def chronological_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a zero-based row number, ordered by time, location and ID with nulls last."""
    df = read_table(spark, data_dir, WEATHER_OBS).selectExpr(
        "obs_id", "last_updated AS datetime", "location_name"
    )
    numbered_df, _ = number_rows(
        df, [F.asc_nulls_last("datetime"), F.asc_nulls_last("location_name"), "obs_id"]
    )
    return numbered_df


def _number_training_ids(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    [x_train] = read_split_tables(spark, data_dir, X_TRAIN)
    return number_rows(x_train.select("row_id"), ["row_id"])


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to unshuffled folds: five for tuning the tree model, two for the boosting model."""
    numbered_df, row_count = _number_training_ids(spark, data_dir)
    return numbered_df.withColumns(
        {
            f"fold_of_{num_folds}": folds.validating_fold(
                folds.cut_contiguous(row_count, num_folds)
            )
            for num_folds in (5, 2)
        }
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the last 20% of the training rows into three expanding-window folds for random forest tuning."""
    numbered_df, row_count = _number_training_ids(spark, data_dir)
    tail_range = folds.tail_positions(row_count)
    memberships_df = folds.fold_memberships(
        numbered_df.filter(folds.at_positions(tail_range)),
        folds.cut_expanding(tail_range),
    )
    return memberships_df.select(
        "fold",
        "row_id",
        (F.col(POSITION) - tail_range.start).alias("tail_position"),
        "fold_role",
    )


def load_shared_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join predictors to labels and union train and test. Unmatched rows are reported in ``unpaired_rows``."""
    split = SharedSplit.read(spark, data_dir)
    split.report_unpaired(OutputFolder.for_job(spark, out_dir, "load_shared_split"))
    return splitting.union_with_split_label(split.train.paired(), split.test.paired())


def validate_shared_split(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check an existing split for unmatched rows, missing values and missing columns.

    If ``strict`` is set, raise a ``DataQualityError`` listing any failed checks.
    """
    checks_df = SharedSplit.read_unchecked(spark, data_dir).check()
    if strict:
        require_checks_passed(checks_df)
    return checks_df


def split_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Describe a handed-over split in one record, also written as ``split_metadata.json``."""
    x_train, x_test = read_split_tables(spark, data_dir, X_TRAIN, X_TEST)
    split_df = splitting.union_with_split_label(
        *(df.select("country", "datetime") for df in (x_train, x_test))
    )
    summary_df = splitting.describe_split(
        split_df, [name for name in x_train.columns if name != "row_id"]
    )
    summary = summary_df.first()
    OutputFolder.for_job(spark, out_dir, "split_metadata").write_json(
        "split_metadata", summary.asDict()
    )
    return create_small_dataframe(spark, [summary], summary_df.schema)


def leakage_screen(
    spark: SparkSession, data_dir: str, *, threshold: float = LEAKAGE_THRESHOLD
) -> DataFrame:
    """Correlate every numeric predictor with both targets and flag likely target leakage.

    The wind target is converted back to a speed, since cubing would mask its correlation with gusts.
    """
    train_df = read_training_rows(spark, data_dir)
    predictors = numeric_predictors(train_df)
    transformed_df = train_df.withColumns(
        {target.label: target.flattened() for target in TARGETS}
    )
    correlations = Correlations(transformed_df, [*predictors, *LABELS])
    results = []
    for target in TARGETS:
        for name in predictors:
            pair_count, r = correlations.of(name, target.label)
            results.append(
                (
                    target.name,
                    name,
                    pair_count,
                    r,
                    r is not None and abs(r) >= threshold,
                )
            )
    return create_small_dataframe(
        spark,
        results,
        "target string, feature string, pair_count long, r double, suspect boolean",
    )
