"""Read and validate the four tables of a train/test split as one dataset."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError
from meteospark.execution import map_concurrently
from meteospark.functions.power import LABELS
from meteospark.functions.values import (
    booleans_as_numbers,
    null_count,
    numeric_columns,
    quoted,
    text_columns,
)
from meteospark.operators.splitting import union_with_split_label
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import X_TEST, X_TRAIN, Y_TEST, Y_TRAIN, Table
from meteospark.sources.tables import find_tables, read_as_stored, require_columns

log = logging.getLogger(__name__)

VALIDATION_CHECKS = (
    "x_unpaired",
    "y_unpaired",
    "x_missing_cells",
    "x_incomplete_rows",
    "y_missing_cells",
    "absent_columns",
)


def read_split_tables(
    spark: SparkSession, data_dir: str, *tables: Table, spread: bool = False
) -> list[DataFrame]:
    """Read split tables with their stored columns, casting booleans to numbers. Raises an error listing any missing tables."""

    def read_split_table(table: Table) -> DataFrame:
        df = read_as_stored(spark, data_dir, table, spread)
        require_columns(df, ["row_id"], table.name)
        return booleans_as_numbers(df)

    find_tables(spark, data_dir, *tables)
    return map_concurrently(spark, read_split_table, tables)


def numeric_predictors(df: DataFrame) -> list[str]:
    return [name for name in numeric_columns(df, booleans=True) if name not in LABELS]


def text_predictors(df: DataFrame) -> list[str]:
    return text_columns(df)


@dataclass(frozen=True)
class SplitSubset:
    """The predictors and labels of the train or test set, with ``row_id`` as the join key."""

    x: DataFrame
    y: DataFrame

    def paired(self) -> DataFrame:
        return self.x.join(self.y.select("row_id", *LABELS), "row_id")

    def _matched(self) -> DataFrame:
        x = self.x.select("row_id", null_count(self.x.columns).alias("x_missing"))
        y = self.y.select("row_id", null_count(self.y.columns).alias("y_missing"))
        return x.join(y, "row_id", "full")

    def unpaired(self) -> DataFrame:
        """Return the IDs found in only one table, with a ``lacks`` column naming the missing side."""
        x = self.x.select("row_id", F.lit(True).alias("in_x"))
        y = self.y.select("row_id", F.lit(True).alias("in_y"))
        missing_side = F.when(F.col("in_x").isNull(), "predictors").when(
            F.col("in_y").isNull(), "labels"
        )
        return (
            x.join(y, "row_id", "full")
            .select("row_id", missing_side.alias("lacks"))
            .filter("lacks IS NOT NULL")
        )

    def check(self, predictors: list[str]) -> DataFrame:
        """Return one row with both tables' row counts and a violation count for each of the ``VALIDATION_CHECKS``."""
        missing_column_count = len(set(predictors) - set(self.x.columns)) + len(
            set(LABELS) - set(self.y.columns)
        )
        x_missing = F.col("x_missing")
        y_missing = F.col("y_missing")
        counts_df = self._matched().agg(
            F.count(x_missing).alias("x_rows"),
            F.count(y_missing).alias("y_rows"),
            F.count_if(y_missing.isNull()).alias("x_unpaired"),
            F.count_if(x_missing.isNull()).alias("y_unpaired"),
            F.coalesce(F.sum(x_missing), F.lit(0)).alias("x_missing_cells"),
            F.count_if(x_missing > 0).alias("x_incomplete_rows"),
            F.coalesce(F.sum(y_missing), F.lit(0)).alias("y_missing_cells"),
            F.lit(missing_column_count).cast("long").alias("absent_columns"),
        )
        return counts_df.withColumn(
            "passed", F.expr(f"x_rows > 0 AND {' + '.join(VALIDATION_CHECKS)} = 0")
        )


@dataclass(frozen=True)
class SharedSplit:
    """The split used to train and evaluate all models, so that their results are comparable."""

    train: SplitSubset
    test: SplitSubset

    @classmethod
    def read_unchecked(
        cls, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> "SharedSplit":
        tables = (X_TRAIN, Y_TRAIN, X_TEST, Y_TEST)
        x_train, y_train, x_test, y_test = read_split_tables(
            spark, data_dir, *tables, spread=spread
        )
        return cls(SplitSubset(x_train, y_train), SplitSubset(x_test, y_test))

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> "SharedSplit":
        """Read the split. Raises if a table or target is missing, or if the test set lacks a training predictor."""
        split = cls.read_unchecked(spark, data_dir, spread)
        require_columns(split.train.y, LABELS, Y_TRAIN.name)
        require_columns(split.test.y, LABELS, Y_TEST.name)
        return cls(
            split.train,
            SplitSubset(
                _align_to_train_columns(split.test.x, split.train.x), split.test.y
            ),
        )

    def report_unpaired(self, output: OutputFolder) -> int:
        """Write the IDs of the unmatched rows dropped by the predictor/label join, and return their count."""
        unmatched_df = union_with_split_label(
            self.train.unpaired(), self.test.unpaired()
        )
        unmatched_count = output.write_table("unpaired_rows", unmatched_df).count()
        if unmatched_count:
            log.warning(
                "%d rows lack a partner and are left out; see %s",
                unmatched_count,
                output.root,
            )
        return unmatched_count

    def check(self) -> DataFrame:
        predictors = self.train.x.columns
        return union_with_split_label(
            self.train.check(predictors), self.test.check(predictors)
        )


def require_checks_passed(checks_df: DataFrame) -> None:
    """Raise a ``DataQualityError`` listing the failed checks unless both rows of ``SharedSplit.check`` passed."""
    failures = []
    for row in checks_df.collect():
        failures += [f"{row.split}: x_rows = 0"] if row.x_rows == 0 else []
        failures += [
            f"{row.split}: {check} = {row[check]}"
            for check in VALIDATION_CHECKS
            if row[check]
        ]
    if failures:
        raise DataQualityError(f"The split fails its checks: {'; '.join(failures)}")


def _align_to_train_columns(x_test: DataFrame, x_train: DataFrame) -> DataFrame:
    require_columns(x_test, x_train.columns, X_TEST.name)
    return x_test.selectExpr(*map(quoted, x_train.columns))


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the training set, with predictors joined to labels."""
    train = SplitSubset(*read_split_tables(spark, data_dir, X_TRAIN, Y_TRAIN))
    require_columns(train.y, LABELS, Y_TRAIN.name)
    return train.paired()


def read_predictors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the train and test predictors, aligning the test columns to the training columns."""
    x_train, x_test = read_split_tables(spark, data_dir, X_TRAIN, X_TEST)
    return x_train, _align_to_train_columns(x_test, x_train)
