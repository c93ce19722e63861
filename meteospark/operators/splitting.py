"""Chronological train/test splits that hold out the latest rows of each group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.times import epoch_micros
from meteospark.functions.values import all_present
from meteospark.operators.lookups import join_lookup
from meteospark.operators.ordering import PRECEDING_WEIGHT, TOTAL_WEIGHT
from meteospark.operators.quantiles import ValueCounts

TRAIN_RATIO = 0.8
TRAIN, TEST = "train", "test"

# Accuracy for percentile_approx: a cutoff's rank error is at most 1/accuracy of its group's row count.
_CUTOFF_ACCURACY = 2_500


def to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio's decimal representation to an exact fraction to avoid rounding errors in row counts."""
    if not 0 < ratio < 1:
        raise ValueError(f"A share must lie between 0 and 1, not at {ratio}.")
    return Fraction(str(ratio))


def compute_chronological_cutoffs(
    df: DataFrame, time_col: str, keys: Sequence[str], train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Compute each group's cutoff (its first test timestamp) and the row count and time range of both splits.

    Rows at the cutoff go to the test set, so a group with a single timestamp has no training rows. Rows
    with a null timestamp or key are ignored.
    """
    ratio = to_exact_fraction(train_ratio)
    timestamps_df = df.filter(all_present(*keys, time_col)).select(
        *keys, F.col(time_col).alias("value")
    )
    cutoff_rank = f"least(greatest({TOTAL_WEIGHT} * {ratio.numerator} div {ratio.denominator}, 1), {TOTAL_WEIGHT} - 1)"
    is_train = F.expr(f"{PRECEDING_WEIGHT} + occurrences <= {cutoff_rank}")
    value = F.col("value")
    grouped = ValueCounts.of(timestamps_df, keys).ranked().groupBy(*keys)
    return grouped.agg(
        F.max(TOTAL_WEIGHT).alias("total_rows"),
        F.min(F.when(~is_train, value)).alias("cutoff_datetime"),
        F.sum(F.when(is_train, F.col("occurrences")).otherwise(0)).alias(
            "training_rows"
        ),
        F.sum(F.when(~is_train, F.col("occurrences"))).alias("testing_rows"),
        F.min(F.when(is_train, value)).alias("training_start"),
        F.max(F.when(is_train, value)).alias("training_end"),
        F.max(value).alias("testing_end"),
    )


def approximate_cutoffs(
    df: DataFrame, time_col: str, keys: Sequence[str], train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Estimate cutoffs with a quantile sketch to avoid a sort. Train and test row counts are exact."""
    valid_df = df.filter(all_present(*keys, time_col)).withColumn(
        "_clock", epoch_micros(F.col(time_col)).cast("double")
    )
    estimates_df = valid_df.groupBy(*keys).agg(
        F.percentile_approx(
            "_clock", float(to_exact_fraction(train_ratio)), _CUTOFF_ACCURACY
        ).alias("_estimate")
    )
    is_train = F.col("_clock") < F.col("_estimate")
    grouped = join_lookup(valid_df, estimates_df, keys, "inner").groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("total_rows"),
        F.min(F.when(~is_train, F.col(time_col))).alias("cutoff_datetime"),
        F.count_if(is_train).alias("training_rows"),
        F.count_if(~is_train).alias("testing_rows"),
    )


def apply_cutoffs(
    df: DataFrame, cutoffs_df: DataFrame, time_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``cutoff_datetime`` and ``split``, dropping rows with a null timestamp or no matching cutoff."""
    joined_df = join_lookup(
        df.filter(all_present(time_col)),
        cutoffs_df.select(*keys, "cutoff_datetime"),
        keys,
        "inner",
    )
    return joined_df.withColumn(
        "split",
        F.when(F.col(time_col) < F.col("cutoff_datetime"), TRAIN).otherwise(TEST),
    )


def split_chronologically(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] = (),
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Split each group at its own cutoff, or use a single global cutoff if ``keys`` is empty."""
    if not keys:
        single_group_df = df.withColumn("_everything", F.lit(0))
        return split_chronologically(
            single_group_df, time_col, ["_everything"], train_ratio
        ).drop("_everything")
    return apply_cutoffs(
        df,
        compute_chronological_cutoffs(df, time_col, keys, train_ratio),
        time_col,
        keys,
    )


def hold_out_latest(df: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets for a single global cutoff, preserving the input columns."""
    split_df = split_chronologically(df, time_col).drop("cutoff_datetime")
    return tuple(
        split_df.filter(F.col("split") == split).drop("split")
        for split in (TRAIN, TEST)
    )


def union_with_split_label(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, labeling each row in a leading ``split`` column."""
    return train_df.select(F.lit(TRAIN).alias("split"), "*").unionByName(
        test_df.select(F.lit(TEST).alias("split"), "*")
    )


def describe_split(
    df: DataFrame, features: Sequence[str], train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Return a one-row summary of the split's row counts, time ranges and overlap.

    ``df`` must have ``split``, ``country`` and ``datetime`` columns. In a per-country split, the train
    and test time ranges can overlap globally, but must not overlap within a country.
    """

    def get_split_time(split: str) -> Column:
        return F.when(F.col("split") == split, F.col("datetime"))

    splits = {"training": TRAIN, "testing": TEST}
    per_country_df = df.groupBy("country").agg(
        *(
            F.count_if(F.col("split") == split).alias(f"{name}_rows")
            for name, split in splits.items()
        ),
        *(
            F.min(get_split_time(split)).alias(f"{name}_start")
            for name, split in splits.items()
        ),
        *(
            F.max(get_split_time(split)).alias(f"{name}_end")
            for name, split in splits.items()
        ),
    )
    has_overlap = F.col("training_end") >= F.col("testing_start")
    summary_df = per_country_df.agg(
        *(
            F.coalesce(F.sum(f"{name}_rows"), F.lit(0)).alias(f"{name}_rows")
            for name in splits
        ),
        *(F.min(f"{name}_start").alias(f"{name}_start") for name in splits),
        *(F.max(f"{name}_end").alias(f"{name}_end") for name in splits),
        F.count_if(F.col("country").isNotNull() & has_overlap).alias(
            "overlapping_countries"
        ),
    )
    total_rows = F.col("training_rows") + F.col("testing_rows")
    return summary_df.select(
        "training_rows",
        "testing_rows",
        F.lit(train_ratio).alias("requested_train_ratio"),
        F.try_divide("training_rows", total_rows).alias("actual_train_ratio"),
        F.try_divide("testing_rows", total_rows).alias("actual_test_ratio"),
        F.lit(len(features)).alias("feature_count"),
        F.lit(list(features)).alias("feature_columns"),
        *(f"{name}_{bound}" for name in splits for bound in ("start", "end")),
        F.coalesce(has_overlap, F.lit(False)).alias("timestamp_overlap"),
        "overlapping_countries",
    )
