"""One-hot indicator features for categorical predictors.

Each frequent training category gets its own indicator, the rare categories of a column share one, and
categories unseen in training set none. Cardinality grows with the number of locations, so the
vocabulary is kept as a DataFrame and joined, never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.operators.lookups import join_lookup, is_broadcastable, salted_join
from meteospark.operators.ordering import (
    PRECEDING_WEIGHT,
    TOTAL_WEIGHT,
    with_running_total,
)
from meteospark.operators.quantiles import stack_non_null_values, with_column_name
from meteospark.operators.splitting import TEST, TRAIN, union_with_split_label

MIN_CATEGORY_ROWS = 20
CATEGORY_KEY = ("column_name", "category")


def _aggregate_by_category(
    df: DataFrame,
    categorical_cols: Sequence[str],
    keep_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    grouped = stack_non_null_values(df, categorical_cols, keep_cols, "string").groupBy(
        "column_index", F.col("value").alias("category")
    )
    return with_column_name(grouped.agg(*agg_exprs), categorical_cols)


def build_indicator_table(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    min_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Return the ``train_count``, ``feature`` name and sums of ``sum_cols`` for each training category."""
    sum_exprs = (F.sum(name).alias(name) for name in sum_cols)
    counts_df = _aggregate_by_category(
        train_df,
        categorical_cols,
        sum_cols,
        F.count("*").alias("train_count"),
        *sum_exprs,
    )
    frequent_name = F.concat("column_name", F.lit("="), "category")
    rare_name = F.concat("column_name", F.lit(":rare"))
    return counts_df.withColumn(
        "feature",
        F.when(F.col("train_count") >= min_rows, frequent_name).otherwise(rare_name),
    )


def vocabulary(
    train_df: DataFrame,
    test_df: DataFrame,
    categorical_cols: Sequence[str],
    min_rows: int = MIN_CATEGORY_ROWS,
) -> DataFrame:
    """Return every train or test category with its counts, ``status`` and per-column one-hot index (``slot``)."""
    count_exprs = (
        F.count_if(F.col("split") == split).alias(f"{split}_count")
        for split in (TRAIN, TEST)
    )
    counts_df = materialize(
        _aggregate_by_category(
            union_with_split_label(train_df, test_df),
            categorical_cols,
            ["split"],
            *count_exprs,
        )
    )
    is_frequent = F.col("train_count") >= min_rows
    is_seen = F.col("train_count") > 0
    indexed_df = with_running_total(
        counts_df,
        ["column_name"],
        ["category"],
        is_frequent.cast("int"),
        counts_df.count(),
    )
    return indexed_df.select(
        *counts_df.columns,
        F.when(is_frequent, "frequent")
        .when(is_seen, "rare")
        .otherwise("unseen")
        .alias("status"),
        F.when(is_frequent, F.col(PRECEDING_WEIGHT))
        .when(is_seen, F.col(TOTAL_WEIGHT))
        .cast("int")
        .alias("slot"),
    )


def nonzero_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    indicators_df: DataFrame,
) -> DataFrame:
    """Return a sparse feature matrix in long format: one row per ``row_id`` and ``feature`` with a nonzero value."""
    numeric_df = with_column_name(
        stack_non_null_values(df, numeric_cols, ["row_id"]).filter("value != 0"),
        numeric_cols,
    )
    categorical_df = with_column_name(
        stack_non_null_values(df, categorical_cols, ["row_id"], "string"),
        categorical_cols,
    ).toDF("row_id", *CATEGORY_KEY)
    encoded_df = join_lookup(
        categorical_df,
        indicators_df.select(*CATEGORY_KEY, "feature"),
        CATEGORY_KEY,
        "inner",
    )
    return numeric_df.union(encoded_df.select("row_id", "feature", F.lit(1.0))).toDF(
        "row_id", "feature", "feature_value"
    )


def look_up_categories(
    df: DataFrame, lookup_df: DataFrame, aliases: dict[str, str], value_expr: Column
) -> DataFrame:
    """Left join each categorical column to ``lookup_df`` and add ``value_expr`` under that column's alias.

    If the lookup table is too large to broadcast, each column's entries are sized separately, so only
    high-cardinality columns require a shuffle.
    """
    can_broadcast_all = is_broadcastable(lookup_df)
    for name, alias in aliases.items():
        column_lookup_df = lookup_df.filter(F.col("column_name") == name).select(
            F.col("category").alias(name), value_expr.alias(alias)
        )
        if can_broadcast_all or is_broadcastable(column_lookup_df):
            df = df.join(F.broadcast(column_lookup_df), name, "left")
        else:
            df = salted_join(df, column_lookup_df, [name], "left")
    return df
