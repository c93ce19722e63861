"""Data profiling: column statistics, column role detection and daily resampling."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize, create_small_dataframe
from meteospark.functions.times import parse_reading_time, time_column
from meteospark.functions.values import numeric_columns, quoted
from meteospark.operators.quantiles import stack_columns, with_column_name

# Column name substrings that suggest a time column or a categorical column.
TIME_HINTS = ("date", "last_updated", "time")
CATEGORY_HINTS = ("country", "location", "region", "season", "city")

# Maximum number of categories that fit side by side in one chart.
MAX_PLOT_CATEGORIES = 8


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact non-null, null and distinct counts."""
    names_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        names_by_type[dtype].append(name)

    def count_values(dtype: str, names: list[str]) -> DataFrame:
        counts_df = (
            stack_columns(df, names, kind=dtype)
            .groupBy("column_index", "value")
            .count()
        )
        totals_df = counts_df.groupBy("column_index").agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias(
                "present_count"
            ),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
        )
        return with_column_name(totals_df, names)

    counts_df = reduce(
        DataFrame.union,
        (count_values(dtype, names) for dtype, names in names_by_type.items()),
    )
    schema_df = create_small_dataframe(
        df.sparkSession,
        (
            (name, position, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ),
        "column_name string, column_position int, data_type string",
    )
    return schema_df.join(counts_df, "column_name", "left").na.fill(0)


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the null count and null fraction of each column that contains nulls."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    counts_df = df.selectExpr(
        f"array({null_counts_sql}) AS missing", "count(*) AS total"
    )
    stacked_df = counts_df.selectExpr(
        "posexplode(missing) AS (column_index, missing_count)", "total"
    )
    null_stats_df = stacked_df.filter("missing_count > 0").withColumn(
        "missing_share", F.expr("missing_count / total")
    )
    return with_column_name(null_stats_df.drop("total"), df.columns)


@dataclass(frozen=True)
class ColumnRoles:
    numeric_columns: list[str]
    time_column: str | None
    category_column: str | None
    category_count: int

    @property
    def group_box_plots(self) -> bool:
        return (
            self.category_column is not None
            and self.category_count <= MAX_PLOT_CATEGORIES
        )


def detect_roles(df: DataFrame) -> ColumnRoles:
    """Infer column roles from names and data types.

    A string column qualifies as the time column only if all of its non-empty values parse as timestamps.
    """

    def matches_hint(name: str, hints: Sequence[str]) -> bool:
        return any(hint in name.lower() for hint in hints)

    category_column = next(
        (name for name in df.columns if matches_hint(name, CATEGORY_HINTS)), None
    )
    candidate_names, first_timestamp_column = [], None
    for name, dtype in df.dtypes:
        if matches_hint(name, TIME_HINTS) and dtype.startswith("timestamp"):
            first_timestamp_column = name
            break
        if matches_hint(name, TIME_HINTS) and dtype == "string":
            candidate_names.append(name)

    candidate_columns = [F.col(quoted(name)) for name in candidate_names]
    parse_error_aggs = [
        F.count_if((col != "") & parse_reading_time(col).isNull())
        for col in candidate_columns
    ]
    category_count_agg = (
        F.count_distinct(quoted(category_column))
        if category_column
        else F.count(F.lit(None))
    )
    category_count, *error_counts = df.agg(
        category_count_agg, *parse_error_aggs
    ).first()
    time_column = next(
        (name for name, count in zip(candidate_names, error_counts) if count == 0),
        first_timestamp_column,
    )
    return ColumnRoles(
        numeric_columns(df), time_column, category_column, category_count
    )


def resample_daily(
    df: DataFrame, timestamp_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's mean per calendar day. Days without data are included so that charts show the gap."""
    day = time_column(df, timestamp_column).cast("date")
    mean_aggs = (F.expr(f"avg({quoted(name)}) AS {quoted(name)}") for name in columns)
    daily_df = materialize(
        df.filter(day.isNotNull())
        .groupBy(day.alias("obs_date"))
        .agg(F.count("*").alias("readings"), *mean_aggs)
    )
    calendar_df = daily_df.select(
        F.sequence(F.min("obs_date"), F.max("obs_date")).alias("dates")
    )
    calendar_df = calendar_df.select(F.explode("dates").alias("obs_date"))
    return calendar_df.join(daily_df, "obs_date", "left").withColumn(
        "readings", F.coalesce("readings", F.lit(0))
    )
