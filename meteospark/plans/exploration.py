"""Exploratory data analysis jobs for the archive. They return chart data; plotting is left to the caller."""

from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, Row, SparkSession

from meteospark.errors import SchemaError
from meteospark.execution import (
    map_concurrently,
    run_concurrently,
    create_small_dataframe,
)
from meteospark.functions.values import all_present, numeric_columns
from meteospark.operators import profiling
from meteospark.operators.correlation import Correlations, scatter_points
from meteospark.operators.distributions import Distributions
from meteospark.operators.sketches import (
    approximate_fences,
    approximate_summary,
    estimate_distinct,
)
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import (
    MEASURES,
    WEATHER_FEED,
    WEATHER_OBS,
    WEATHER_TEXT_COLUMNS,
    X_TRAIN,
    Table,
)
from meteospark.sources.tables import find_tables, read_as_stored, read_table

LISTED_PAIRS = 20
INSIGHT_PAIRS = 5
SCATTER_PAIRS = 4
PREVIEW_ROWS = 5


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return Distributions(read_table(spark, data_dir, WEATHER_OBS), MEASURES).summary()


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure in a single pass, using approximate quartiles with at most 0.1% rank error."""
    return approximate_summary(
        read_table(spark, data_dir, WEATHER_OBS, spread=True), MEASURES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and exact counts of non-missing, missing and distinct values."""
    return profiling.profile_columns(read_as_stored(spark, data_dir, WEATHER_OBS))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values. Unlike the full profile, this does not shuffle column values."""
    return profiling.missing_counts(read_as_stored(spark, data_dir, WEATHER_OBS))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column and whether its categories fit in one chart."""
    return estimate_distinct(
        read_table(spark, data_dir, WEATHER_OBS), WEATHER_TEXT_COLUMNS
    )


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the numeric, time and grouping columns of the archive, the feed and the training table."""

    def describe_table(table: Table) -> tuple:
        roles = profiling.detect_roles(read_as_stored(spark, data_dir, table))
        return table.name, *astuple(roles), roles.group_box_plots

    tables = (WEATHER_OBS, WEATHER_FEED, X_TRAIN)
    find_tables(spark, data_dir, *tables)
    return create_small_dataframe(
        spark,
        map_concurrently(spark, describe_table, tables),
        "table_name string, numeric_columns array<string>, time_column string, category_column string,"
        " category_count long, group_box_plots boolean",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the measures for a heat map, using pairwise-complete rows."""
    return Correlations(read_table(spark, data_dir, WEATHER_OBS), MEASURES).matrix()


def top_correlations(
    spark: SparkSession, data_dir: str, *, pairs: int = LISTED_PAIRS
) -> DataFrame:
    """List the strongest correlations between measures, with their direction."""
    return Correlations(
        read_table(spark, data_dir, WEATHER_OBS), MEASURES
    ).strongest_table(pairs)


def scatter_top_pairs(
    spark: SparkSession, data_dir: str, *, pairs: int = SCATTER_PAIRS
) -> DataFrame:
    """Return the distinct scatter plot points of the most strongly correlated pairs, weighted by row count."""
    archive = read_table(spark, data_dir, WEATHER_OBS)
    return scatter_points(archive, Correlations(archive, MEASURES).strongest(pairs))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram per measure, choosing the bin count from its sample size and spread."""
    return Distributions(
        read_table(spark, data_dir, WEATHER_OBS), MEASURES
    ).histograms()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's density at 200 points, to overlay on its histogram."""
    return Distributions(
        read_table(spark, data_dir, WEATHER_OBS), MEASURES
    ).density_curves()


def box_plot_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each measure's quartiles, whiskers and outlier counts, and write ``box_plot_outliers``."""
    archive = read_table(spark, data_dir, WEATHER_OBS)
    distributions = Distributions(archive, MEASURES)
    output = OutputFolder.for_job(spark, out_dir, "box_plot_stats")
    output.write_table(
        "box_plot_outliers", distributions.outlying_values(archive, ["obs_id"])
    )
    return distributions.box_plots()


def box_plot_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per country and measure."""
    archive = read_table(spark, data_dir, WEATHER_OBS, spread=True).filter(
        all_present("country")
    )
    return Distributions(archive, MEASURES, ["country"]).box_plots()


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences and counts per country and measure from approximate quartiles."""
    archive = read_table(spark, data_dir, WEATHER_OBS, spread=True).filter(
        all_present("country")
    )
    return approximate_fences(archive, MEASURES, ["country"])


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each measure per calendar day, including days without readings."""
    return profiling.resample_daily(
        read_table(spark, data_dir, WEATHER_OBS), "last_updated", MEASURES
    )


def _format_insights(
    table_name: str, row_count: int, summary: list[Row], pairs: list[Row]
) -> str:
    def format_number(value: float | None) -> str:
        return "n/a" if value is None else f"{value:,.2f}"

    lines = [
        f"{table_name}: {row_count:,} rows, {len(summary)} numeric columns",
        "",
        "Strongest relationships",
    ]
    lines += [
        f"  {p.column_a} & {p.column_b}: r = {format_number(p.r)}, {p.direction}"
        for p in pairs
    ]
    lines += ["", "Mean and standard deviation"]
    lines += [
        f"  {row.column_name}: {format_number(row.mean_value)} ± {format_number(row.std_value)}"
        for row in summary
    ]
    return "\n".join(lines) + "\n"


def explore(df: DataFrame, name: str, output: OutputFolder) -> DataFrame:
    """Write the data for all exploratory charts of a DataFrame and return its key insights.

    Column roles are detected automatically, so no configuration is needed. Grouped box plots require
    a low-cardinality category column, and daily means require a time column.
    """
    spark = df.sparkSession
    numeric_cols = numeric_columns(df)
    if len(numeric_cols) < 2:
        raise SchemaError(
            f"Exploring {name} takes at least two numeric columns; it has {len(numeric_cols)}."
        )
    roles, distributions, correlations, row_count = run_concurrently(
        spark,
        lambda: profiling.detect_roles(df),
        lambda: Distributions(df, numeric_cols),
        lambda: Correlations(df, numeric_cols),
        df.count,
    )
    builders = {
        "density_curves": distributions.density_curves,
        "scatter_points": lambda: scatter_points(
            df, correlations.strongest(SCATTER_PAIRS)
        ),
        "summary_statistics": distributions.summary,
        "histograms": distributions.histograms,
        "box_plots": distributions.box_plots,
        "missing_counts": lambda: profiling.missing_counts(df),
        "correlation_matrix": correlations.matrix,
        "top_correlations": lambda: correlations.strongest_table(LISTED_PAIRS),
        "preview": lambda: df.limit(PREVIEW_ROWS),
    }
    if roles.time_column:
        builders = {
            "daily_means": lambda: profiling.resample_daily(
                df, roles.time_column, numeric_cols
            ),
            **builders,
        }
    if roles.group_box_plots:
        valid_df = df.filter(all_present(roles.category_column))
        builders["grouped_box_plots"] = lambda: Distributions(
            valid_df, numeric_cols, [roles.category_column]
        ).box_plots()
    map_concurrently(
        spark,
        lambda table_name: output.write_table(table_name, builders[table_name]()),
        builders,
    )

    summary = sorted(
        output.read_table("summary_statistics").collect(),
        key=lambda r: numeric_cols.index(r.column_name),
    )
    pairs = correlations.strongest(INSIGHT_PAIRS)
    output.write_json("column_roles", asdict(roles))
    output.write_text("insights.txt", _format_insights(name, row_count, summary, pairs))

    insights = [
        ("rows", name, float(row_count), None),
        ("numeric_columns", name, float(len(numeric_cols)), None),
    ]
    insights += [("mean", row.column_name, row.mean_value, None) for row in summary]
    insights += [("std", row.column_name, row.std_value, None) for row in summary]
    insights += [
        ("correlation", f"{p.column_a} & {p.column_b}", p.r, p.direction) for p in pairs
    ]
    return create_small_dataframe(
        spark,
        insights,
        "statistic string, subject string, figure double, direction string",
    )


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis on the archive: write all chart data and return the key insights."""
    archive = read_as_stored(spark, data_dir, WEATHER_OBS)
    return explore(
        archive, WEATHER_OBS.name, OutputFolder.for_job(spark, out_dir, "eda_report")
    )
