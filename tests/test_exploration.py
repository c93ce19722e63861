import json
import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from meteospark.errors import SchemaError
from meteospark.operators.correlation import Correlations, scatter_points
from meteospark.operators.distributions import Distributions
from meteospark.operators.profiling import detect_roles
from meteospark.operators.sketches import approximate_summary, estimate_distinct
from meteospark.plans import exploration
from meteospark.sources.output import OutputFolder
from meteospark.sources.schemas import MEASURES, WEATHER_TEXT_COLUMNS
from tests import brute_force
from tests.support import spark_settings


def assert_near_quantile(values: pd.Series, estimate, probability: float) -> None:
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_summary_has_exact_moments_and_quartiles_within_tolerance(
    spark, medium_dir
):
    obs_pdf = brute_force.read_pandas_table(medium_dir, "weather_obs")
    result = exploration.approx_summary_statistics(spark, medium_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(MEASURES)
    for row in result:
        values = obs_pdf[row.column_name].dropna()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean_value, row.std_value) == pytest.approx(
            (values.mean(), values.std())
        )
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_near_quantile(values, estimate, probability)


def test_merged_sketches_stay_within_error_bounds(spark):
    df = spark.range(0, 400_000, numPartitions=64).selectExpr(
        "pow(id * 7919 % 400000, 2) AS x", "id || '' AS text"
    )
    summary = approximate_summary(df, ["x"]).first()
    distinct = estimate_distinct(df, ["text"]).first()
    assert [math.sqrt(q) / 400_000 for q in summary[5:8]] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )
    assert distinct.distinct_estimate == pytest.approx(400_000, rel=0.05)
    with_duplicates = estimate_distinct(df.union(df).coalesce(1), ["text"]).first()
    assert with_duplicates.distinct_estimate == distinct.distinct_estimate


def test_summary_includes_all_null_columns(spark):
    df = spark.createDataFrame([(1.5, None)], "`one.value` double, empty double")
    expected = [("empty", 0, *[None] * 7), ("one.value", 1, 1.5, None, *[1.5] * 5)]
    for summary_df in (
        Distributions(df, df.columns).summary(),
        approximate_summary(df, df.columns),
    ):
        assert sorted(map(tuple, summary_df.collect())) == expected


def test_approx_fences_have_exact_outlier_counts(spark, odd_dir):
    obs_pdf = brute_force.read_pandas_table(odd_dir, "weather_obs")
    groups = (
        obs_pdf.melt("country", list(MEASURES))
        .dropna()
        .groupby(["country", "variable"])
        .value
    )
    result = exploration.approx_outlier_fences(spark, odd_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group((row.country, row.column_name))
        margin = 1.5 * (row.q3 - row.q1)
        assert_near_quantile(values, row.q1, 0.25)
        assert_near_quantile(values, row.q3, 0.75)
        assert (row.value_count, row.fence_low, row.fence_high) == (
            len(values),
            row.q1 - margin,
            row.q3 + margin,
        )
        assert (
            row.outlier_count == (~values.between(row.fence_low, row.fence_high)).sum()
        )


def test_low_cardinality_distinct_counts_are_exact_and_include_empty_string(
    spark, odd_dir
):
    obs_pdf = brute_force.read_pandas_table(odd_dir, "weather_obs")
    text_columns = obs_pdf[list(WEATHER_TEXT_COLUMNS)].items()
    expected = [
        (name, values.count(), values.nunique(), values.nunique() <= 8)
        for name, values in text_columns
    ]
    assert sorted(
        map(tuple, exploration.approx_distinct_counts(spark, odd_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("fixture", ["odd_dir", "medium_dir"])
def test_density_curves_approximate_exact_kde(spark, request, fixture):
    data_dir = request.getfixturevalue(fixture)
    obs_pdf = brute_force.read_pandas_table(data_dir, "weather_obs")
    curves = (
        exploration.density_curves(spark, data_dir)
        .toPandas()
        .sort_values("point_index")
        .groupby("column_name")
    )
    assert set(curves.groups) == {
        name for name in MEASURES if obs_pdf[name].nunique() > 1
    }
    for name, curve in curves:
        values = obs_pdf[name].dropna().to_numpy()
        points = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2)
        exact_density = kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))
        assert_allclose(curve.x, points, atol=1e-9)
        assert_allclose(curve.density, exact_density, atol=0.003 * exact_density.max())


def test_histogram_with_explicit_bin_count_matches_numpy(spark):
    values = np.random.default_rng(1).gamma(2, size=500)
    result = Distributions(
        spark.createDataFrame(pd.DataFrame({"x": values})), ["x"]
    ).histograms(bins=30)
    result = result.toPandas().sort_values("bin_index")
    counts, edges = np.histogram(values, bins=30)
    assert result.value_count.tolist() == counts.tolist()
    assert_allclose([*result.bin_start, result.bin_end.iloc[-1]], edges)


def test_correlation_handles_large_offsets_and_zero_pairwise_variance(spark):
    noise = np.random.default_rng(2).normal(size=(2, 200))
    is_even_row = np.arange(200) % 2 == 0
    pdf = pd.DataFrame(
        {
            "far": 1e9 + noise[0],
            "near": noise[0] + noise[1],
            "half": np.where(is_even_row, noise[1], np.nan),
            "flat_on_half": np.where(is_even_row, 0.1, 1e6 * noise[0]),
            "other_half": np.where(is_even_row, np.nan, noise[1]),
        }
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        correlations = Correlations(
            spark.createDataFrame(pdf).repartition(5), list(pdf)
        )
    assert correlations.of("far", "near") == (
        200,
        pytest.approx(pdf.far.corr(pdf.near), abs=1e-7),
    )
    assert correlations.of("half", "near") == (
        100,
        pytest.approx(pdf.half.corr(pdf.near)),
    )
    assert correlations.of("half", "flat_on_half") == (100, None)
    assert correlations.of("half", "other_half") == (0, None)


def test_scatter_points_are_empty_when_correlation_is_undefined(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert scatter_points(df, Correlations(df, ["a", "b"]).strongest(4)).count() == 0


def test_detects_column_roles_per_table(spark, odd_dir):
    roles = {
        row.table_name: row
        for row in exploration.detect_column_roles(spark, odd_dir).collect()
    }
    country_count = brute_force.read_pandas_table(
        odd_dir, "weather_obs"
    ).country.nunique()
    assert roles["weather_obs"][1:] == (
        list(MEASURES),
        "last_updated",
        "country",
        country_count,
        country_count <= 8,
    )
    assert (
        roles["weather_feed"].time_column,
        len(roles["weather_feed"].numeric_columns),
    ) == (None, 29)
    assert roles["x_train"][1:] == (
        brute_force.NUMERIC_PREDICTORS,
        "datetime",
        "country",
        2,
        True,
    )


def test_time_column_detection_requires_all_non_empty_strings_to_parse(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00", "2024-01-01 10:00"), ("soon", ""), (None, None)],
        "Date_Sent string, end_time string",
    )
    roles = detect_roles(df)
    assert (roles.time_column, roles.category_column, roles.category_count) == (
        "end_time",
        None,
        0,
    )
    assert not roles.group_box_plots


def test_explore_supports_custom_schemas(spark, out):
    df = spark.createDataFrame(
        [
            ("north", "2024-01-01 10:00", 1, 2.0),
            ("north", "2024-01-03 10:00", 2, 1.0),
            ("south", None, 4, 0.5),
        ],
        "region string, time string, `pm2.5` int, `us-index` double",
    )
    exploration.explore(df, "stations", OutputFolder(spark, str(out)))
    row_counts = {
        path.stem: len(pd.read_parquet(path)) for path in out.glob("*.parquet")
    }
    assert row_counts == {
        "summary_statistics": 2,
        "missing_counts": 1,
        "correlation_matrix": 4,
        "top_correlations": 1,
        "scatter_points": 3,
        "histograms": 6,
        "density_curves": 400,
        "box_plots": 2,
        "grouped_box_plots": 4,
        "daily_means": 3,
        "preview": 3,
    }
    assert (
        json.loads((out / "column_roles.json").read_text())["category_column"]
        == "region"
    )
    assert "pm2.5 & us-index: r = -0.93, negative" in (out / "insights.txt").read_text()
    with pytest.raises(SchemaError, match="two numeric columns"):
        exploration.explore(
            df.drop("us-index"), "stations", OutputFolder(spark, str(out))
        )


def test_box_plot_outliers_are_written_with_ids(spark, odd_dir, out):
    box_stats = exploration.box_plot_stats(spark, odd_dir, out).toPandas()
    outliers = pd.read_parquet(out / "box_plot_outliers.parquet")
    obs_pdf = brute_force.read_pandas_table(odd_dir, "weather_obs")
    assert all(
        (outliers.side == side).sum() == box_stats[f"{side}_outliers"].sum()
        for side in ("low", "high")
    )
    assert set(outliers[outliers.column_name == "aq_co"].obs_id) == set(
        obs_pdf[obs_pdf.aq_co == -9999].obs_id
    )
