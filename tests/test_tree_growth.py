"""Check that trees match Spark ML regardless of where splits are computed, and share passes over the data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame

from meteospark.errors import DataQualityError
from meteospark.functions.power import SOLAR, WIND
from meteospark.models import tree_growth, tree_nodes, trees
from meteospark.models.trees import (
    BoostingSettings,
    ForestSettings,
    TrainingSet,
    TreeSettings,
)
from tests.support import spy_on_calls


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    a, b, c, noise = np.random.default_rng(3).normal(size=(4, 6_000))
    labels = {
        WIND.label: np.exp(a + noise / 4),
        SOLAR.label: 9 + np.sin(a * b) + c + noise / 4,
    }
    pdf = pd.DataFrame(
        {"row_id": range(len(a)), "a": a, "b": b.round(1), "c": c.round(), **labels}
    )
    return spark.createDataFrame(pdf).coalesce(2)


@pytest.fixture(scope="module")
def training(rows) -> TrainingSet:
    return TrainingSet.of_stored(rows.repartition(3, "row_id").cache(), 6_000)


def outputs(regressor, training_set: TrainingSet) -> pd.Series:
    scored_df = regressor.transform(training_set.vectors).select("row_id", "prediction")
    return scored_df.toPandas().sort_values("row_id").prediction


def test_deep_forest_uses_few_passes_and_is_independent_of_where_splits_run(
    training, monkeypatch
):
    settings = ForestSettings(3, 14, 4, "sqrt")
    level_calls = spy_on_calls(monkeypatch, tree_growth, "_next_level")
    task_local_forest = training.fit(WIND, settings).regressor
    assert (
        len(level_calls) <= 7
        and len({tree.numNodes for tree in task_local_forest.trees}) == 3
    )
    monkeypatch.setattr(tree_growth, "_SHALLOW", 14)
    monkeypatch.setattr(tree_growth, "_COLLECTED_BINS", 10_000)
    assert_array_equal(
        outputs(task_local_forest, training),
        outputs(training.fit(WIND, settings).regressor, training),
    )


def test_fit_raises_on_null_label(training):
    vectors = training.vectors.selectExpr(
        "row_id", "features", WIND.label, f"nullif(row_id, 7) AS {SOLAR.label}"
    )
    with pytest.raises(DataQualityError, match="label"):
        replace(training, vectors=vectors).fit(SOLAR, TreeSettings(2, 1))


@pytest.mark.parametrize("partitions", [1, 3])
def test_deep_boosted_trees_match_spark_ml(training, partitions):
    coalesced = replace(training, vectors=training.vectors.coalesce(partitions))
    [model] = coalesced.fit_together(
        [(SOLAR, BoostingSettings(0.2, 7, 3, min_samples_leaf=20))]
    )
    reference = GBTRegressor(
        labelCol=SOLAR.label,
        maxIter=3,
        maxDepth=7,
        stepSize=0.1,
        minInstancesPerNode=20,
        maxBins=64,
    )
    reference = reference.fit(training.vectors)
    assert_allclose(outputs(model.regressor, training), outputs(reference, training))
    assert_allclose(
        model.regressor.featureImportances.toArray(),
        reference.featureImportances.toArray(),
    )


def test_fully_grown_tree_matches_spark_ml_in_few_passes(training, monkeypatch):
    level_calls = spy_on_calls(monkeypatch, tree_growth, "_next_level")
    regressor = training.fit(SOLAR, TreeSettings(30, 20)).regressor
    reference = DecisionTreeRegressor(
        labelCol=SOLAR.label, maxDepth=30, minInstancesPerNode=20, maxBins=64
    )
    reference = reference.fit(training.vectors)
    assert (
        len(level_calls) < reference.depth / 2
        and regressor.numNodes == reference.numNodes
    )
    assert_allclose(outputs(regressor, training), outputs(reference, training))
    assert_allclose(
        regressor.featureImportances.toArray(), reference.featureImportances.toArray()
    )


def grow_tree_in_one_task(
    depth: int, n_rows: int = 40_000
) -> tuple[tree_nodes.GrowthParams, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    params = tree_nodes.GrowthParams(0, 1.0, depth, 1, 64, 5, 5)
    bins = rng.integers(0, 64, (5, n_rows), np.uint8)
    bag = params.bag({"labels": [100 * (bins.sum(axis=0) + rng.normal(size=n_rows))]})
    return (
        params,
        bins,
        tree_nodes.grow_subtree(
            params,
            tree_nodes.root(n_rows, bag[2].sum()),
            bins,
            np.zeros(n_rows, int),
            bag,
        ),
    )


def test_traversal_skips_per_row_child_lookup_for_large_nodes(monkeypatch):
    _, bins, tree = grow_tree_in_one_task(16)
    lookup_calls = spy_on_calls(monkeypatch, tree_nodes, "_children")

    def find_expected_node(row: int, levels: int) -> int:
        node = 0
        while levels and tree["left"][node] >= 0:
            node = tree["left"][node] + (
                bins[tree["feature"][node], row] > tree["cut"][node]
            )
            levels = levels - 1
        return node

    for levels in (0, 3, 9, 30):
        for row_indices in (np.arange(bins.shape[1]), np.arange(1, bins.shape[1], 2)):
            node_ids = tree_nodes.traverse_tree(tree, bins, row_indices, levels)
            assert node_ids[::40].tolist() == [
                find_expected_node(row, levels) for row in row_indices[::40]
            ]
        assert bool(lookup_calls) == (levels > 3)


def test_large_node_histograms_cover_two_features_per_pass(monkeypatch):
    params, bins, _ = grow_tree_in_one_task(0)
    row_indices = np.arange(1, bins.shape[1], 2)
    node_slots = row_indices % 3
    labels = row_indices % 11 - 5.0
    flat_indices = [node_slots * params.bins + column[row_indices] for column in bins]
    expected = [
        np.concatenate([np.bincount(indices, values) for indices in flat_indices])
        for values in (None, labels)
    ]
    bincount_calls = spy_on_calls(monkeypatch, np, "bincount")
    histograms = tree_nodes.histograms(
        params, np.arange(4, 7), bins, node_slots, (row_indices, None, labels)
    )
    assert_array_equal([np.concatenate(parts) for parts in zip(*histograms)], expected)
    assert sum(len(indices) for indices, *_ in bincount_calls) == 2 * 3 * len(
        row_indices
    )


def test_task_builds_histograms_only_for_smaller_sibling(monkeypatch):
    histogram_calls = spy_on_calls(monkeypatch, tree_nodes, "histograms")
    _, bins, tree = grow_tree_in_one_task(12)
    assert all(
        len(node_slots) <= bins.shape[1] / 2
        for *_, node_slots, _ in histogram_calls[1:6]
    )
    monkeypatch.setattr(tree_nodes, "_KEPT_BIN_ROWS", bins.shape[1])
    assert_array_equal(tree, grow_tree_in_one_task(12)[2])
