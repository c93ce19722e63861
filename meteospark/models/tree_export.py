"""Fitted trees as a Spark ML regressor, by way of its saved form; PySpark offers no other way to make one."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from meteospark.execution import get_checkpoint_dir
from meteospark.sources import files

Regressor = (
    DecisionTreeRegressionModel | RandomForestRegressionModel | GBTRegressionModel
)

_NODES_PER_FILE = 100_000


def build_node_table(
    tree: np.ndarray, means: np.ndarray, borders: Sequence[np.ndarray]
) -> pa.Table:
    """One row per node. The spread of the labels within a node is not kept, so its ``impurity`` is NaN."""
    inner = tree["left"] >= 0
    unknown = np.full(len(tree), np.nan)
    starts = np.cumsum([0, *map(len, borders)])
    thresholds = np.concatenate(borders)[(starts[tree["feature"]] + tree["cut"])[inner]]
    stats = np.column_stack([tree["rows"], tree["rows"] * means, unknown]).ravel()
    split = {
        "featureIndex": np.where(inner, tree["feature"], -1),
        "leftCategoriesOrThreshold": pa.ListArray.from_arrays(
            np.r_[0, inner.cumsum()].astype(np.int32), thresholds
        ),
        "numCategories": np.full(len(tree), -1, np.int32),
    }
    return pa.table(
        {
            "id": np.arange(len(tree), dtype=np.int32),
            "prediction": means,
            "impurity": unknown,
            "impurityStats": pa.ListArray.from_arrays(
                3 * np.arange(len(tree) + 1, dtype=np.int32), stats
            ),
            "rawCount": tree["rows"].copy(),
            "gain": np.where(inner, tree["gain"], -1),
            "leftChild": tree["left"].copy(),
            "rightChild": np.where(inner, tree["left"] + 1, -1),
            "split": pa.table(split).to_struct_array(),
        }
    )


def build_regressor(
    spark: SparkSession,
    kind: type[Regressor],
    params: Mapping[str, Any],
    width: int,
    trees: Sequence[pa.Table],
    weights: Sequence[float],
) -> Regressor:
    """A regressor over ``width`` predictors, from the ``node_table`` of each of its trees."""
    folder = f"{get_checkpoint_dir(spark)}/meteospark/scratch-{uuid.uuid4().hex}"

    def metadata(model: type[Regressor], own: Mapping[str, Any], **facts: int) -> str:
        name = model.__name__
        given = {"impurity": "variance", **own}
        origin = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
        identity = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": f"{name}_{uuid.uuid4().hex[:12]}",
        }
        return json.dumps(
            {**identity, **origin, "paramMap": given, "defaultParamMap": {}, **facts}
        )

    def write(name: str, table: pa.Table) -> None:
        for start in range(0, len(table), _NODES_PER_FILE):
            pq.write_table(
                table.slice(start, _NODES_PER_FILE), sink := pa.BufferOutputStream()
            )
            path = files.join_path(folder, name, f"part-{start}.parquet")
            files.write_bytes(spark, path, sink.getvalue().to_pybytes())

    if kind is DecisionTreeRegressionModel:
        write("data", trees[0])
    else:
        numbers = np.arange(len(trees), dtype=np.int32)
        nodes = pa.concat_tables(trees).to_struct_array()
        described = [
            metadata(DecisionTreeRegressionModel, {"maxDepth": params["maxDepth"]})
            for _ in trees
        ]
        write(
            "data",
            pa.table(
                {
                    "treeID": np.repeat(numbers, [len(tree) for tree in trees]),
                    "nodeData": nodes,
                }
            ),
        )
        write(
            "treesMetadata",
            pa.table({"_1": numbers, "_2": described, "_3": np.array(weights, float)}),
        )
    whole = metadata(kind, params, numFeatures=width, numTrees=len(trees))
    files.write_text(spark, files.join_path(folder, "metadata", "part-0"), whole)
    return kind.load(folder)
