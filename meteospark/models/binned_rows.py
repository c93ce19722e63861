"""Training rows with each feature discretized to a bin index, stored in blocks shared across model fits."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError
from meteospark.execution import register_module_by_value
from meteospark.models.tree_nodes import Block
from meteospark.settings import MAX_GROUP_ROWS

register_module_by_value(__name__)

# Blocks are already bytes, so serializing them again would only add overhead on every pass.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_BLOCK_ROWS = 50_000
_BIN_SAMPLE_ROWS = 10_000

# A double holds 53-bit integers exactly. The spare bits are headroom for bagging, which counts a row up to eight times.
_SUM_BITS = 49


def _compute_bin_edges(values: Sequence[float], max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that define at most ``max_bins`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    ranks = counts.cumsum()
    steps = np.arange(1, max_bins)
    nearest = np.searchsorted(
        (ranks[:-1] + ranks[1:]) / 2, steps * len(values) / max_bins, side="right"
    )
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def fit_bin_edges(vectors: DataFrame, num_rows: int, max_bins: int) -> list[np.ndarray]:
    """Compute the bin edges of each feature from a sample of about 10,000 rows, as Spark ML does."""
    sample = vectors.filter(
        F.pmod(F.xxhash64(F.lit("borders"), "row_id"), num_rows)
        < max(_BIN_SAMPLE_ROWS, max_bins**2)
    )
    values = (
        sample.select(F.posexplode(vector_to_array(F.col("features"))))
        .groupBy("pos")
        .agg(F.collect_list("col"))
    )
    edges_by_feature = values.rdd.mapValues(
        lambda column: _compute_bin_edges(column, max_bins)
    ).collectAsMap()
    return [edges_by_feature[feature] for feature in sorted(edges_by_feature)]


def to_binned_blocks(
    vectors: DataFrame, bin_edges: Sequence[np.ndarray], labels: Sequence[Column]
) -> RDD:
    """Bin every row of ``vectors`` and pack the rows into blocks that fit in the CPU cache."""
    num_features = len(bin_edges)
    num_labels = len(labels)
    bin_dtype = np.min_scalar_type(max(map(len, bin_edges)))

    def bin_batch(batch: pa.RecordBatch) -> tuple:
        values = batch["features"].flatten().to_numpy().reshape(-1, num_features).T
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, values)
            ],
            bin_dtype,
        )
        label_values = (
            batch["labels"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, num_labels)
            .T
        )
        return bins, label_values, batch["hashes"].to_numpy()

    def serialize_block(parts: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array([np.concatenate(arrays, axis=-1).tobytes()])
            for arrays in zip(*parts)
        ]
        return pa.record_batch(columns, names=["bins", "labels", "hashes"])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, buffered_rows = [], 0
        for batch in batches:
            parts.append(bin_batch(batch))
            if (buffered_rows := buffered_rows + len(batch)) >= _BLOCK_ROWS:
                yield serialize_block(parts)
                parts, buffered_rows = [], 0
        if buffered_rows:
            yield serialize_block(parts)

    def deserialize_block(row: Row) -> Block:
        return {
            "bins": np.frombuffer(row.bins, bin_dtype).reshape(num_features, -1),
            "labels": np.frombuffer(row.labels).reshape(num_labels, -1),
            "hashes": np.frombuffer(row.hashes, np.uint64),
        }

    arrays = vectors.select(
        vector_to_array(F.col("features")).alias("features"),
        F.array(*labels).cast("array<double>").alias("labels"),
        F.xxhash64("row_id").alias("hashes"),
    )
    return arrays.mapInArrow(
        build_blocks, "bins binary, labels binary, hashes binary"
    ).rdd.map(deserialize_block)


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks holding ``count`` binned rows in total. ``group_rows`` is the session's row limit per group.

    ``extents`` holds the minimum, maximum and sum of squares of each label.
    """

    blocks: RDD
    count: int
    group_rows: int
    borders: list[np.ndarray]
    extents: np.ndarray

    @classmethod
    def of(
        cls, vectors: DataFrame, num_rows: int, max_bins: int, labels: Sequence[Column]
    ) -> "BinnedRows":
        bin_edges = fit_bin_edges(vectors, num_rows, max_bins)
        blocks = to_binned_blocks(vectors, bin_edges, labels).persist(STORAGE_LEVEL)
        label_stats = (
            blocks.map(lambda block: block["labels"])
            .map(
                lambda values: (
                    values.min(axis=1),
                    values.max(axis=1),
                    (values**2).sum(axis=1),
                )
            )
            .reduce(
                lambda a, b: (
                    np.minimum(a[0], b[0]),
                    np.maximum(a[1], b[1]),
                    a[2] + b[2],
                )
            )
        )
        return cls(
            blocks,
            num_rows,
            MAX_GROUP_ROWS.get(vectors.sparkSession),
            bin_edges,
            np.array(label_stats).T,
        )

    @property
    def task_rows(self) -> int:
        """The maximum row count of a node processed by a single task, capped at the average partition size."""
        return min(
            self.group_rows, math.ceil(self.count / self.blocks.getNumPartitions())
        )

    def unit(self, label_index: int) -> float:
        """Return the smallest power-of-two quantization step that keeps any sum of a label or its residuals exact."""
        max_sum = math.sqrt(self.count * self.extents[label_index, 2])
        if not math.isfinite(max_sum):
            raise DataQualityError("Some training rows lack a finite label.")
        return math.ldexp(1, math.frexp(max_sum)[1] - _SUM_BITS)
