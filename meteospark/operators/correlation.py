"""Pearson correlation of all column pairs in one scan, using pairwise-complete observations.

With SQL aggregates, k columns would need about 3k^2 buffers, updated row by row. Instead, each task reduces
its Arrow batches with four matrix products, and Spark merges the tasks' moments per pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from meteospark.execution import register_module_by_value, create_small_dataframe
from meteospark.functions.values import double_literal, name_at, quoted

register_module_by_value(__name__)

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_TASK_SCHEMA = "a long, b long, " + ", ".join(f"{name} double" for name in _MOMENTS)

# To avoid catastrophic cancellation, a pair is recomputed separately when centring leaves less than this
# fraction of its sum of squares.
_CANCELLATION_THRESHOLD = 1e-4


def _stable_mean(values: np.ndarray) -> float:
    """Compute a numerically stable mean that is exact for constant input."""
    return values[0] + (values - values[0]).mean() if len(values) else 0.0


def _batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute the count, mean, and centred sums of squares and cross-products for one batch.

    Entry [a, b] describes column a over the rows where column b is also present.
    """
    present = ~np.isnan(values)
    mask = present.astype(float)
    column_means = np.array(
        [
            _stable_mean(column[is_present])
            for column, is_present in zip(values, present)
        ]
    )
    centred = np.where(present, values - column_means[:, None], 0.0)

    count = mask @ mask.T
    sums = centred @ mask.T
    raw_squares = np.square(centred) @ mask.T
    shift = sums / np.maximum(count, 1)
    mean = column_means[:, None] + shift
    squares = raw_squares - shift * sums
    products = centred @ centred.T - shift * sums.T

    for a, b in zip(*np.nonzero(squares < _CANCELLATION_THRESHOLD * raw_squares)):
        x, y = values[[a, b]][:, present[a] & present[b]]
        mean[a, b] = _stable_mean(x)
        x, y = x - mean[a, b], y - _stable_mean(y)
        squares[a, b], products[a, b], products[b, a] = x @ x, x @ y, x @ y
    return np.stack([count, mean, squares, products])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    count = left[0] + right[0]
    right_fraction = right[0] / np.maximum(count, 1)
    delta = right[1] - left[1]
    mean = np.where(left[0] == 0, right[1], left[1] + delta * right_fraction)
    weight = left[0] * right_fraction
    return np.stack(
        [
            count,
            mean,
            left[2] + right[2] + weight * delta**2,
            left[3] + right[3] + weight * delta * delta.T,
        ]
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _batch_moments(
            np.stack([column.to_numpy(zero_copy_only=False) for column in batch])
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        count, mean, squares, products = total
        a, b = np.nonzero(np.triu(count))
        columns = [
            a,
            b,
            count[a, b],
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in columns], ["a", "b", *_MOMENTS]
        )


def compute_pairwise_moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair of column indexes ``a <= b`` with at least one complete observation.

    Each row holds ``pair_count``, both means, the centred ``squares_a``, ``squares_b`` and ``products``,
    and ``r``, which is null if either column is constant over the pair's complete observations.
    """
    numeric_df = rows.selectExpr(
        *(f"CAST({quoted(name)} AS DOUBLE) AS c{i}" for i, name in enumerate(columns))
    )
    partial_moments_df = numeric_df.mapInArrow(_task_moments, _TASK_SCHEMA)

    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")

    def pooled_mean(name: str) -> Column:
        min_mean = F.min(name).over(pair_window)
        weighted_mean = F.sum(n * F.col(name)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        return F.when(min_mean == F.max(name).over(pair_window), min_mean).otherwise(
            weighted_mean
        )

    delta_a = F.col("mean_a") - F.col("pooled_a")
    delta_b = F.col("mean_b") - F.col("pooled_b")
    pooled_df = (
        partial_moments_df.withColumns(
            {"pooled_a": pooled_mean("mean_a"), "pooled_b": pooled_mean("mean_b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).cast("long").alias("pair_count"),
            F.max("pooled_a").alias("mean_a"),
            F.max("pooled_b").alias("mean_b"),
            F.sum(F.col("squares_a") + n * delta_a * delta_a).alias("squares_a"),
            F.sum(F.col("squares_b") + n * delta_b * delta_b).alias("squares_b"),
            F.sum(F.col("products") + n * delta_a * delta_b).alias("products"),
        )
    )
    raw_r = F.expr(
        "nanvl(try_divide(products, sqrt(squares_a) * sqrt(squares_b)), NULL)"
    )
    clipped_r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        F.greatest(F.least(raw_r, F.lit(1.0)), F.lit(-1.0))
    )
    return pooled_df.withColumn("r", F.when(raw_r.isNotNull(), clipped_r))


class Correlations:
    """Pairwise column correlations, collected to the driver because the schema bounds their number."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._spark = rows.sparkSession
        self.columns = list(columns)
        moments = (
            compute_pairwise_moments(rows, columns)
            .select("a", "b", "pair_count", "r")
            .collect()
        )
        self._pairs = {
            (self.columns[a], self.columns[b]): (count, r)
            for a, b, count, r in sorted(moments)
        }

    def of(self, column_a: str, column_b: str) -> tuple[int, float | None]:
        """Return the number of complete observations and the correlation for two columns."""
        return self._pairs.get((column_a, column_b)) or self._pairs.get(
            (column_b, column_a), (0, None)
        )

    def matrix(self) -> DataFrame:
        """Return the correlation matrix as one row per ordered column pair, including the diagonal."""
        cells = ((a, b, *self.of(a, b)) for a in self.columns for b in self.columns)
        return create_small_dataframe(
            self._spark,
            cells,
            "column_a string, column_b string, pair_count long, r double",
        )

    def strongest(self, top_n: int) -> list[Row]:
        """Return the top pairs of distinct columns by absolute correlation, breaking ties by column order."""
        valid_pairs = [
            (a, b, r)
            for (a, b), (_, r) in self._pairs.items()
            if a != b and r is not None
        ]
        ranked = sorted(valid_pairs, key=lambda pair: -round(abs(pair[2]), 13))[:top_n]
        return [
            Row(
                pair_rank=rank,
                column_a=a,
                column_b=b,
                r=r,
                direction="positive" if r > 0 else "negative",
            )
            for rank, (a, b, r) in enumerate(ranked, start=1)
        ]

    def strongest_table(self, top_n: int) -> DataFrame:
        schema = "pair_rank int, column_a string, column_b string, r double, direction string"
        return create_small_dataframe(self._spark, self.strongest(top_n), schema)


def scatter_points(rows: DataFrame, pairs: Sequence[Row]) -> DataFrame:
    """Count the rows at each distinct (x, y) point for each pair from ``Correlations.strongest``."""
    coordinates_sql = ", ".join(
        f"CAST(struct({quoted(pair.column_a)}, {quoted(pair.column_b)}) AS STRUCT<x DOUBLE, y DOUBLE>)"
        for pair in pairs
    )
    points_df = rows.selectExpr(
        f"posexplode(CAST(array({coordinates_sql}) AS ARRAY<STRUCT<x DOUBLE, y DOUBLE>>))"
    )
    counts_df = (
        points_df.select("pos", "col.x", "col.y")
        .na.drop()
        .groupBy("pos", "x", "y")
        .count()
    )
    return counts_df.select(
        (F.col("pos") + 1).alias("pair_rank"),
        name_at([pair.column_a for pair in pairs], "pos").alias("column_a"),
        name_at([pair.column_b for pair in pairs], "pos").alias("column_b"),
        F.expr(
            f"CAST(array({', '.join(double_literal(pair.r) for pair in pairs)})[pos] AS DOUBLE) AS r"
        ),
        "x",
        "y",
        F.col("count").alias("point_count"),
    )
