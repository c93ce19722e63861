"""Exact top-k search by inner product, with one ball tree per shard of the vectors.

Shards are searched in rounds, with the total searched growing eightfold each round. Each query's kth best score so
far is the next round's pruning threshold, and only candidates that beat it are returned. A task holds one tree and
one block of queries.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table, create_small_dataframe
from meteospark.llm.arrays import to_padded_matrix
from meteospark.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKCandidates
from meteospark.llm.corpus import deduplicate_by_key

_WAVE_GROWTH = 8

# Inner products of vectors up to this squared norm fit in 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18


@dataclass(frozen=True)
class SearchSettings:
    """Target shard size, target query block size and minimum leaf size. These do not affect the result."""

    shard_rows: int = 8_192
    block_rows: int = 4_096
    leaf_rows: int = 128


def quantize(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or to null if it is null, NaN or infinite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Ties are broken by the smaller id. Shorter
    vectors are zero-padded. A vector is dropped if it is null, contains a null, or has a squared norm that would
    overflow 64 bits. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    queries = materialize_as_table(_filter_valid_vectors(queries))
    vectors = _filter_valid_vectors(vectors)
    num_shards = math.ceil(vectors.count() / settings.shard_rows)
    num_blocks = math.ceil(queries.count() / settings.block_rows)
    top_k = create_small_dataframe(
        queries.sparkSession, [], "query_id long, rank int, vec_id long, score long"
    )
    if not num_shards or not num_blocks:
        return top_k

    by_shard = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    ).groupBy("shard")
    trees = by_shard.applyInArrow(
        lambda shard: _build_tree(shard, settings.leaf_rows), "shard long, tree binary"
    )
    trees = materialize_as_table(trees).withColumn(
        "block", _explode_range(0, num_blocks)
    )
    queries = queries.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block"),
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    start_shard = 0
    while start_shard < num_shards:
        end_shard = min(max(start_shard * _WAVE_GROWTH, 1), num_shards)
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS bar_score", "vec_id AS bar_id"
        )
        probes = queries.join(thresholds, "query_id", "left").withColumn(
            "shard", _explode_range(start_shard, end_shard)
        )
        round_trees = trees.filter(F.col("shard").between(start_shard, end_shard - 1))
        num_groups = (end_shard - start_shard) * num_blocks
        left, right = (
            df.repartition(min(num_groups, 4 * parallelism), "shard", "block")
            for df in (round_trees, probes)
        )
        candidates = (
            left.groupBy("shard", "block")
            .cogroup(right.groupBy("shard", "block"))
            .applyInArrow(
                lambda tree, block: _search_tree(tree, block, k, skip_own_id),
                "query_id long, vec_id long, score long",
            )
        )
        ranked = (
            top_k.drop("rank")
            .union(candidates)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_k = materialize_as_table(
            ranked.filter(F.col("rank") <= k).select(top_k.columns)
        )
        start_shard = end_shard
    return top_k


def _explode_range(start: int, end: int) -> Column:
    return F.expr(f"explode(sequence({start}L, {end - 1}L))")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicate_by_key(typed_vectors, "vec_id", "vector").filter(
        squared_norm <= _MAX_SQUARED_LENGTH
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    list_array = vectors.combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    return to_padded_matrix(
        list_array.flatten().to_numpy(), sizes, max(int(sizes.max()), min_width)
    )


def _build_tree(shard: pa.Table, leaf_rows: int) -> pa.Table:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **vars(
            BallTree.build(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), leaf_rows
            )
        ),
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [buffer.getvalue()]})


def _search_tree(
    tree_table: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(tree_table) or not len(block):
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
        )
    tree = BallTree(**np.load(io.BytesIO(tree_table["tree"][0].as_py())))
    query_ids = block["query_id"].to_numpy()
    width = tree.points.shape[1]
    kth_scores = block["bar_score"].fill_null(NO_SCORE).to_numpy()
    kth_ids = block["bar_id"].fill_null(NO_ID).to_numpy()
    top_k = TopKCandidates(kth_scores, kth_ids, k)
    tree.search(
        _to_matrix(block["vector"], width)[:, :width],
        top_k,
        query_ids if skip_own_id else None,
    )
    is_new = (top_k.scores != kth_scores[:, None]) | (top_k.ids != kth_ids[:, None])
    return pa.table(
        {
            "query_id": query_ids[is_new.nonzero()[0]],
            "vec_id": top_k.ids[is_new],
            "score": top_k.scores[is_new],
        }
    )
