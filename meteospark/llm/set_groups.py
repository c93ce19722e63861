"""Blocking for the Jaccard join: assign candidate sets to the tasks that compare them.

Similar sets share a prefix token. A token's ``leader`` is the smallest id among the sets with that token in their
prefix. Tokens are grouped by leader, so a set is shuffled once per group instead of once per token. Each group is
split into blocks of bounded size. A task processes one cell: a group's ``tree`` block against its ``probing`` block.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.overlap import meets_jaccard_threshold
from meteospark.operators.lookups import GROUP_ROWS, Lookup, salted_join


@dataclass(frozen=True)
class BlockingSettings:
    """Block size targets: about ``sets`` sets per block, or fewer if their total token count exceeds ``tokens``."""

    sets: int = 250
    tokens: int = 500_000
    pivots: int = 8

    def blocks_for(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by group members matching ``condition``."""
        total_tokens = F.sum(F.when(condition, F.col("n_shingles")))
        return F.ceil(
            F.greatest(F.count_if(condition) / self.sets, total_tokens / self.tokens)
        )


def build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return one row per ``leader`` and member set. ``entries`` lists the set's prefix tokens in that group."""
    set_columns = ["set_id", "n_shingles", "n_own", "typicality"]
    postings = sets.select(*set_columns, F.explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.min("set_id").alias("leader"), F.count("*").alias(GROUP_ROWS)
    )
    token_stats = materialize_as_table(token_stats.filter(F.col(GROUP_ROWS) > 1))
    with_leader = salted_join(
        postings,
        token_stats.drop(GROUP_ROWS),
        ["token"],
        sizes=token_stats.drop("leader"),
    )
    return materialize_as_table(
        with_leader.groupBy("leader", *set_columns).agg(
            F.collect_list("token").alias("entries")
        )
    )


def build_pivot_cells(
    members: DataFrame, blocking: BlockingSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Build cells comparing each block with itself and with its group's pivots (the top sets by ``typicality``).

    Output size is linear in the number of members. The cells cover all pairs except those between non-pivot members
    of multi-block groups. Those members are the second return value, which is None if there are no such groups.
    """
    large_groups = (
        members.groupBy("leader")
        .agg(blocking.blocks_for(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    large_groups = _build_leader_lookup(large_groups)
    with_block_count = large_groups.join_to(members).fillna({"blocks": 1})
    cells = with_block_count.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    non_pivots = None
    if not large_groups.figures.isEmpty():
        rank = F.row_number().over(
            Window.partitionBy("leader").orderBy(F.desc("typicality"), "set_id")
        )
        ranked = with_block_count.filter("blocks > 1").withColumn("place", rank)
        pivots = materialize_as_table(
            ranked.filter(F.col("place") <= blocking.pivots).drop("place")
        )
        cells = cells.union(
            pivots.withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
        )
        non_pivots = with_block_count.filter("blocks > 1").join(
            pivots, ["leader", "set_id"], "left_anti"
        )
    return (
        cells.withColumns({"tree": F.col("block"), "probing": F.col("block")}),
        non_pivots,
    )


def mark_settled_members(
    members: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag members of each group's largest connected component as ``settled``, since edges among them are redundant.

    Members are pruned if their unique shingles, plus the group's minimum unique count, rule out reaching ``threshold``.
    """
    with_component = members.join(components, "set_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "set_id")
    )
    with_component = materialize_as_table(with_component)
    component_stats = with_component.groupBy("leader", "component_id").agg(
        F.count("*").alias("size"), F.min("n_own").alias("n_own")
    )
    group_stats = component_stats.groupBy("leader").agg(
        F.max(F.struct("size", "component_id")).component_id.alias("largest"),
        F.min("n_own").alias("least_own"),
    )
    max_overlap = F.col("n_shingles") - F.col("n_own")
    can_match = meets_jaccard_threshold(
        max_overlap, F.col("n_shingles") + max_overlap + F.col("least_own"), threshold
    )
    return (
        _build_leader_lookup(group_stats)
        .join_to(with_component)
        .filter(can_match)
        .withColumn("settled", F.expr("component_id = largest"))
    )


def remaining_cells(members: DataFrame, blocking: BlockingSettings) -> DataFrame:
    """Build cells that compare each pair of group members exactly once, unless both are ``settled``."""
    block_counts = members.groupBy("leader").agg(
        blocking.blocks_for(~F.col("settled")).alias("open_blocks"),
        blocking.blocks_for(F.col("settled")).alias("settled_blocks"),
    )
    cells = (
        _build_leader_lookup(block_counts.filter("open_blocks > 0"))
        .join_to(members, "inner")
        .selectExpr(
            "*",
            "if(settled, open_blocks, 0) + pmod(xxhash64(set_id), if(settled, settled_blocks, open_blocks)) AS block",
            "explode(sequence(0L, open_blocks + if(settled, 0, settled_blocks) - 1)) AS other",
        )
    )
    return cells.withColumns(
        {"tree": F.least("block", "other"), "probing": F.greatest("block", "other")}
    )


def _build_leader_lookup(group_stats: DataFrame) -> Lookup:
    return Lookup(group_stats, ["leader"], materialize_as_table)
