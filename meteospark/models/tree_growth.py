"""Growing many trees at once over binned rows.

Large nodes are split level by level: every partition counts its rows into histograms, which are summed per tree.
Nodes whose rows cost less to move than to count are left open. One shuffle then brings the rows of each to a task,
which grows it to its leaves. So neither the jobs nor the shuffled bytes grow with the number of nodes.
"""

import gc
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from operator import add

import numpy as np
from pyspark import RDD

from meteospark.execution import register_module_by_value
from meteospark.models.binned_rows import STORAGE_LEVEL, BinnedRows
from meteospark.models.tree_nodes import (
    Block,
    GrowthParams,
    traverse_tree,
    grow_subtree,
    attach_subtrees,
    node_sums,
    outputs,
    subset_bag,
    root,
    split,
    filter_bag_by_nodes,
)

register_module_by_value(__name__)

# Up to this depth, a tree has too few nodes to be worth a shuffle of its rows.
_SHALLOW = 6

# A bin of a histogram costs about as much as this many binned values in a shuffle.
_BIN_COST = 8

# Histograms of up to this many bins, over all partitions, are summed without a shuffle.
_COLLECTED_BINS = 2_000_000

_GROUPS_PER_TASK = 2
_IMPORTED_OBJECTS = 10_000
_CHECKPOINT_ROUNDS = 20


@dataclass(frozen=True)
class _Crown:
    """The top of a tree, with its ``large`` nodes, which are split next, and the ``small`` ones left to tasks.

    If all nodes try the same predictors, only the smaller of two siblings is ``counted``, and the histogram of the
    other is what remains of their parent's, in ``above``.
    """

    rule: GrowthParams
    tree: np.ndarray = field(default_factory=root)
    large: np.ndarray = field(default_factory=lambda: np.arange(1))
    counted: np.ndarray = field(default_factory=lambda: np.arange(1))
    small: np.ndarray = field(default_factory=lambda: np.arange(0))
    above: np.ndarray | None = None

    def deeper(self, sums: np.ndarray, partitions: int, task_rows: int) -> "_Crown":
        rule = self.rule
        tree = self.tree
        nodes = self.counted
        sums = sums.reshape(2, rule.tried, len(nodes), rule.bins)
        if (
            len(tree) == 1
            and not rule.may_split(tree := root(*sums[:, 0, 0].sum(axis=1)))[0]
        ):
            return replace(self, tree=tree, large=nodes[:0])
        if self.above is not None:
            nodes = np.concatenate([nodes, ((nodes - 1) ^ 1) + 1])
            wanted = np.isin(nodes, self.large)
            nodes = nodes[wanted]
            sums = np.concatenate([sums, self.above - sums], axis=2)[:, :, wanted]

        grown = split(rule, tree, nodes, [sums.reshape(2, -1)])
        numbers = np.arange(len(tree), len(grown))
        children = grown[len(tree) :]
        splits_below = 2.0 ** (rule.max_depth - np.frexp(children["place"])[1])
        worth_moving = (
            _BIN_COST * partitions * splits_below * rule.bins * rule.tried / rule.width
        )
        moves = (children["rows"] <= np.minimum(worth_moving, task_rows)) & (
            rule.max_depth > _SHALLOW
        )
        large = rule.may_split(children) & ~moves
        small = np.concatenate([self.small, numbers[rule.may_split(children) & moves]])
        if rule.tried < rule.width:
            return _Crown(rule, grown, numbers[large], numbers[large], small)
        pairs = large.reshape(-1, 2).any(axis=1)
        smaller = numbers[::2] + children["rows"].reshape(-1, 2).argmin(axis=1)
        parents = np.flatnonzero(grown["left"][nodes] >= 0)
        return _Crown(
            rule,
            grown,
            numbers[large],
            smaller[pairs],
            small,
            sums[:, :, parents[pairs]],
        )


def _freeze_gc() -> None:
    """A Python worker collects garbage after every task. Walking its imports each time costs more than a level does."""
    if len(gc.get_objects()) > _IMPORTED_OBJECTS:
        gc.freeze()


def _next_level(rows: BinnedRows, crowns: dict[int, _Crown]) -> dict[int, _Crown]:
    """Split the large nodes of all the trees, in one job."""
    wanted = [
        (index, crown.rule, crown.tree, crown.counted)
        for index, crown in crowns.items()
    ]
    partitions = rows.blocks.getNumPartitions()
    task_rows = rows.task_rows

    def count(blocks: Iterable[Block]) -> Iterator[tuple[int, np.ndarray]]:
        _freeze_gc()
        blocks = list(blocks)
        for index, rule, tree, nodes in wanted:
            sums = np.zeros((2, rule.tried, len(nodes), rule.bins))
            for block in blocks:
                bins, bag = block["bins"], rule.bag(block)
                sums += node_sums(
                    rule, tree, nodes, bins, traverse_tree(tree, bins, bag[0]), bag
                )
            yield index, sums

    def deeper(summed: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        crown = crowns[summed[0]].deeper(summed[1], partitions, task_rows)
        return summed[0], (
            crown.tree,
            crown.large,
            crown.counted,
            crown.small,
            crown.above,
        )

    counted = rows.blocks.mapPartitions(count)
    if (
        partitions
        * sum(rule.tried * len(nodes) * rule.bins for _, rule, _, nodes in wanted)
        <= _COLLECTED_BINS
    ):
        grown = map(deeper, counted.reduceByKeyLocally(add).items())
    else:
        grown = (
            counted.reduceByKey(add, min(partitions, len(wanted))).map(deeper).collect()
        )
    return {index: _Crown(crowns[index].rule, *arrays) for index, arrays in grown}


def _group_by_task(tasks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each number in ``tasks``, with the positions that hold it."""
    order = np.argsort(tasks, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(tasks[order])) + 1):
        if len(chosen):
            yield int(tasks[chosen[0]]), chosen


def _concat_arrays(pieces: Iterable[tuple]) -> list[np.ndarray | None]:
    return [
        None if arrays[0] is None else np.concatenate(arrays, axis=-1)
        for arrays in zip(*pieces)
    ]


@dataclass(frozen=True)
class DistributedTrees:
    """Fitted trees: their ``tops``, and the ``branches`` below, which stay with the executors until asked for.

    ``tasks`` has, for each node of each top, the task that has grown it further, or -1.
    """

    tops: Sequence[np.ndarray]
    tasks: Sequence[np.ndarray] = ()
    branches: RDD | None = None

    def trees(self) -> list[np.ndarray]:
        by_tree = defaultdict(list)
        for (_, index), branch in (
            [] if self.branches is None else self.branches.collect()
        ):
            by_tree[index].append(branch)
        return [
            attach_subtrees(top, by_tree[index]) for index, top in enumerate(self.tops)
        ]

    def outputs_by_depth(
        self, rule: GrowthParams, blocks: RDD, depths: Sequence[int]
    ) -> RDD:
        """Arrays of labels and of what a single tree predicts at each of the ``depths``. Rows go to their branch."""
        [top], [tasks] = self.tops, self.tasks

        def deal(block: Block) -> Iterator[tuple]:
            bins, [labels] = block["bins"], block["labels"]
            for task, chosen in _group_by_task(
                tasks.take(traverse_tree(top, bins, np.arange(len(labels))))
            ):
                yield (task, 0), (bins.take(chosen, axis=1), labels.take(chosen))

        def score(
            pieces: Iterable[tuple], branches: Iterable[tuple]
        ) -> list[np.ndarray]:
            tree, (bins, labels) = attach_subtrees(top, branches), _concat_arrays(
                pieces
            )
            return [labels, *(outputs(rule, tree, bins, depth) for depth in depths)]

        dealt = blocks.flatMap(deal)
        settled = dealt.filter(lambda piece: piece[0][0] < 0).map(
            lambda piece: score([piece[1]], [])
        )
        if self.branches is None:
            return settled
        met = dealt.filter(lambda piece: piece[0][0] >= 0).cogroup(
            self.branches, self.branches.getNumPartitions()
        )
        return settled.union(
            met.values()
            .filter(lambda both: len(both[0]))
            .map(lambda both: score(*both))
        )


def grow_trees(rows: BinnedRows, rules: Sequence[GrowthParams]) -> DistributedTrees:
    """Fit one tree per rule. They share every pass over the rows."""
    crowns = {index: _Crown(rule) for index, rule in enumerate(rules)}
    while unfinished := {
        index: crown for index, crown in crowns.items() if len(crown.large)
    }:
        crowns |= _next_level(rows, unfinished)

    tops = [crown.tree for crown in crowns.values()]
    tasks = []
    dealt = 0
    moving = sum(crown.tree["rows"][crown.small].sum() for crown in crowns.values())
    share = max(
        1,
        min(
            _GROUPS_PER_TASK * rows.group_rows,
            math.ceil(moving / rows.blocks.getNumPartitions()),
        ),
    )
    for crown in crowns.values():
        sizes = crown.tree["rows"][crown.small]
        tasks.append(
            np.full(len(crown.tree), -1, np.min_scalar_type(-2 - moving // share))
        )
        tasks[-1][crown.small] = (dealt + sizes.cumsum() - sizes) // share
        dealt += sizes.sum()
    if not moving:
        return DistributedTrees(tops, tasks)

    def deal(block: Block) -> Iterator[tuple]:
        for index in (index for index, own in enumerate(tasks) if own.max() >= 0):
            bins, bag = block["bins"], rules[index].bag(block)
            for task, chosen in _group_by_task(
                tasks[index].take(traverse_tree(tops[index], bins, bag[0]))
            ):
                if task >= 0:
                    positions, weights, amounts = subset_bag(bag, chosen)
                    yield (task, index), (
                        bins.take(positions, axis=1),
                        weights,
                        amounts,
                    )

    def grow_branches(pieces: Iterable[tuple]) -> Iterator[tuple]:
        gathered = defaultdict(list)
        for key, piece in pieces:
            gathered[key].append(piece)
        for task, index in sorted(gathered):
            bins, weights, amounts = _concat_arrays(gathered.pop((task, index)))
            top = tops[index]
            nodes = np.flatnonzero(tasks[index] == task)
            positions = np.arange(len(amounts))
            at, bag = filter_bag_by_nodes(
                top,
                nodes,
                traverse_tree(top, bins, positions),
                (positions, weights, amounts),
            )
            yield (task, index), (
                nodes,
                grow_subtree(rules[index], top[nodes], bins, at, bag),
            )

    moved = rows.blocks.flatMap(deal).partitionBy(
        math.ceil(moving / share), lambda key: key[0]
    )
    return DistributedTrees(tops, tasks, moved.mapPartitions(grow_branches))


def _update_residuals(
    block: Block,
    rules: Sequence[GrowthParams],
    steps: Iterable[tuple[int, float, np.ndarray]],
) -> Block:
    """The block with what each step's weighted tree predicts taken off the residuals of its fit."""
    residuals = block["labels"].copy()
    for fit, weight, tree in steps:
        residuals[fit] -= weight * outputs(rules[fit], tree, block["bins"])
    return block | {"labels": residuals}


def _boost_partition(
    blocks: Iterable[Block],
    rules: Sequence[GrowthParams],
    weights: Sequence[Sequence[float]],
) -> Iterator:
    bins, labels = _concat_arrays((block["bins"], block["labels"]) for block in blocks)
    block = {"bins": bins, "labels": labels}
    for fit, rule in enumerate(rules):
        trees = []
        for weight in weights[fit]:
            positions, _, amounts = bag = rule.bag(block)
            trees.append(
                grow_subtree(
                    rule,
                    root(len(amounts), amounts.sum()),
                    bins,
                    np.zeros_like(positions),
                    bag,
                )
            )
            block = _update_residuals(block, rules, [(fit, weight, trees[-1])])
        yield trees


def boost_trees(
    rows: BinnedRows, rules: Sequence[GrowthParams], weights: Sequence[Sequence[float]]
) -> list[DistributedTrees]:
    """Boost one model per rule, a round for each of its ``weights``. All models take a round together.

    The residuals lie beside the rows. Rows so few that they form one partition need no job per level.
    """
    labels, rules = [rule.label for rule in rules], [
        replace(rule, label=fit) for fit, rule in enumerate(rules)
    ]
    state = rows.blocks.map(
        lambda block: {"bins": block["bins"], "labels": block["labels"][labels]}
    )
    if rows.count <= rows.task_rows:
        return [
            DistributedTrees(own)
            for own in state.mapPartitions(
                lambda own: _boost_partition(own, rules, weights)
            ).collect()
        ]

    models, held, sent = [[] for _ in rules], [], []
    try:
        for number in range(max(map(len, weights))):
            if sent:
                state = state.map(
                    lambda block, steps=sent[-1]: _update_residuals(
                        block, rules, steps.value
                    )
                )
            held.append(state.persist(STORAGE_LEVEL))
            if number % _CHECKPOINT_ROUNDS == 0:
                state.checkpoint()
            fits = [fit for fit, own in enumerate(weights) if number < len(own)]
            for fit, tree in zip(
                fits,
                grow_trees(
                    replace(rows, blocks=state), [rules[fit] for fit in fits]
                ).trees(),
            ):
                models[fit].append(tree)
            sent.append(
                state.context.broadcast(
                    [(fit, weights[fit][number], models[fit][-1]) for fit in fits]
                )
            )
            if len(held) > 1:
                held.pop(0).unpersist()
    finally:
        for kept in (*held, *sent):
            kept.unpersist()
    return [DistributedTrees(trees) for trees in models]
