"""Task-local operations on a block of binned rows: tree traversal, histogram building and split selection.

Labels are quantized to integer multiples of a small unit. These fixed-point sums are exact in any order, so a tree
depends neither on the partitioning nor on where a split is computed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from meteospark.execution import register_module_by_value

register_module_by_value(__name__)

# A tree is an array of nodes. ``place`` is the heap index: 1 for the root, 2p and 2p + 1 for the children of p.
# Rows whose ``feature`` bin is at most ``cut`` go to node ``left``, the rest to ``left + 1``. A leaf's ``left`` is -1.
NODE_DTYPE = np.dtype(
    [
        ("place", "i8"),
        ("left", "i4"),
        ("feature", "i4"),
        ("cut", "i8"),
        ("rows", "i8"),
        ("total", "i8"),
        ("gain", "f8"),
    ]
)

# Cost of looking up one row's next node, measured in column value comparisons.
_LOOKUP_COST = 32

# Fixed call overhead of comparing a column, measured in row lookups.
_CALL_ROWS = 300

# Below this histogram density, the split search only considers non-empty cells.
_SPARSE_SHARE = 0.5

# With at least this many rows per bin, caching histograms for the next level is cheaper than recomputing them.
_KEPT_BIN_ROWS = 6

_CELLS_PER_BATCH = 1 << 16
_POISSON_SHARES = np.diff(
    np.rint(np.cumsum([0] + [2**16 / math.e / math.factorial(k) for k in range(9)]))
).astype(int)

# ``bins`` (features x rows), ``labels`` (labels x rows) and the ``hashes`` of the row IDs.
Block = dict[str, np.ndarray]

# A tree's training sample from a block: row indices, sample weights (None if unweighted) and weighted, scaled labels.
Bag = tuple[np.ndarray, np.ndarray | None, np.ndarray]


@dataclass(frozen=True)
class GrowthParams:
    """Parameters for one tree. Each split considers ``tried`` of the ``width`` features; a ``seed`` enables bagging."""

    label: int
    unit: float
    max_depth: int
    min_leaf: int
    bins: int
    width: int
    tried: int
    seed: int | None = None

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["place"] < 2**self.max_depth) & (
            nodes["rows"] >= 2 * self.min_leaf
        )

    def means(self, tree: np.ndarray) -> np.ndarray:
        return tree["total"] / np.maximum(tree["rows"], 1) * self.unit

    def features_at(self, places: np.ndarray) -> np.ndarray:
        """Return the candidate feature indices, with one column per node."""
        if self.tried == self.width:
            return np.broadcast_to(
                np.arange(self.width)[:, None], (self.width, len(places))
            )
        seeds = _splitmix64(places.astype(np.uint64) + np.uint64(self.seed << 32))
        return _splitmix64(
            seeds + np.arange(self.width, dtype=np.uint64)[:, None]
        ).argsort(axis=0)[: self.tried]

    def bag(self, block: Block) -> Bag:
        scaled_labels = np.rint(block["labels"][self.label] / self.unit)
        if self.seed is None:
            return np.arange(len(scaled_labels)), None, scaled_labels
        draws = (
            _splitmix64(block["hashes"] + np.uint64(self.seed)) >> np.uint64(48)
        ).view(np.int64)
        weights = np.repeat(
            np.arange(len(_POISSON_SHARES), dtype=np.uint8), _POISSON_SHARES
        ).take(draws)
        rows = np.flatnonzero(weights > 0)
        return rows, weights.take(rows), (scaled_labels * weights).take(rows)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash ``values`` with SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def root(rows: int = 0, total: int = 0) -> np.ndarray:
    return np.array([(1, -1, 0, 0, rows, total, 0.0)], NODE_DTYPE)


def subset_bag(bag: Bag, indices: np.ndarray) -> Bag:
    return tuple(
        None if values is None else values.take(indices, mode="wrap") for values in bag
    )


def _traverse_dense_nodes(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray, is_internal: np.ndarray
) -> np.ndarray:
    """Return each row's first non-dense node. Dense nodes have so many rows that whole-column comparison is cheaper."""
    expected_rows = tree["rows"] * (len(rows) / max(tree["rows"][0], 1))
    is_dense = is_internal & (expected_rows > _CALL_ROWS + bins.shape[1] / _LOOKUP_COST)
    exit_nodes = []
    if not is_dense[0]:
        return np.zeros_like(rows)
    exit_indices = _route_to_exit_nodes(tree, is_dense, bins, 0, exit_nodes)
    return np.array(exit_nodes).take(_take_rows(exit_indices, rows), mode="wrap")


def _route_to_exit_nodes(
    tree: np.ndarray,
    is_dense: np.ndarray,
    bins: np.ndarray,
    node: int,
    exit_nodes: list[int],
) -> np.ndarray:
    """Append the first non-dense node on each path to ``exit_nodes`` and return each row's index into that list."""
    if not is_dense[node]:
        exit_nodes.append(node)
        return np.min_scalar_type(len(exit_nodes)).type(len(exit_nodes) - 1)
    _, left, feature, threshold, *_ = tree[node].item()
    left_exits, right_exits = (
        _route_to_exit_nodes(tree, is_dense, bins, child, exit_nodes)
        for child in (left, left + 1)
    )
    return left_exits ^ (bins[feature] > threshold).view(np.uint8) * (
        left_exits ^ right_exits
    )


def _take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select ``rows`` along the last axis. The indices must be distinct and sorted."""
    return (
        values
        if len(rows) == values.shape[-1]
        else values.take(rows, axis=-1, mode="wrap")
    )


def _children(
    tree: np.ndarray,
    is_internal: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    row_nodes: np.ndarray,
) -> np.ndarray:
    """Return the next node for each row. Rows that are not at an internal node keep their current node."""
    thresholds = np.where(is_internal, tree["cut"], np.iinfo(bins.dtype).max).astype(
        bins.dtype
    )
    offsets = (tree["feature"].astype(np.int64) * bins.shape[1]).take(
        row_nodes, mode="wrap"
    )
    goes_right = bins.ravel().take(
        np.add(offsets, rows, out=offsets), mode="wrap"
    ) > thresholds.take(row_nodes, mode="wrap")
    left = np.where(is_internal, tree["left"], np.arange(len(tree))).take(
        row_nodes, mode="wrap", out=offsets
    )
    return np.add(left, goes_right, out=left)


def traverse_tree(
    tree: np.ndarray, bins: np.ndarray, rows: np.ndarray, levels: float = math.inf
) -> np.ndarray:
    """Return the node that each row reaches from the root in at most ``levels`` steps."""
    is_internal = (tree["left"] >= 0) & (tree["place"] < 2.0**levels)
    return _traverse_by_lookup(
        tree,
        is_internal,
        bins,
        rows,
        _traverse_dense_nodes(tree, bins, rows, is_internal),
    )


def _traverse_by_lookup(
    tree: np.ndarray,
    is_internal: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    row_nodes: np.ndarray,
) -> np.ndarray:
    """Advance each row to a non-internal node. Once at least half have finished, recurse on the rest only."""
    while 2 * np.count_nonzero(
        is_active := is_internal.take(row_nodes, mode="wrap")
    ) > len(row_nodes):
        row_nodes = _children(tree, is_internal, bins, rows, row_nodes)
    if len(active_indices := np.flatnonzero(is_active)):
        row_nodes[active_indices] = _traverse_by_lookup(
            tree, is_internal, bins, rows[active_indices], row_nodes[active_indices]
        )
    return row_nodes


def filter_bag_by_nodes(
    tree: np.ndarray, nodes: np.ndarray, row_nodes: np.ndarray, bag: Bag
) -> tuple[np.ndarray, Bag]:
    """Keep the rows assigned to ``nodes``. Return each row's slot (its index into ``nodes``) and the filtered bag."""
    slot_by_node = np.full(len(tree), -1)
    slot_by_node[nodes] = np.arange(len(nodes))
    indices = np.flatnonzero((slot_by_node >= 0).take(row_nodes, mode="wrap"))
    return slot_by_node.take(_take_rows(row_nodes, indices), mode="wrap"), (
        bag if len(indices) == len(row_nodes) else subset_bag(bag, indices)
    )


def _pairwise_histograms(
    params: GrowthParams, num_nodes: int, bins: np.ndarray, slots: np.ndarray, bag: Bag
) -> Iterator[tuple]:
    """Build a joint histogram per node for two features at a time, and yield each feature's marginal histogram."""
    (rows, weights, scaled_labels), num_cells = bag, num_nodes * params.bins**2
    hist_offsets = (slots * params.bins**2).astype(np.min_scalar_type(num_cells))
    for start in range(0, params.width, 2):
        pair = bins[start : start + 2]
        cells = (
            hist_offsets
            + _take_rows(
                pair[0].astype(hist_offsets.dtype) * params.bins + pair[-1], rows
            )
        ).astype(np.int64)
        joint_hists = [
            np.bincount(cells, values, num_cells).reshape(num_nodes, params.bins, -1)
            for values in (weights, scaled_labels)
        ]
        for subscripts in ("nab->na", "nab->nb")[: len(pair)]:
            yield tuple(
                np.einsum(subscripts, joint_hist).ravel() for joint_hist in joint_hists
            )


def histograms(
    params: GrowthParams,
    places: np.ndarray,
    bins: np.ndarray,
    slots: np.ndarray,
    bag: Bag,
) -> Iterator[tuple]:
    """Yield flattened row counts and label sums by candidate feature, node and bin, in batches of features."""
    (rows, weights, scaled_labels), features = bag, params.features_at(places)
    if params.tried == params.width and len(rows) >= (len(places) + 1) * params.bins**2:
        yield tuple(
            map(
                np.concatenate,
                zip(*_pairwise_histograms(params, len(places), bins, slots, bag)),
            )
        )
        return
    cells_per_feature = len(places) * params.bins
    batch_size = min(
        params.tried, max(1, _CELLS_PER_BATCH // max(cells_per_feature, len(rows)))
    )
    index_dtype = np.min_scalar_type(batch_size * cells_per_feature)
    hist_offsets = (slots * params.bins).astype(index_dtype) + (
        cells_per_feature * np.arange(batch_size)[:, None]
    ).astype(index_dtype)
    weights = None if weights is None else np.tile(weights.astype(float), batch_size)
    scaled_labels = np.tile(scaled_labels, batch_size)
    for start in range(0, params.tried, batch_size):
        batch = slice(start, start + batch_size)
        if params.tried < params.width:
            offsets = (features[batch] * bins.shape[1]).take(slots, axis=1, mode="wrap")
            values = bins.ravel().take(np.add(offsets, rows, out=offsets), mode="wrap")
        else:
            values = _take_rows(bins[batch], rows)
        cells = (hist_offsets[: len(values)] + values).astype(np.int64).ravel()
        num_cells = len(values) * cells_per_feature
        counts = np.bincount(
            cells, None if weights is None else weights[: len(cells)], num_cells
        )
        yield counts, np.bincount(cells, scaled_labels[: len(cells)], num_cells)


def _compute_split_gains(
    params: GrowthParams,
    n_left: np.ndarray,
    sum_left: np.ndarray,
    rows: np.ndarray,
    total: np.ndarray,
) -> np.ndarray:
    """Return each split's squared-error reduction times its node's row count, or 0 if either child is too small."""
    n_right = rows - n_left
    gain = (
        sum_left / np.maximum(n_left, 1) - (total - sum_left) / np.maximum(n_right, 1)
    ) ** 2 * (n_left * n_right)
    gain[np.minimum(n_left, n_right) < params.min_leaf] = 0
    return gain


def _find_candidate_splits(
    params: GrowthParams, parents: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> list[np.ndarray]:
    """Return the histogram cells that may hold the best split, with their gains and left-child counts and sums."""
    slots = np.arange(len(counts) // params.bins) % len(parents)
    is_nonempty = counts > 0
    parent_stats = parents["rows"][slots], parents["total"][slots]
    if np.count_nonzero(is_nonempty) < _SPARSE_SHARE * len(counts):
        hist_indices = (cells := np.flatnonzero(is_nonempty)) // params.bins
        left_stats = [
            (
                values[cells].astype(np.int64).cumsum()
                - (totals.cumsum() - totals)[hist_indices]
            ).astype(float)
            for values, totals in zip((counts, sums), parent_stats)
        ]
        return [
            cells,
            _compute_split_gains(
                params,
                *left_stats,
                *(totals.astype(float)[hist_indices] for totals in parent_stats),
            ),
            *left_stats,
        ]
    left_stats = [
        values.reshape(-1, params.bins).astype(np.int64).cumsum(axis=1).astype(float)
        for values in (counts, sums)
    ]
    gains = _compute_split_gains(
        params,
        *left_stats,
        *(
            totals.astype(float).repeat(params.bins).reshape(-1, params.bins)
            for totals in parent_stats
        ),
    )
    cells = params.bins * np.arange(len(slots)) + gains.argmax(axis=1)
    return [cells, *(values.take(cells) for values in (gains, *left_stats))]


def split(
    params: GrowthParams,
    tree: np.ndarray,
    nodes: np.ndarray,
    hist_batches: Iterable[tuple],
) -> np.ndarray:
    """Return the tree with each of ``nodes`` split to minimize squared error. Ties go to the first candidate."""
    parents, cell_offset = tree[nodes], 0
    best_gain, (best_cell, left_rows, left_total) = np.zeros(len(nodes)), np.zeros(
        (3, len(nodes)), np.int64
    )
    for counts, sums in hist_batches:
        cells, gain, n_left, sum_left = _find_candidate_splits(
            params, parents, counts, sums
        )
        slots = (np.arange(len(counts) // params.bins) % len(nodes))[
            cells // params.bins
        ]
        improved_indices = np.flatnonzero(gain > best_gain[slots])
        np.maximum.at(best_gain, slots[improved_indices], gain[improved_indices])
        tied_indices = improved_indices[
            gain[improved_indices] == best_gain[slots[improved_indices]]
        ]
        split_slots, first_indices = np.unique(slots[tied_indices], return_index=True)
        best_indices = tied_indices[first_indices]
        best_cell[split_slots], left_rows[split_slots], left_total[split_slots] = (
            cell_offset + cells[best_indices],
            n_left[best_indices],
            sum_left[best_indices],
        )
        cell_offset += len(counts)

    split_slots = np.flatnonzero(best_gain > 0)
    children = np.repeat(root(), 2 * len(split_slots))
    for name, left_values in (
        ("rows", left_rows[split_slots]),
        ("total", left_total[split_slots]),
    ):
        children[name][::2], children[name][1::2] = (
            left_values,
            parents[name][split_slots] - left_values,
        )
    children["place"] = (2 * parents["place"][split_slots, None] + [0, 1]).ravel()
    parents["left"][split_slots] = len(tree) + 2 * np.arange(len(split_slots))
    parents["feature"] = params.features_at(parents["place"])[
        best_cell // (len(nodes) * params.bins), np.arange(len(nodes))
    ]
    parents["cut"], parents["gain"] = (
        best_cell % params.bins,
        best_gain * (params.unit / parents["rows"]) ** 2,
    )
    new_tree = np.concatenate([tree, children])
    new_tree[nodes] = parents
    return new_tree


def node_sums(
    params: GrowthParams,
    tree: np.ndarray,
    nodes: np.ndarray,
    bins: np.ndarray,
    row_nodes: np.ndarray,
    bag: Bag,
) -> np.ndarray:
    """Return the ``histograms`` of the rows assigned to ``nodes`` as a single array of counts and label sums."""
    batches_by_stat = zip(
        *histograms(
            params,
            tree["place"][nodes],
            bins,
            *filter_bag_by_nodes(tree, nodes, row_nodes, bag),
        )
    )
    return np.concatenate(
        [batch for batches in batches_by_stat for batch in batches], dtype=float
    ).reshape(2, params.tried, -1, params.bins)


def _node_sums_by_subtraction(
    params: GrowthParams,
    tree: np.ndarray,
    parent_hists: np.ndarray,
    bins: np.ndarray,
    row_nodes: np.ndarray,
    bag: Bag,
) -> np.ndarray:
    """Return ``node_sums`` for the newest level, computing each larger sibling as its parent minus the smaller one."""
    num_pairs = parent_hists.shape[2]
    level_start = len(tree) - 2 * num_pairs
    smaller_siblings = 2 * np.arange(num_pairs) + tree["rows"][level_start:].reshape(
        -1, 2
    ).argmin(axis=1)
    smaller_hists = node_sums(
        params, tree, level_start + smaller_siblings, bins, row_nodes, bag
    )
    hists = np.empty((2, params.tried, 2 * num_pairs, params.bins))
    hists[:, :, smaller_siblings], hists[:, :, smaller_siblings ^ 1] = (
        smaller_hists,
        parent_hists - smaller_hists,
    )
    return hists


def grow_subtree(
    params: GrowthParams,
    subtree: np.ndarray,
    bins: np.ndarray,
    row_nodes: np.ndarray,
    bag: Bag,
) -> np.ndarray:
    """Grow the nodes of ``subtree`` down to their leaves. ``bag`` must hold every row assigned to those nodes."""
    level_start, parent_hists = 0, None
    while len(
        nodes := level_start + np.flatnonzero(params.may_split(subtree[level_start:]))
    ):
        slots, active_bag = filter_bag_by_nodes(subtree, nodes, row_nodes, bag)
        if (
            params.tried < params.width
            or len(slots) < _KEPT_BIN_ROWS * len(nodes) * params.bins
        ):
            hists, hist_batches = None, histograms(
                params, subtree["place"][nodes], bins, slots, active_bag
            )
        else:
            if parent_hists is None:
                hists = node_sums(params, subtree, nodes, bins, row_nodes, bag)
            else:
                hists = _node_sums_by_subtraction(
                    params, subtree, parent_hists, bins, row_nodes, bag
                ).take(nodes - level_start, axis=2)
            batch_size = max(1, _CELLS_PER_BATCH // hists[:, 0].size)
            hist_batches = [
                hists[:, start : start + batch_size].reshape(2, -1)
                for start in range(0, params.tried, batch_size)
            ]
        level_start = len(subtree)
        subtree = split(params, subtree, nodes, hist_batches)
        bag = active_bag
        parent_hists = (
            None
            if hists is None
            else hists.compress(subtree["left"][nodes] >= 0, axis=2)
        )
        row_nodes = _children(
            subtree, subtree["left"] >= 0, bins, bag[0], nodes.take(slots)
        )
    return subtree


def attach_subtrees(
    tree: np.ndarray, subtrees: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return ``tree`` with ``subtrees`` attached, each given as a (root indices in ``tree``, subtree) pair."""
    parts, num_nodes = [tree.copy()], len(tree)
    for nodes, subtree in subtrees:
        reindexed = subtree.copy()
        reindexed["left"][reindexed["left"] >= 0] += num_nodes - len(nodes)
        parts[0][nodes] = reindexed[: len(nodes)]
        parts.append(reindexed[len(nodes) :])
        num_nodes += len(parts[-1])
    return np.concatenate(parts)


def outputs(
    params: GrowthParams, tree: np.ndarray, bins: np.ndarray, depth: float = math.inf
) -> np.ndarray:
    """Return the prediction for every row, with the tree truncated at ``depth``."""
    return params.means(tree).take(
        traverse_tree(tree, bins, np.arange(bins.shape[1]), levels=depth)
    )
