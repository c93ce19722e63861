"""Exact Jaccard similarity self-join over documents' word n-gram sets, using prefix trees.

1. Shingles are sorted in a global order, rarest first, and identical sets are deduplicated to one representative.
2. ``set_groups`` groups candidate sets into blocks of bounded size.
3. Each task indexes one block in a ``PrefixTree`` and probes it with another. For each set it emits a link count
   and one spanning forest edge. Matching pairs are never materialized.

Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles, or its whole
word sequence if that is shorter than a shingle. Documents, including exact duplicates, are linked when their
similarity meets the threshold. Text that is null or has no words has an empty set and no links. Null and duplicate
ids are handled by ``deduplicate_by_key``.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.arrays import from_binary
from meteospark.llm.components import connected_components
from meteospark.llm.corpus import (
    deduplicate_by_key,
    deduplicate_documents,
    exclude_documents,
)
from meteospark.llm.overlap import as_fraction
from meteospark.llm.prefix_tree import PrefixTree, Probes
from meteospark.llm.set_groups import (
    BlockingSettings,
    build_candidate_groups,
    build_pivot_cells,
    remaining_cells,
    mark_settled_members,
)
from meteospark.llm.shingle_order import build_ordered_sets
from meteospark.operators.lookups import Lookup

_LINK_SCHEMA = "set_id long, root_id long, links long"

# Maximum number of entries in the token-by-probe membership matrix.
_PROBE_CELLS = 32 << 20


@dataclass(frozen=True)
class JoinSettings:
    shingle_words: int = 5
    min_similarity: float = 0.8
    blocking: BlockingSettings = BlockingSettings()


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A large near-duplicate cluster is first joined against its most representative members (pivots), which usually
    connects it in linear time. A second pass compares only the pairs that could still merge components, which keeps
    the result exact.
    """
    sets = _ShingleSets(docs, settings)
    cells, remaining_members = build_pivot_cells(sets.members, settings.blocking)
    components = _find_components(sets.join(cells, once=False))
    if remaining_members is not None:
        cells = remaining_cells(
            mark_settled_members(remaining_members, components, sets.threshold),
            settings.blocking,
        )
        components = _find_components(
            sets.join(cells, once=True).drop("links").union(components)
        )
    return sets.per_document(components).select("doc_id", "n_shingles", "component_id")


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return the ``find_near_duplicates`` result plus ``n_links``, the number of other documents each one matches.

    Every link between distinct sets is verified, so the cost grows with the number of such links.
    """
    sets = _ShingleSets(docs, settings)
    cells = remaining_cells(
        sets.members.withColumn("settled", F.lit(False)), settings.blocking
    )
    matches = materialize_as_table(sets.join(cells, once=True))
    set_results = (
        matches.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(matches), "set_id", "left")
    )
    n_links = F.expr("copies - 1 + coalesce(links, 0) AS n_links")
    return sets.per_document(set_results).select(
        "doc_id", "n_shingles", "component_id", n_links
    )


def remove_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs`` with ``deduplicate_by_key`` and keep the document with the smallest id in each component."""
    return exclude_documents(
        deduplicate_by_key(docs),
        find_near_duplicates(docs, settings).filter("doc_id != component_id"),
    )


class _ShingleSets:
    """Materialized shingle sets.

    For each non-empty set, ``set_id`` is the smallest id of the documents that share it and ``copies`` is their count.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings):
        self.threshold = as_fraction(settings.min_similarity)
        sets = materialize_as_table(
            build_ordered_sets(
                deduplicate_documents(docs), settings.shingle_words, self.threshold
            )
        )
        by_digest = sets.filter("n_shingles > 0").groupBy("digest")
        duplicates = by_digest.agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        ).filter("copies > 1")
        defaults = {
            "set_id": F.coalesce("set_id", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
        self._all = (
            Lookup(duplicates, ["digest"], materialize_as_table)
            .join_to(sets)
            .withColumns(defaults)
        )
        self._distinct = self._all.filter("doc_id = set_id AND prefix IS NOT NULL")
        self.members = build_candidate_groups(self._distinct)

    def join(self, cells: DataFrame, once: bool) -> DataFrame:
        """Join the sets in each cell. If ``once`` is true, count a pair only in the group of its first shared token."""
        threshold = self.threshold
        cell_keys = ["leader", "tree", "probing"]
        cell_members = cells.select(
            *cell_keys, "block", "set_id", "n_shingles", "entries"
        )
        by_cell = cell_members.join(
            self._distinct.select("set_id", "copies", "tokens"), "set_id"
        ).groupBy(cell_keys)
        return by_cell.applyInArrow(
            lambda cell: _join_cell(cell, threshold, once), _LINK_SCHEMA
        )

    def per_document(self, set_results: DataFrame) -> DataFrame:
        documents = self._all.select("doc_id", "n_shingles", "set_id", "copies")
        joined = Lookup(set_results, ["set_id"], materialize_as_table).join_to(
            documents
        )
        return joined.withColumn("component_id", F.coalesce("component_id", "set_id"))


def _find_components(matches: DataFrame) -> DataFrame:
    return connected_components(matches.select("set_id", "root_id")).withColumnRenamed(
        "doc_id", "set_id"
    )


def _join_cell(cell: pa.Table, threshold: Fraction, once: bool) -> pa.Table:
    """Join two blocks of a group, or self-join one. Each link is weighted by the matched set's ``copies``."""
    ids, sizes, copies, block = (
        cell[name].to_numpy() for name in ("set_id", "n_shingles", "copies", "block")
    )
    build_rows, probe_rows = (
        np.flatnonzero(block == cell[side][0].as_py()) for side in ("tree", "probing")
    )
    tokens, offsets = from_binary(cell["tokens"], np.uint64)
    universe, token_ids = np.unique(tokens, return_inverse=True)
    sets = np.split(token_ids, offsets[1:-1])
    first_token_mask = np.full(len(universe), not once)
    first_token_mask[
        np.searchsorted(
            universe,
            cell["entries"].combine_chunks().flatten().to_numpy().view(np.uint64),
        )
    ] = True

    roots = ids.copy()
    link_counts = np.zeros_like(ids)
    tree = PrefixTree([sets[row] for row in build_rows], sizes[build_rows])
    batch_size = max(_PROBE_CELLS // len(universe), 1)
    for start in range(0, len(probe_rows) if len(build_rows) else 0, batch_size):
        batch_rows = probe_rows[start : start + batch_size]
        probes = Probes(
            [sets[row] for row in batch_rows], sizes[batch_rows], len(universe)
        )
        for set_index, matched_probes in tree.join(probes, threshold, first_token_mask):
            row, matched_rows = build_rows[set_index], batch_rows[matched_probes]
            matched_rows = matched_rows[
                (block[matched_rows] != block[row]) | (matched_rows < row)
            ]
            link_counts[row] += copies[matched_rows].sum()
            link_counts[matched_rows] += copies[row]
            roots_to_merge = np.append(roots[matched_rows], roots[row])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": ids, "root_id": roots, "links": link_counts}).filter(
        link_counts > 0
    )
