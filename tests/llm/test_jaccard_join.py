import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteospark.execution import create_small_dataframe
from meteospark.llm import jaccard_join as join_module
from meteospark.llm.components import connected_components
from meteospark.llm.jaccard_join import (
    JoinSettings,
    jaccard_join,
    find_near_duplicates,
    remove_near_duplicates,
)
from meteospark.llm.prefix_tree import PrefixTree, Probes
from meteospark.llm.set_groups import BlockingSettings, remaining_cells
from meteospark.llm.shingle_order import build_ordered_sets
from tests.llm.corpora import (
    Document,
    documents,
    mutate_text,
    make_edge_case_documents,
    make_random_text,
    shingles,
    texts_by_id,
    deduplicate_by_id,
    tokenize_words,
)
from tests.support import LARGE_SCALE_CONF, spark_settings

SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 1)),
    min_size=1,
    max_size=12,
)


def brute_force_jaccard_join(
    rows: list[Document], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(tokenize_words(text), shingle_size)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    component_ids, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


def make_near_duplicate_clusters(rng: random.Random) -> list[Document]:
    """Generate a skewed corpus of near-duplicate documents.

    One cluster holds a third of the rows. The rest include small clusters, a chain of overlapping
    texts, and many documents that share a passage.
    """
    base_text = make_random_text(rng, 70)
    shared_passage = make_random_text(rng, 30)
    chain_words = make_random_text(rng, 120).split()
    texts = [mutate_text(rng, base_text, rng.randrange(5)) for _ in range(60)]
    texts += [
        mutate_text(rng, text, num_edits)
        for text in (make_random_text(rng, 90) for _ in range(12))
        for num_edits in (0, 0, 1, 2, 9)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 60, 3)]
    texts += [
        f"{make_random_text(rng, rng.randrange(1, 30))} {shared_passage}"
        for _ in range(35)
    ]
    texts += ["Two Words", "two\twords", "two words more", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_join_matches_brute_force(indexed_sets, probe_sets, threshold):
    def to_arrays(sets: list) -> tuple:
        return [np.array(sorted(tokens)) for tokens, _ in sets], np.array(
            [len(tokens) + singletons for tokens, singletons in sets]
        )

    matches = PrefixTree(*to_arrays(indexed_sets)).join(
        Probes(*to_arrays(probe_sets), universe=10), threshold, np.ones(10, bool)
    )
    assert sorted(
        (indexed_id, probe_id)
        for indexed_id, probe_ids in matches
        for probe_id in probe_ids
    ) == [
        (indexed_id, probe_id)
        for indexed_id, (indexed_tokens, indexed_singletons) in enumerate(indexed_sets)
        for probe_id, (probe_tokens, probe_singletons) in enumerate(probe_sets)
        if len(indexed_tokens & probe_tokens)
        >= threshold
        * (len(indexed_tokens | probe_tokens) + indexed_singletons + probe_singletons)
    ]


def test_jaccard_join_matches_brute_force_on_clusters_and_edge_cases(spark):
    rows = make_near_duplicate_clusters(random.Random(4)) + make_edge_case_documents()
    result = jaccard_join(documents(spark, rows), JoinSettings(4, 0.85)).collect()
    assert sorted(map(tuple, result)) == brute_force_jaccard_join(
        rows, 4, Fraction(85, 100)
    )


def test_blocking_skewed_cluster_counts_each_edge_exactly_once(spark):
    rows = make_near_duplicate_clusters(random.Random(5))
    with spark_settings(spark, LARGE_SCALE_CONF):
        result = jaccard_join(
            documents(spark, rows), JoinSettings(blocking=BlockingSettings(4))
        ).collect()
    assert sorted(map(tuple, result)) == brute_force_jaccard_join(
        rows, 5, Fraction(4, 5)
    )


def test_deduplication_keeps_min_id_per_component(spark):
    rows = make_near_duplicate_clusters(random.Random(6))
    deduplicated = texts_by_id(
        remove_near_duplicates(
            documents(spark, rows), JoinSettings(blocking=BlockingSettings(2, pivots=1))
        )
    )
    assert set(deduplicated) == {
        component_id
        for _, _, component_id, _ in brute_force_jaccard_join(rows, 5, Fraction(4, 5))
    }


def test_connects_large_cluster_without_cross_block_comparisons(spark, monkeypatch):
    """Every variant is similar to the original, which has the largest ID, but few are similar to each other."""
    rng, cell_counts = random.Random(18), []
    original = make_random_text(rng, 100)
    rows = list(
        enumerate([*(mutate_text(rng, original, 2) for _ in range(3_000)), original])
    )

    def spy_remaining_cells(*args):
        cells_df = remaining_cells(*args)
        cell_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(join_module, "remaining_cells", spy_remaining_cells)
    assert {
        row.component_id
        for row in find_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert cell_counts == [0]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (size, " ".join(f"{prefix}{n}" for n in range(size)))
        for prefix, size in zip("aabb", (17, 20, 33, 39))
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), JoinSettings(1, 0.85)
    ).select("doc_id", "component_id")
    assert dict(result_df.collect()) == {17: 17, 20: 17, 33: 33, 39: 39}


def test_jaccard_join_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), JoinSettings(min_similarity=0))


def test_connected_components_on_long_paths(spark):
    odd_nodes = random.Random(7).sample(range(1, 60, 2), 30)
    edges = [*pairwise(odd_nodes), *pairwise(range(0, 60, 2)), (99, 99)]
    result = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, result)) == [(node, node % 2) for node in range(2, 60)]


def test_build_ordered_sets_avoids_partition_skew_on_duplicate_texts(spark):
    parallelism = spark.sparkContext.defaultParallelism
    docs_df = spark.range(500 * parallelism).selectExpr(
        "id AS doc_id", "'one and the same text' AS text"
    )
    sets_df = build_ordered_sets(docs_df, 4, Fraction(4, 5))
    partition_sizes = [
        count for _, count in sets_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == parallelism and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
