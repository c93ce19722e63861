import random
from collections import defaultdict

import pytest

from meteospark.llm.suffix_dedup import (
    SuffixDedupSettings,
    remove_repeated_passages,
    find_repeated_spans,
)
from tests.llm.corpora import (
    Document,
    documents,
    make_edge_case_documents,
    make_random_text,
    texts_by_id,
    deduplicate_by_id,
    tokenize_words,
)


def brute_force_spans(rows: list[Document], min_words: int) -> list[tuple]:
    ngram_positions = defaultdict(list)
    covered_offsets = defaultdict(set)
    for doc_id, text in deduplicate_by_id(rows).items():
        words = tokenize_words(text)
        for start in range(len(words) - min_words + 1):
            ngram_positions[tuple(words[start : start + min_words])].append(
                (doc_id, start)
            )
    for occurrences in (
        positions for positions in ngram_positions.values() if len(positions) > 1
    ):
        for index, (doc_id, start) in enumerate(occurrences):
            covered_offsets[doc_id, index == 0].update(range(start, start + min_words))
    return sorted(
        (doc_id, start, end + 1, is_first)
        for (doc_id, is_first), offsets in covered_offsets.items()
        for start, end in zip(
            *(
                sorted(offset for offset in offsets if offset + step not in offsets)
                for step in (-1, 1)
            )
        )
    )


@pytest.mark.parametrize("seed_suffixes", [1_000, 3])
def test_repeated_spans_match_brute_force_with_many_partial_matches(
    spark, seed_suffixes
):
    rng = random.Random(2)
    rows = [
        (doc_id, make_random_text(rng, rng.randrange(120), vocabulary=3))
        for doc_id in range(60)
    ]
    rows += [(60, "same " * 40), (61, "tick tock " * 20), (62, rows[5][1])]
    settings = SuffixDedupSettings(
        min_words=9, seed_words=3, bucket_suffixes=100, seed_suffixes=seed_suffixes
    )
    spans = find_repeated_spans(documents(spark, rows), settings).collect()
    assert sorted(map(tuple, spans)) == brute_force_spans(rows, 9)


def test_default_min_span_length_is_50_words(spark):
    rng = random.Random(3)
    passage = make_random_text(rng, 50)
    short_passage = make_random_text(rng, 49)
    rows = [
        (1, f"a b {passage} c {short_passage}"),
        (2, f"{short_passage} d\n{passage}"),
        *make_edge_case_documents(),
    ]
    spans = find_repeated_spans(documents(spark, rows)).collect()
    assert sorted(map(tuple, spans)) == [(1, 2, 52, True), (2, 50, 100, False)]


def test_keeps_only_first_occurrence_of_repeated_passages(spark):
    rows = [
        (1, "a b c d e"),
        (2, "\n x\ta b  c y\nc d e z "),
        (3, "a b c d e"),
        (4, "p q r - p q r"),
        (5, None),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, [*rows, rows[0]]),
        SuffixDedupSettings(min_words=3, seed_words=2),
    )
    assert texts_by_id(deduplicated_df) == {
        1: "a b c d e",
        2: "\n x\ty\nz ",
        3: "",
        4: "p q r - ",
        5: "",
    }


def test_remove_repeated_passages_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
