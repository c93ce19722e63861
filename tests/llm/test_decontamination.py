import random
import re
import string

import pytest

from meteospark.execution import create_small_dataframe
from meteospark.llm.decontamination import find_contamination, remove_contaminated
from tests.llm.corpora import (
    documents,
    mutate_text,
    make_edge_case_documents,
    make_random_text,
    shingles,
    texts_by_id,
    deduplicate_by_id,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalized_shingles(text: str | None) -> set:
    return shingles(
        tokenize_words(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
        ),
        5,
    )


@pytest.mark.parametrize("block_shingles", [1_000_000, 700])
def test_find_contamination_matches_brute_force_across_item_sizes(
    spark, block_shingles
):
    rng = random.Random(8)
    items = [
        (size, make_random_text(rng, size))
        for size in (3, 5, 6, 9, 14, 20, 21, 36, 37, 70, 133, 400, 900)
    ]
    rows = [
        (
            100 * size + num_edits,
            f"{make_random_text(rng, rng.choice((0, 30, 3_000)))} {mutate_text(rng, text, num_edits)}",
        )
        for size, text in items
        for num_edits in (0, 1, 2, 3, 6, 17, 40)
    ]
    rows += [
        (1, items[0][1]),
        (2, f"“Quote”: ({items[5][1].upper().replace(' ', ', ')})"),
        *make_edge_case_documents(),
    ]
    items += [(1, None), (2, "?!"), items[4], (15, items[4][1]), (None, items[6][1])]

    actual_df = find_contamination(
        documents(spark, rows),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        block_shingles=block_shingles,
    )
    benchmark_shingles = [
        (item_id, normalized_shingles(text)) for item_id, text in set(items)
    ]
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, normalized_shingles(text))
            for doc_id, text in deduplicate_by_id(rows).items()
        )
        for item_id, item_shingles in benchmark_shingles
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    assert {1, 2} < {row[0] for row in expected} and any(
        row[-1] < 0.85 for row in expected
    )
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)


def test_removes_contaminated_documents_and_handles_empty_inputs(spark):
    rows = [(1, "so what is two and two then"), (2, "what is two and three"), (3, None)]
    docs_df = documents(spark, rows)
    benchmark_df = create_small_dataframe(
        spark, [(7, "What is two and two?")], ITEMS_SCHEMA
    )
    assert texts_by_id(remove_contaminated(docs_df, benchmark_df)) == deduplicate_by_id(
        rows[1:]
    )
    assert texts_by_id(
        remove_contaminated(docs_df, benchmark_df.limit(0))
    ) == deduplicate_by_id(rows)
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
