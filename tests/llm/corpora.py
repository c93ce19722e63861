"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import create_small_dataframe

Document = tuple[int | None, str | None]

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "start",
    "end",
    "edit",
    "kept",
    "copies",
    "docs",
    "decisions",
    "features",
    "chunk",
    "piece",
    "component_id",
    "item_id",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> str:
    return " ".join(f"wö{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(("one", "other", ""))
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and very long texts, a very long word, a duplicate row and conflicting IDs."""
    rng = random.Random(1)
    duplicate_text = make_random_text(rng, 70)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (None, duplicate_text),
        (None, None),
        (2**40, duplicate_text),
        (2**40, duplicate_text),
        (2**40 + 1, None),
        (2**40 + 1, "Zwei Wörter 😀 \x00 İ"),
        (2**40 + 1, "A lesser text"),
        (2**40 + 2, make_random_text(rng, 200_000)),
        (2**40 + 3, "x" * 20_000),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def deduplicate_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    lowercase_words = [word.translate(_ASCII_LOWER) for word in words]
    return {
        tuple(lowercase_words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def texts_by_id(result: DataFrame) -> dict[int, str]:
    """Collect texts by ID from a DataFrame derived from ``documents``, asserting its other columns are unchanged."""
    table = result.toArrow()
    assert table.column_names == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(set(table[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS)
    texts = dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
    assert len(texts) == len(table)
    return texts
