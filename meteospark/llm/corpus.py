"""Corpus table schemas and shared handling of null values and duplicate keys.

Null text is treated as empty. Operators select the columns they need before adding their own, so extra input
columns cannot cause name collisions. For results keyed by id, ``deduplicate_by_key`` determines which row is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from meteospark.execution import materialize_as_table
from meteospark.functions.values import quoted
from meteospark.operators.lookups import broadcast_if_small
from meteospark.sources.schemas import ID, TEXT, Table

DOCUMENTS = Table("documents", {"doc_id": ID, "text": TEXT})
LABELS = Table("labels", {"doc_id": ID, "quality": ID, "toxic": ID})
BENCHMARK = Table("benchmark", {"item_id": ID, "text": TEXT})
EMBEDDINGS = Table("embeddings", {"vec_id": ID, "embedding": ArrayType(DoubleType())})


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    Only the keys are shuffled unless duplicates are found.
    """
    valid_rows = df.filter(F.col(key).isNotNull())
    if (
        valid_rows.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    ):
        return valid_rows
    return (
        valid_rows.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_by)).alias("kept"))
        .select("kept.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, then deduplicate with ``deduplicate_by_key``."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``."""
    excluded_ids = _materialize_for_join(excluded_docs.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each matched document's text with ``rewrite(text, edit)``, passing its ``edits`` row as a struct.

    The ``n_chars`` column, if present, is recomputed from the new text.
    """
    edit_lookup = _materialize_for_join(
        edits.select("doc_id", F.struct("*").alias("edit"))
    )
    joined = docs.join(edit_lookup, docs["doc_id"] == edit_lookup["doc_id"], "left")
    edit = edit_lookup["edit"]
    columns = {name: docs[quoted(name)] for name in docs.columns}
    new_text = rewrite(columns["text"], edit)
    for name, new_value in {"text": new_text, "n_chars": F.length(new_text)}.items():
        if name in columns:
            columns[name] = F.when(edit.isNull(), columns[name]).otherwise(
                new_value.cast(docs.schema[name].dataType)
            )
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if it is small enough, to avoid shuffling document text."""
    return broadcast_if_small(materialize_as_table(df))
