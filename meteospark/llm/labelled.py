"""Labelled training samples and holdout splits for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.llm.corpus import deduplicate_documents


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` falls in ``fold``, based on the CRC-32 of its string form. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, shards: int
) -> DataFrame:
    """Materialize up to ``max_rows`` examples (``text``, ``label``, ``text_hash``) in ``shards`` partitions.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels that are not 0 or 1, or have no matching document, are
    ignored. Examples are deduplicated by text, and conflicting labels resolve to 1. Sampling, partitioning and
    ordering are hash-based, so the same input produces the same model on any cluster.
    """
    unique_docs = deduplicate_documents(docs)
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        unique_docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    examples = (
        unique_docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("text_hash", F.xxhash64("text"))
    )
    shard_id = F.pmod("text_hash", F.lit(shards)).cast("int")
    return materialize(
        examples.repartitionById(shards, shard_id).sortWithinPartitions("text_hash")
    )
