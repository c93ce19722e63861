"""Token counts from flat files of token ids, where document boundaries are marked only by a separator id.

Files are split into blocks, and tasks find the separators in each block with one vectorised comparison. A prefix
scan then gives each block the number of preceding documents and the start offset of the document that spans into it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.shared_files import read_range

_BLOCKS_PER_TASK = 16

# The prefix scan runs within segments of this many blocks and then across segments, so it scales to any file size.
_SEGMENT_BLOCKS = 1_024


def document_lengths(
    files: DataFrame, end_id: int, id_dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Return one row per document: ``path``, ``number`` within the file, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` has ``path`` and ``length``, as returned by ``list_files``. ``id_dtype`` is the NumPy dtype of a token id.
    ``n_tokens`` excludes the separator, so consecutive separators produce an empty document. Ids after a file's last
    separator form a document with ``terminated`` set to false; trailing bytes of an incomplete id are ignored. Empty
    files and rows with nulls are skipped, and duplicate paths are read once.
    """
    id_bytes = np.dtype(id_dtype).itemsize
    file_sizes = files.groupBy("path").agg(
        F.expr(f"max(length) div {id_bytes}").alias("file_tokens")
    )
    blocks = file_sizes.filter("path IS NOT NULL AND file_tokens > 0").withColumn(
        "block", F.expr(f"explode(sequence(0L, (file_tokens - 1) div {block_tokens}))")
    )
    num_blocks = blocks.count()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_blocks / _BLOCKS_PER_TASK), min(num_blocks, parallelism), 1
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            start = row["block"] * block_tokens
            stop = min(start + block_tokens, row["file_tokens"])
            ids = np.frombuffer(
                read_range(row["path"], start * id_bytes, (stop - start) * id_bytes),
                id_dtype,
            )
            ends = start + np.flatnonzero(ids == end_id)
            if stop == row["file_tokens"] and ids[-1] != end_id:
                ends = np.append(ends, stop)
            if len(ends):
                output_row = row | {
                    "documents": len(ends),
                    "last_end": ends[-1],
                    "ends": ends,
                }
                yield pa.RecordBatch.from_pylist([output_row])

    schema = "path string, file_tokens long, block long, documents long, last_end long, ends array<long>"
    ends_by_block = materialize_as_table(
        blocks.repartition(num_partitions).mapInArrow(find_document_ends, schema)
    )
    with_offsets = ends_by_block.join(
        _scan_blocks(ends_by_block.drop("ends")), ["path", "block"]
    )
    with_bounds = with_offsets.withColumn(
        "previous", F.array_prepend("ends", F.col("end_before"))
    )
    documents = with_bounds.selectExpr(
        "*", "posexplode(arrays_zip(previous, ends)) AS (place, bounds)"
    )
    return documents.filter("place < documents").selectExpr(
        "path",
        "documents_before + place AS number",
        "bounds.previous + 1 AS start",
        "bounds.ends - bounds.previous - 1 AS n_tokens",
        "bounds.ends < file_tokens AS terminated",
    )


def summarize_files(lengths: DataFrame) -> DataFrame:
    """Aggregate ``document_lengths`` output per file: document count, token count and maximum document length."""
    return lengths.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    """Return, per block, the number of documents ending earlier in its file and the last such end offset, or -1."""

    def exclusive_scan(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *keys,
            order_col,
            F.coalesce(F.sum("documents").over(preceding_rows), F.lit(0)).alias(
                f"documents_before_{order_col}"
            ),
            F.max("last_end").over(preceding_rows).alias(f"end_before_{order_col}"),
        )

    keys = ["path", "segment"]
    blocks = blocks.withColumn("segment", F.expr(f"block div {_SEGMENT_BLOCKS}"))
    segments = blocks.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    return (
        exclusive_scan(blocks, keys, "block")
        .join(exclusive_scan(segments, ["path"], "segment"), keys)
        .selectExpr(
            "path",
            "block",
            "documents_before_segment + documents_before_block AS documents_before",
            "coalesce(end_before_block, end_before_segment, -1) AS end_before",
        )
    )
