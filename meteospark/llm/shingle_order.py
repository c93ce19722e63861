"""Sort each document's shingle set by ascending global frequency.

Frequencies are counted over the full corpus. Documents are partitioned into chunks of bounded size. Each chunk
pre-aggregates its shingle counts and shuffles them to hash buckets, which sum them and return a one-byte frequency
level per shingle. The data is packed into one row per (chunk, bucket). Buckets key shingles by a 32-bit hash; a
collision only overestimates a frequency, and any order shared by all documents yields the same similar pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meteospark.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    find_run_offsets,
    text_slices,
    to_binary,
)
from meteospark.llm.overlap import min_required_overlap
from meteospark.llm.words import Words

_CHUNK_BYTES = 6 << 20
_ROW_BYTES = 64
_MAX_TASKS = 100_000
_LEVELS_PER_DOUBLING = 6
_HALF, _BYTE, _TOP_BYTE = np.array([32, 8, 56], np.uint64)


def build_ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles``, ``n_own``, the set ``digest``, ``tokens``, ``prefix`` and ``typicality`` per ``doc_id``.

    A token is a shingle's frequency level followed by its hash, so tokens sort in the global order. ``tokens``
    excludes the ``n_own`` shingles unique to the document. Any two sets that meet ``threshold`` share a ``prefix``
    token; ``tokens`` and ``prefix`` are null if a document has too many unique shingles to meet it.
    ``typicality`` is the mean frequency level, which among near-duplicates is highest for the least modified ones.
    """
    total_bytes = (
        texts.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
        ).first()[0]
        or 0
    )
    num_partitions = max(
        math.ceil(total_bytes / _CHUNK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    processor = _ChunkProcessor(shingle_words, threshold, num_partitions)

    chunks = _distribute_groups(
        texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))),
        "chunk",
        num_partitions,
    )
    counts = chunks.applyInArrow(
        lambda docs: processor.count(docs),
        "chunk int, bucket long, keys binary, counts binary",
    )
    levels = _distribute_groups(counts, "bucket", num_partitions).applyInArrow(
        _compute_frequency_levels, "chunk int, bucket int, levels binary"
    )
    return chunks.cogroup(
        _distribute_groups(levels, "chunk", num_partitions)
    ).applyInArrow(
        lambda docs, bucket_levels: processor.order(docs, bucket_levels),
        "doc_id long, n_shingles long, n_own long, digest binary, tokens binary, prefix array<long>, typicality double",
    )


def _distribute_groups(
    df: DataFrame, group_column: str, num_groups: int
) -> GroupedData:
    """Group by an integer id with one partition per group, spreading groups evenly if they exceed ``_MAX_TASKS``.

    Hash partitioning so few keys would cause skew, leaving some partitions empty and others several times too large.
    """
    with_group_id = df.withColumn(group_column, F.col(group_column).cast("int"))
    return with_group_id.repartitionById(
        min(num_groups, _MAX_TASKS), group_column
    ).groupBy(group_column)


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return each key's log-scaled frequency level, which is 0 for a shingle that occurs in only one document."""
    keys, offsets = from_binary(bucket["keys"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, from_binary(bucket["counts"], np.uint32)[0])
    levels = np.minimum(np.ceil(np.log2(totals) * _LEVELS_PER_DOUBLING), 255).astype(
        np.uint8
    )
    return bucket.select(["chunk", "bucket"]).append_column(
        "levels", to_binary(levels[key_indices], offsets)
    )


@dataclass(frozen=True)
class _ChunkProcessor:
    """Per-chunk processing before and after the global frequency aggregation."""

    shingle_words: int
    threshold: Fraction
    buckets: int

    def count(self, docs: pa.Table) -> pa.Table:
        keys, counts = np.unique(self._keys(self._sets(docs)[0]), return_counts=True)
        buckets = (keys >> _HALF).view(np.int64)
        offsets = find_run_offsets(buckets)
        return pa.table(
            {
                "chunk": pa.repeat(docs["chunk"][0], len(offsets) - 1),
                "bucket": buckets[offsets[:-1]],
                "keys": to_binary(keys.astype(np.uint32), offsets),
                "counts": to_binary(counts.astype(np.uint32), offsets),
            }
        )

    def order(self, docs: pa.Table, bucket_levels: pa.Table) -> pa.Table:
        shingles, offsets = self._sets(docs)
        _, key_indices = np.unique(self._keys(shingles), return_inverse=True)
        levels = from_binary(bucket_levels.sort_by("bucket")["levels"], np.uint8)[0][
            key_indices
        ]
        tokens = levels.astype(np.uint64) << _TOP_BYTE | shingles >> _BYTE

        sizes = np.diff(offsets)
        unique_counts = np.diff(sizes_to_offsets(levels == 0)[offsets])
        prefix_sizes = (
            np.minimum(sizes - min_required_overlap(sizes, self.threshold) + 1, sizes)
            - unique_counts
        )
        shared_tokens = [None] * len(docs)
        prefixes = [None] * len(docs)
        for row in np.flatnonzero(prefix_sizes > 0):
            sorted_tokens = np.sort(tokens[offsets[row] : offsets[row + 1]])[
                unique_counts[row] :
            ]
            shared_tokens[row], prefixes[row] = sorted_tokens.tobytes(), sorted_tokens[
                : prefix_sizes[row]
            ].view(np.int64)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "n_own": unique_counts,
                "digest": pa.array(digests, pa.binary()),
                "tokens": pa.array(shared_tokens, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "typicality": np.diff(sizes_to_offsets(levels)[offsets])
                / np.maximum(sizes, 1),
            }
        )

    def _sets(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.ascii_lower(docs["text"])
        slices = (
            Words.split(texts[rows]).shingle_sets(self.shingle_words)
            for rows in text_slices(texts)
        )
        shingles, offsets = zip(*slices)
        return np.concatenate(shingles), sizes_to_offsets(
            np.concatenate(list(map(np.diff, offsets)))
        )

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket id into the high 32 bits and its aggregation key into the low 32 bits."""
        return (
            (shingles >> _HALF) * np.uint64(self.buckets)
        ) >> _HALF << _HALF | shingles.astype(np.uint32)
