"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

Jaccard similarity misses short items in long documents, so the metric is containment: the fraction of an item's word
shingles that appear in the document. Items are partitioned by size in powers of two. An item's sketch consists of
its smallest shingle hashes, and a partition's sketch size is one more than the number of missing shingles allowed
for its largest items. A document that contains an item therefore shares at least one hash with its sketch, so there
are no false negatives. Candidates are then verified against the item's full shingle set.

The benchmark is indexed in blocks of bounded size. Each block is broadcast, so documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    to_binary,
)
from meteospark.llm.corpus import (
    deduplicate_by_key,
    deduplicate_documents,
    exclude_documents,
)
from meteospark.llm.overlap import as_fraction, min_required_overlap
from meteospark.llm.words import SPLIT_DROP_PUNCTUATION, Words

_MATCH_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "item_id", "shared_shingles", "item_shingles")
    ]
)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.split(pc.utf8_lower(texts), SPLIT_DROP_PUNCTUATION).shingle_sets(
        shingle_words
    )


class ItemIndex:
    """Inverted index from sketch hashes to the benchmark items of one block."""

    def __init__(self, items: pa.Table, threshold: Fraction):
        self._ids = items["item_id"].to_pylist()
        self._shingles, self._bounds = from_binary(items["shingles"], np.uint64)
        self._sizes = np.diff(self._bounds)
        self._needed = min_required_overlap(self._sizes, threshold)

        partition_sizes = 1 << np.ceil(np.log2(self._sizes)).astype(np.int64)
        sketch_sizes = np.minimum(
            partition_sizes - min_required_overlap(partition_sizes, threshold) + 1,
            self._sizes,
        )
        self._needed_in_sketch = sketch_sizes - (self._sizes - self._needed)

        sketch_hashes = self._shingles[concat_ranges(self._bounds[:-1], sketch_sizes)]
        order = np.argsort(sketch_hashes)
        self._postings = np.repeat(np.arange(len(items)), sketch_sizes)[order]
        self._posting_bounds = find_run_offsets(sketch_hashes[order])
        self._values = HashIndex(sketch_hashes[order][self._posting_bounds[:-1]])

    def search(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (document index, item id, overlap, item size) for each item contained in a sorted shingle set."""
        hit_positions, hash_indices = self._values.find(shingles)
        doc_indices = np.searchsorted(offsets, hit_positions, "right") - 1
        for start, end in pairwise(find_run_offsets(doc_indices)):
            doc_index = doc_indices[start]
            candidates = self._candidates(hash_indices[start:end])
            overlaps = self._overlaps(
                candidates, shingles[offsets[doc_index] : offsets[doc_index + 1]]
            )
            is_match = overlaps >= self._needed[candidates]
            for item, overlap in zip(candidates[is_match], overlaps[is_match]):
                yield doc_index, self._ids[item], overlap, self._sizes[item]

    def _candidates(self, hash_indices: np.ndarray) -> np.ndarray:
        starts = self._posting_bounds[hash_indices]
        postings = self._postings[
            concat_ranges(starts, self._posting_bounds[hash_indices + 1] - starts)
        ]
        items, hit_counts = np.unique(postings, return_counts=True)
        return items[hit_counts >= self._needed_in_sketch[items]]

    def _overlaps(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        item_shingles = self._shingles[
            concat_ranges(self._bounds[items], self._sizes[items])
        ]
        is_present = (
            doc_shingles[
                np.searchsorted(doc_shingles, item_shingles) % len(doc_shingles)
            ]
            == item_shingles
        )
        return np.diff(
            sizes_to_offsets(is_present)[sizes_to_offsets(self._sizes[items])]
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    block_shingles: int = 4_000_000,
) -> DataFrame:
    """Return all (document, item) pairs where the document has at least ``min_containment`` of the item's shingles.

    Output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``. Matching
    ignores case and ASCII punctuation. Text shorter than a shingle only matches text with exactly the same word
    sequence, and text that is null or has no words never matches. Duplicate benchmark rows count once, and items
    with a null id are still searched. Null and duplicate document ids are handled by ``deduplicate_by_key``. Each
    block holds about ``block_shingles`` shingles at 8 bytes each.
    """
    threshold = as_fraction(min_containment)
    unique_docs = deduplicate_documents(docs)

    def shingle_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = to_binary(*_shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch(
                {"item_id": batch["item_id"], "shingles": shingle_sets}
            )

    unique_items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    items = unique_items.mapInArrow(
        shingle_items, "item_id long, shingles binary"
    ).filter("length(shingles) > 0")
    items = materialize_as_table(items)
    num_blocks = math.ceil(
        items.selectExpr("coalesce(sum(length(shingles)) / 8, 1)").first()[0]
        / block_shingles
    )
    block_id = F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_blocks))
    block_matches = (
        _search_block(
            unique_docs, items.filter(block_id == i), shingle_words, threshold
        )
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches).withColumn(
        "containment", F.expr("shared_shingles / item_shingles")
    )


def _search_block(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(broadcast_items.value, threshold)
        for batch in slice_batches(batches):
            doc_ids = batch["doc_id"].to_numpy()
            matches = index.search(*_shingle_sets(batch["text"], shingle_words))
            if rows := [(doc_ids[doc_index], *match) for doc_index, *match in matches]:
                yield pa.record_batch(list(zip(*rows)), _MATCH_SCHEMA)

    schema = ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
    try:
        return materialize_as_table(docs.mapInArrow(search_partition, schema))
    finally:
        broadcast_items.destroy()


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with ``deduplicate_by_key`` and drop the documents flagged by ``find_contamination``."""
    return exclude_documents(
        deduplicate_by_key(docs), find_contamination(docs, benchmark)
    )
