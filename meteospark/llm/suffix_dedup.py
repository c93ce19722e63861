"""Find and remove duplicate passages with a word-level sparse suffix array.

A passage is ``min_words`` consecutive words. Its minimiser (seed) is its ``seed_words``-word n-gram with the
smallest hash. This depends only on content, so identical passages select the same offset, and only suffixes that
start at a minimiser need to be indexed: about one in twenty.

1. Count suffixes by seed. A suffix with a unique seed cannot match, so its words are never shuffled.
2. Sort the remaining suffixes in buckets of bounded size and compare adjacent ones word by word to the right. Then
   extend the matches to the left, one word at a time, keeping the suffixes sorted.
3. Salt skewed seeds across several buckets. Each bucket emits one fingerprint per distinct passage of those seeds,
   and the fingerprints are then matched across buckets.

The result is equivalent to an all-pairs comparison of the passages in the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    to_padded_matrix,
    to_binary,
)
from meteospark.llm.corpus import (
    deduplicate_by_key,
    deduplicate_documents,
    apply_text_edits,
)
from meteospark.llm.words import Words, hash_ngrams, hash_rows
from meteospark.operators.lookups import GROUP_ROWS, salted_join

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MATCH_SCHEMA = "doc_id long, start_word long, end_word long, is_first boolean, repeated boolean, fingerprint long"


@dataclass(frozen=True)
class SuffixDedupSettings:
    """``bucket_suffixes`` is the target suffix count per bucket; ``seed_suffixes`` is the target per salted seed."""

    min_words: int = 50
    seed_words: int = 12
    bucket_suffixes: int = 20_000
    seed_suffixes: int = 1_000

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError(
                "A seed has at least one word, and at most as many as a passage."
            )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a minimiser from the start of its passage."""
        return self.min_words - self.seed_words


def find_repeated_spans(
    docs: DataFrame, settings: SuffixDedupSettings = SuffixDedupSettings()
) -> DataFrame:
    """Return the maximal spans covered by passages that occur more than once, within or across documents.

    The columns are ``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``is_first``. A passage's first
    occurrence is the one with the smallest id and position; first and later occurrences form separate spans, which
    may overlap. Words are split on ASCII whitespace and compared case-sensitively. Null, empty and short texts
    produce no spans; null and duplicate ids are handled as in ``deduplicate_by_key``.
    """
    unique_docs = deduplicate_documents(docs)
    suffixes = materialize_as_table(_build_sparse_suffixes(unique_docs, settings))
    seed_counts = (
        suffixes.groupBy("seed")
        .agg(F.count("*").alias(GROUP_ROWS))
        .filter(F.col(GROUP_ROWS) > 1)
    )
    seed_counts = materialize_as_table(seed_counts)
    salt_counts = seed_counts.select(
        "seed", F.ceil(F.col(GROUP_ROWS) / settings.seed_suffixes).alias("shares")
    )
    candidates = _add_word_hashes(
        unique_docs,
        salted_join(suffixes, salt_counts, ["seed"], sizes=seed_counts),
        settings,
    )

    num_candidates = seed_counts.agg(F.sum(GROUP_ROWS)).first()[0] or 1
    salt = F.pmod(F.xxhash64("doc_id", "start"), "shares")
    bucket = F.pmod(
        F.xxhash64("seed", salt),
        F.lit(math.ceil(num_candidates / settings.bucket_suffixes)),
    )
    buckets = candidates.withColumn("bucket", bucket).drop("seed").groupBy("bucket")
    matches = materialize_as_table(
        buckets.applyInArrow(
            lambda table: _match_bucket(table, settings), _MATCH_SCHEMA
        )
    )
    return _merge_spans(_resolve_cross_bucket_matches(matches))


def remove_repeated_passages(
    docs: DataFrame, settings: SuffixDedupSettings = SuffixDedupSettings()
) -> DataFrame:
    """Deduplicate ``docs`` by key and remove later occurrences of each passage, including trailing whitespace."""
    duplicate_spans = find_repeated_spans(docs, settings).filter("NOT is_first")
    previous_end = F.lag("end_word", default=0).over(
        Window.partitionBy("doc_id").orderBy("start_word")
    )
    gaps = duplicate_spans.select(
        "doc_id",
        "end_word",
        F.struct(previous_end.alias("start"), "start_word").alias("gap"),
    )
    edits = gaps.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("gap")).alias("kept"),
        F.max("end_word").alias("tail"),
    )

    def remove_spans(text: Column, edit: Column) -> Column:
        def concat_retained_words(words: Column) -> Column:
            segments = F.transform(
                edit.kept,
                lambda gap: F.slice(words, gap.start + 1, gap.start_word - gap.start),
            )
            return F.concat_ws(
                "", F.flatten(segments), F.slice(words, edit.tail + 1, F.size(words))
            )

        split_once = F.array(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0))
        return F.concat(
            F.regexp_extract(text, r"^\s*", 0),
            F.transform(split_once, concat_retained_words)[0],
        )

    return apply_text_edits(deduplicate_by_key(docs), edits, remove_spans)


def _find_minimisers(seeds: np.ndarray, max_offset: int) -> np.ndarray:
    """Return the index of the leftmost minimum in the window of ``max_offset + 1`` seeds starting at each position."""
    window_min = seeds & ~_LOW_32_BITS_MASK | np.arange(len(seeds), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, max_offset + 1 - window_size):
        window_min[:-step] = np.minimum(window_min[:-step], window_min[step:])
        window_size += step
    return (window_min & _LOW_32_BITS_MASK).view(np.int64)


def _build_sparse_suffixes(docs: DataFrame, settings: SuffixDedupSettings) -> DataFrame:
    """Return one row per minimiser: its ``passages`` count, the first one's ``start``, and its offset ``lead`` from it."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"])
            seeds = hash_ngrams(words.hashes, settings.seed_words)
            passage_starts = np.flatnonzero(words.remaining >= settings.min_words)
            minimisers = _find_minimisers(seeds, settings.reach)[passage_starts]
            run_offsets = find_run_offsets(minimisers)
            seed_positions = minimisers[run_offsets[:-1]]
            starts = passage_starts[run_offsets[:-1]]
            doc_indices = words.owners[seed_positions]
            yield pa.record_batch(
                {
                    "seed": seeds[seed_positions].view(np.int64),
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts - words.bounds[doc_indices],
                    "lead": seed_positions - starts,
                    "passages": np.diff(run_offsets),
                }
            )

    return docs.mapInArrow(
        extract_suffixes, "seed long, doc_id long, start long, lead long, passages long"
    )


def _add_word_hashes(
    docs: DataFrame, suffixes: DataFrame, settings: SuffixDedupSettings
) -> DataFrame:
    """Add a ``words`` column with the 32-bit hashes of the words in each suffix's passages."""
    fields = [name for name in suffixes.columns if name != "doc_id"]
    suffixes_by_doc = suffixes.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("suffixes")
    )

    def append_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"])
            rows = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["suffixes"].value_lengths().to_numpy()
            )
            sizes = rows["passages"].to_numpy() + settings.min_words - 1
            hashes = words.hashes.astype(np.uint32)[
                concat_ranges(
                    words.bounds[doc_indices] + rows["start"].to_numpy(), sizes
                )
            ]
            rows = rows.append_column("doc_id", batch["doc_id"].take(doc_indices))
            yield rows.append_column(
                "words", to_binary(hashes, sizes_to_offsets(sizes))
            )

    schema = ", ".join(
        [*(f"{name} long" for name in fields), "doc_id long", "words binary"]
    )
    return docs.join(suffixes_by_doc, "doc_id").mapInArrow(append_hashes, schema)


def _compare_neighbours(
    word_matrix: np.ndarray, is_passage_start: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the passage starts in ``word_matrix``: repeated passages and first occurrences by row.

    Each row is a suffix with its preceding words, and seeds are aligned to the last column of ``is_passage_start``.
    Stable-sorting already sorted suffixes by the preceding word orders the suffixes that start one word earlier.
    """
    seed_column = is_passage_start.shape[1] - 1
    is_repeated, is_first = np.zeros((2, *is_passage_start.shape), bool)
    suffixes = np.ascontiguousarray(word_matrix[:, seed_column:])
    order = np.argsort(suffixes.view(f"S{suffixes[0].nbytes}").ravel())
    for column in range(seed_column, -1, -1):
        order = order[np.argsort(word_matrix[order, column], kind="stable")]
        rows = order[is_passage_start[order, column]]
        if len(rows):
            passages = word_matrix[rows, column : column + min_words]
            run_offsets = np.flatnonzero(
                np.concatenate(
                    [[True], (passages[1:] != passages[:-1]).any(axis=1), [True]]
                )
            )
            is_repeated[rows, column] = np.repeat(
                np.diff(run_offsets) > 1, np.diff(run_offsets)
            )
            is_first[np.minimum.reduceat(rows, run_offsets[:-1]), column] = True
    return is_repeated, is_first


def _match_bucket(suffixes: pa.Table, settings: SuffixDedupSettings) -> pa.Table:
    """Return runs of repeated passages, plus a ``fingerprint`` row for each passage that may occur in other buckets."""
    suffixes = suffixes.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    starts, seed_offsets, passage_counts, salt_counts = (
        suffixes[name].to_numpy() for name in ("start", "lead", "passages", "shares")
    )
    word_hashes, offsets = from_binary(suffixes["words"], np.uint32)
    left_padding = settings.reach - seed_offsets
    word_matrix = to_padded_matrix(
        word_hashes, np.diff(offsets), settings.reach + settings.min_words, left_padding
    )
    is_passage_start = to_padded_matrix(
        np.ones(passage_counts.sum(), bool),
        passage_counts,
        settings.reach + 1,
        left_padding,
    )
    is_repeated, is_first = _compare_neighbours(
        word_matrix, is_passage_start, settings.min_words
    )

    is_unresolved = is_first & (salt_counts > 1)[:, None]
    rows, columns = np.nonzero(is_repeated | is_unresolved)
    indices = np.arange(len(rows))
    run_offsets = find_run_offsets(
        rows,
        columns - indices,
        is_first[rows, columns],
        np.where(is_unresolved[rows, columns], indices, -1),
    )
    rows = rows[run_offsets[:-1]]
    columns = columns[run_offsets[:-1]]
    span_starts = starts[rows] + columns - left_padding[rows]
    windows = np.lib.stride_tricks.sliding_window_view(
        word_matrix, settings.min_words, axis=1
    )
    return pa.table(
        {
            "doc_id": suffixes["doc_id"].take(rows),
            "start_word": span_starts,
            "end_word": span_starts + np.diff(run_offsets) + settings.min_words - 1,
            "is_first": is_first[rows, columns],
            "repeated": is_repeated[rows, columns],
            "fingerprint": pa.array(
                hash_rows(windows[rows, columns]).view(np.int64),
                mask=~is_unresolved[rows, columns],
            ),
        }
    )


def _resolve_cross_bucket_matches(matches: DataFrame) -> DataFrame:
    columns = ["doc_id", "start_word", "end_word", "is_first"]
    position = F.struct("doc_id", "start_word")
    unresolved = matches.filter("fingerprint IS NOT NULL")
    is_repeated = (F.count("*") > 1) | F.bool_or("repeated")
    passages = unresolved.groupBy("fingerprint").agg(
        F.min(position).alias("first"), is_repeated.alias("twice")
    )
    resolved = salted_join(unresolved, passages.filter("twice"), ["fingerprint"])
    resolved = resolved.withColumn("is_first", position == F.col("first"))
    return (
        matches.filter("fingerprint IS NULL")
        .select(columns)
        .union(resolved.select(columns))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("doc_id", "is_first").orderBy("start_word")
    previous_max_end = F.max("end_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.withColumn(
        "after_gap", F.col("start_word") > previous_max_end
    )
    with_span_id = with_gap_flag.withColumn(
        "stretch", F.count_if("after_gap").over(span_window)
    )
    merged = with_span_id.groupBy("doc_id", "is_first", "stretch").agg(
        F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")
    )
    return merged.select("doc_id", "start_word", "end_word", "is_first")
