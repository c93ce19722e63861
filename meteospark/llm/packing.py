"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit decreasing.
A lower bound either proves its sequence count optimal or shows an optimality gap. Partitions with a gap are paired.
Each pair repacks the pieces of its underfilled sequences and, if that reduces the sequence count, distributes the new
sequences between the two. Only lengths are shuffled; token ids are not shuffled until ``assemble_sequences``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.errors import DataQualityError
from meteospark.execution import materialize_as_table
from meteospark.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    to_binary,
)
from meteospark.llm.bin_packing import best_fit_decreasing, lower_bound
from meteospark.llm.corpus import deduplicate_documents
from meteospark.llm.tokens import ENCODING_BYTES, Vocabulary
from meteospark.operators.lookups import broadcast_if_small

_PACKED_SCHEMA = "doc_id long, piece int, length long, partition long, bin long, offset long, lower_bound long"

# Partitions are paired within groups of this many consecutive ids, so pairing is also distributed across tasks.
_NEIGHBOURHOOD = 1_024

_PIECES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingSettings:
    sequence_tokens: int = 2_048
    partition_pieces: int = 50_000
    exchange_rounds: int = 3


@dataclass(frozen=True)
class PackingResult:
    """Sequence assignments and per-partition packing statistics.

    ``placements`` has ``doc_id``, ``piece``, ``sequence_id`` and ``offset``; pieces are contiguous from offset 0.
    ``certificates`` has one row per ``partition``, with its number of ``sequences`` and their ``lower_bound``.
    """

    placements: DataFrame
    certificates: DataFrame


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_token_id: int, sequence_tokens: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces of ``sequence_tokens`` tokens.

    The last piece may be shorter. Output columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (encoded
    as little-endian 32-bit integers). Null or empty text produces one piece containing only ``eos_token_id``. Null
    and duplicate document ids are handled by ``deduplicate_by_key``.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, ENCODING_BYTES):
            encoder = encoder or vocabulary.encoder()
            token_ids, doc_offsets = encoder.encode(batch["text"], eos_token_id)
            counts = -(-np.diff(doc_offsets) // sequence_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * sequence_tokens,
                len(token_ids),
            )
            pieces = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * sequence_tokens,
                "length": np.diff(piece_offsets),
                "ids": to_binary(token_ids, piece_offsets),
            }
            yield from pa.table(pieces).to_batches(_PIECES_PER_BATCH)

    return deduplicate_documents(docs).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> PackingResult:
    """Pack materialized ``chunk_documents`` output into sequences, breaking length ties by ``doc_id`` and ``piece``."""
    capacity = settings.sequence_tokens
    num_pieces, max_length = pieces.selectExpr(
        "greatest(count(*), 1)", "coalesce(max(length), 0)"
    ).first()
    if max_length > capacity:
        raise DataQualityError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}."
        )
    partition_id = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(math.ceil(num_pieces / settings.partition_pieces)),
    )
    by_partition = pieces.select(
        "doc_id", "piece", "length", partition_id.alias("partition")
    ).groupBy("partition")
    packed = materialize_as_table(
        by_partition.applyInArrow(
            lambda table: _pack_partition(table, capacity), _PACKED_SCHEMA
        )
    )

    prev_num_sequences = math.inf
    for round_number in range(settings.exchange_rounds):
        partition_stats = materialize_as_table(_summarize_partitions(packed))
        num_sequences, num_with_gap = partition_stats.selectExpr(
            "sum(sequences)", "count_if(sequences > lower_bound)"
        ).first()
        if num_with_gap < 2 or num_sequences == prev_num_sequences:
            break
        paired = packed.join(
            broadcast_if_small(_pairs(partition_stats, round_number)),
            "partition",
            "left",
        )
        by_pair = paired.filter("pair IS NOT NULL").groupBy("pair")
        repacked = by_pair.applyInArrow(
            lambda table: _repack_partition_pair(table, capacity), _PACKED_SCHEMA
        )
        packed = materialize_as_table(
            repacked.unionByName(paired.filter("pair IS NULL").drop("pair"))
        )
        prev_num_sequences = num_sequences

    placements = packed.selectExpr(
        "doc_id", "piece", "shiftleft(partition, 32) + bin AS sequence_id", "offset"
    )
    return PackingResult(placements, _summarize_partitions(packed))


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    placed_pieces = pieces.select("doc_id", "piece", "ids").join(
        placements, ["doc_id", "piece"]
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _summarize_partitions(packed: DataFrame) -> DataFrame:
    return packed.groupBy("partition").agg(
        (F.max("bin") + 1).alias("sequences"), F.max("lower_bound").alias("lower_bound")
    )


def _pairs(partition_stats: DataFrame, round_number: int) -> DataFrame:
    """Assign ``pair`` ids to partitions with an optimality gap, seeding the pairing with ``round_number``."""
    group_start = F.col("partition") - F.col("partition") % _NEIGHBOURHOOD
    window = Window.partitionBy(group_start).orderBy(
        F.xxhash64("partition", F.lit(round_number))
    )
    pair_id = group_start + F.shiftright(F.row_number().over(window) - 1, 1)
    return partition_stats.filter("sequences > lower_bound").select(
        "partition", pair_id.alias("pair")
    )


def _sort_by_key(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    table = _sort_by_key(table)
    bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
    return _build_packed_table(table, table["partition"][0].as_py(), bins, capacity)


def _repack_partition_pair(table: pa.Table, capacity: int) -> pa.Table:
    table = _sort_by_key(table.drop_columns("pair"))
    lengths = table["length"].to_numpy()
    partition_ids, partition_indices = np.unique(
        table["partition"].to_numpy(), return_inverse=True
    )
    bins = table["bin"].to_numpy() * len(partition_ids) + partition_indices
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    new_bins = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(new_bins)) >= len(np.unique(bins[underfilled])):
        return table
    partition_indices[underfilled], bins[underfilled] = (
        new_bins % len(partition_ids),
        bins.max() + 1 + new_bins,
    )
    return pa.concat_tables(
        _build_packed_table(
            table.filter(partition_indices == i),
            partition_id,
            bins[partition_indices == i],
            capacity,
        )
        for i, partition_id in enumerate(partition_ids)
    )


def _build_packed_table(
    table: pa.Table, partition_id: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Return one partition's pieces with bins renumbered from 0, offsets within each bin, and the lower bound."""
    order = np.argsort(bins, kind="stable")
    table, run_offsets = table.take(order), find_run_offsets(bins[order])
    lengths = table["length"].to_numpy()
    counts = np.diff(run_offsets)
    starts = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            **{name: table[name] for name in ("doc_id", "piece", "length")},
            "partition": np.full(len(table), partition_id),
            "bin": np.repeat(np.arange(len(counts)), counts),
            "offset": starts - np.repeat(starts[run_offsets[:-1]], counts),
            "lower_bound": np.full(len(table), lower_bound(lengths, capacity)),
        }
    )
