import math
import random
import zlib
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meteospark.errors import DataQualityError
from meteospark.execution import materialize, create_small_dataframe
from meteospark.llm.bin_packing import best_fit_decreasing, lower_bound
from meteospark.llm.packing import (
    PackingSettings,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from meteospark.llm.queries import TOKENIZER_FILE, build_packing_manifest
from meteospark.llm.tokens import read_vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    deduplicate_by_id,
)

CHUNKS_SCHEMA = "doc_id long, piece int, length long"


def min_bin_count(sizes: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_sizes: tuple[int, ...]) -> int:
        num_bins = remaining = 0
        for size in ordered_sizes:
            num_bins, remaining = (
                (num_bins, remaining - size)
                if size <= remaining
                else (num_bins + 1, capacity - size)
            )
        return num_bins

    return min(map(count_next_fit_bins, set(permutations(sizes))))


def assert_contiguous(placements_pdf: pd.DataFrame, capacity: int) -> None:
    placements_pdf = placements_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = placements_pdf.groupby("sequence_id").length.cumsum()
    assert (
        placements_pdf.offset + placements_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=6), st.integers(20, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes, capacity):
    bin_loads = np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    bound = lower_bound(np.array(sizes), capacity)
    assert (
        math.ceil(sum(sizes) / capacity)
        <= bound
        <= min_bin_count(sizes, capacity)
        <= len(bin_loads)
    )
    assert 0 < bin_loads.min() and bin_loads.max() <= capacity


def test_best_fit_and_lower_bound_match_known_values():
    assert best_fit_decreasing(np.array([1, 7, 4, 5, 3]), 10).tolist() == [
        1,
        0,
        1,
        1,
        0,
    ]
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([80] * 4 + [25] * 5), 100) == 6


def test_exchanging_chunks_between_partitions_reduces_sequence_count(spark):
    rng = random.Random(15)
    chunks_df = create_small_dataframe(
        spark,
        [(doc_id, 0, rng.randint(20, 60)) for doc_id in range(600)],
        CHUNKS_SCHEMA,
    )
    sequence_counts = []
    for rounds in (0, 2):
        packing = pack_pieces(
            chunks_df, PackingSettings(100, partition_pieces=40, exchange_rounds=rounds)
        )
        placements_pdf = chunks_df.join(packing.placements, "doc_id").toPandas()
        certificates_pdf = packing.certificates.toPandas()
        assert sorted(placements_pdf.doc_id) == list(range(600))
        assert_contiguous(placements_pdf, 100)
        assert (certificates_pdf.lower_bound <= certificates_pdf.sequences).all()
        assert certificates_pdf.sequences.sum() == placements_pdf.sequence_id.nunique()
        sequence_counts.append(placements_pdf.sequence_id.nunique())
    assert sequence_counts[1] < sequence_counts[0]
    with pytest.raises(DataQualityError, match="60 tokens"):
        pack_pieces(chunks_df, PackingSettings(59))


def test_splits_only_documents_exceeding_sequence_length(spark):
    rng = random.Random(16)
    tokenizer = Tokenizer.from_str(read_vocabulary(TOKENIZER_FILE).definition)
    rows = [(doc_id, make_random_text(rng, rng.randrange(300))) for doc_id in range(40)]
    rows += [
        (num_words, "a " * num_words) for num_words in (2_046, 2_047, 2_048, 4_095)
    ] + make_edge_case_documents()
    manifest_pdf = (
        build_packing_manifest(documents(spark, rows))
        .orderBy("doc_id", "piece")
        .toPandas()
    )

    expected = []
    for doc_id, text in deduplicate_by_id(rows).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(2_048, len(token_ids), 2_048))
        ):
            expected.append(
                [
                    doc_id,
                    chunk_index,
                    2_048 * chunk_index,
                    len(chunk),
                    zlib.crc32(chunk),
                ]
            )
    assert (
        manifest_pdf[
            ["doc_id", "piece", "start", "length", "ids_crc32"]
        ].values.tolist()
        == expected
    )
    assert_contiguous(manifest_pdf, 2_048)
    assert (
        manifest_pdf.sequence_id.nunique()
        <= lower_bound(manifest_pdf.length.to_numpy(), 2_048) + 1
    )
    assert build_packing_manifest(documents(spark, [])).count() == 0


def test_assembled_sequences_decode_to_original_documents(spark):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    eos_token_id = 50_256
    rows = [(doc_id, "Grüße, " * doc_id) for doc_id in range(8)]
    chunks_df = materialize(
        chunk_documents(documents(spark, rows), vocabulary, eos_token_id, 64)
    )
    sequences = assemble_sequences(
        chunks_df, pack_pieces(chunks_df, PackingSettings(64)).placements
    ).collect()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    decoded = [
        (doc_id, tokenizer.decode(token_ids[:-1].tolist()))
        for sequence in sequences
        for doc_id, token_ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        )
    ]
    assert sorted(decoded) == rows and len(sequences) < len(rows)
