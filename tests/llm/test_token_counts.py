import numpy as np
import pytest
from pyspark.sql import functions as F

from meteospark.execution import create_small_dataframe
from meteospark.llm import token_counts
from meteospark.llm.shared_files import create_file
from meteospark.llm.token_counts import document_lengths, summarize_files
from meteospark.sources.files import list_files

EOS_TOKEN_ID = 7


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 5), (">u4", 1_000)])
def test_computes_document_lengths_across_block_and_segment_boundaries(
    spark, monkeypatch, data, id_type, block_tokens
):
    monkeypatch.setattr(token_counts, "_SEGMENT_BLOCKS", 3)
    lengths_by_file = {
        "plain": [4, 4, 0, 0, 1, 60, 3, 9, 2],
        "open end": [0, 11, 23],
        "no separator": [17],
        "empty": [],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        # A misaligned read (odd byte offset) across two of these IDs would look like the EOS token.
        token_ids = [
            token_id
            for length in lengths
            for token_id in [EOS_TOKEN_ID << 8] * length + [EOS_TOKEN_ID]
        ]
        ends_with_eos = name == "plain"
        (data / f"{name}.bin").write_bytes(
            np.array(token_ids if ends_with_eos else token_ids[:-1], id_type).tobytes()
            + b"\x07"
        )
        expected += [
            (
                f"{name}.bin",
                doc_index,
                sum(lengths[:doc_index]) + doc_index,
                length,
                ends_with_eos or doc_index < len(lengths) - 1,
            )
            for doc_index, length in enumerate(lengths)
        ]
    (data / "notes.txt").write_text("no tokens")

    files_df = list_files(spark, str(data), "*.bin").select("path", "length")
    files_df = files_df.union(files_df).union(
        create_small_dataframe(
            spark, [(None, 8), ("unsized", None)], "path string, length long"
        )
    )
    actual_df = document_lengths(
        files_df.withColumn("block", F.lit("mine")), EOS_TOKEN_ID, id_type, block_tokens
    )
    actual_df = actual_df.withColumn("path", F.substring_index("path", "/", -1))
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
    assert tuple(summarize_files(actual_df).filter("path = 'plain.bin'").first()) == (
        "plain.bin",
        9,
        83,
        60,
    )


def test_directory_has_no_documents_after_failed_write(spark, data):
    with pytest.raises(OSError, match="stopped"), create_file(
        f"file://{data}/half.bin"
    ) as file:
        file.write(b"\x07\x00")
        raise OSError("stopped")
    assert (
        document_lengths(list_files(spark, str(data), "*"), EOS_TOKEN_ID).count() == 0
    )
