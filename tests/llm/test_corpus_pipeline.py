"""The low-quality text and the credential in this file are synthetic test data."""

import json
import random
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meteospark.errors import ConfigurationError
from meteospark.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpora import (
    documents,
    mutate_text,
    make_edge_case_documents,
    make_random_text,
    texts_by_id,
    deduplicate_by_id,
)
from tests.support import read_rows, write_table


def test_each_stage_processes_previous_stage_output(spark, data, out):
    rng = random.Random(17)
    benchmark_text = make_random_text(rng, 20)
    rows = [
        (
            doc_id,
            make_random_text(rng, 150).replace(" ", " " if doc_id < 40 else " ### "),
        )
        for doc_id in range(60)
    ]
    rows += [
        (100, rows[0][1]),
        (101, mutate_text(rng, rows[1][1], 1)),
        (
            102,
            f"{make_random_text(rng, 500)} {benchmark_text} {make_random_text(rng, 500)}",
        ),
        (103, f"{make_random_text(rng, 150)} token={'0123abcd' * 4}"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(data / "documents.parquet"))
    write_table(
        data,
        LABELS,
        ({"doc_id": doc_id, "quality": int(doc_id < 40)} for doc_id in range(55)),
    )
    write_table(data, BENCHMARK, [{"item_id": 1, "text": benchmark_text}])

    packed_pdf = corpus_pipeline.run(spark, data, out).toPandas()
    stage_dfs = [
        spark.read.parquet(str(out / f"{name}.parquet"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    stage_pdfs = [df.toPandas().set_index("doc_id").sort_index() for df in stage_dfs]
    assert [list(pdf.index) for pdf in stage_pdfs] == [
        [*range(40), *range(first_id, 104)] for first_id in (100, 102, 103, 103)
    ]
    assert (
        stage_pdfs[-1].text[103].endswith(" token=[REDACTED]")
        and (stage_pdfs[-1].n_chars == stage_pdfs[-1].text.str.len()).all()
    )
    pd.testing.assert_frame_equal(stage_pdfs[-1].head(40), stage_pdfs[0].head(40))
    assert sorted(packed_pdf.doc_id) == list(stage_pdfs[-1].index)
    report = json.loads((out / "report.json").read_text())
    assert list(report) == [name for name, _ in corpus_pipeline.STAGES]
    assert [tuple(row_counts.values()) for row_counts in report.values()] == [
        (64, 44),
        (44, 42),
        (42, 41),
        (41, 41),
        (41, 41),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_keeps_all_edge_case_documents_without_labels_or_benchmark(
    spark, data, out, rows
):
    documents(spark, rows).write.parquet(str(data / f"{DOCUMENTS.name}.parquet"))
    write_table(data, LABELS, [])
    write_table(data, BENCHMARK, [])
    packed_pdf = corpus_pipeline.run(spark, data, out).toPandas()
    assert texts_by_id(
        spark.read.parquet(str(out / "redact_credentials.parquet"))
    ) == deduplicate_by_id(rows)
    assert set(packed_pdf.doc_id) == set(deduplicate_by_id(rows))


def write_clean_corpus(data_dir) -> None:
    rng = random.Random(18)
    write_table(
        data_dir,
        DOCUMENTS,
        (
            {"doc_id": doc_id, "text": make_random_text(rng, 100 * doc_id)}
            for doc_id in range(8)
        ),
    )
    write_table(data_dir, LABELS, [])
    write_table(data_dir, BENCHMARK, [])


def test_rerun_resumes_from_first_incomplete_or_stale_stage(
    spark, data, out, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []
    failing_stages = {"redact_credentials"}

    def make_spy_stage(name: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise OSError("The cluster is gone.")
            return docs_df

        return name, stage

    def run_pipeline() -> list[str]:
        started_stages.clear()
        assert corpus_pipeline.run(spark, data, out).count() == 8
        return started_stages

    write_clean_corpus(data)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_spy_stage, stage_names))
    )
    with pytest.raises(OSError, match="gone"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == stage_names[3:]
    assert run_pipeline() == []
    write_table(data, BENCHMARK, [{"item_id": 1, "text": "a new item"}])
    assert run_pipeline() == stage_names[2:]
    write_table(data, LABELS, [{"doc_id": 1, "quality": 1}])
    assert run_pipeline() == stage_names


def test_written_sequences_contain_each_chunk_at_its_manifest_offset(
    spark, data, out, monkeypatch
):
    write_clean_corpus(data)
    shorten_stage = (
        "shorten",
        lambda spark, docs_df, sf_dir: docs_df.withColumn(
            "text", F.substr("text", F.lit(50))
        ),
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [shorten_stage, corpus_pipeline.STAGES[-1]]
    )
    chunks = corpus_pipeline.run(spark, data, out, sequences=True).collect()
    token_bytes = {
        row["sequence_id"]: row["ids"] for row in read_rows(out / "sequences.parquet")
    }
    assert len(chunks) > 8 and sum(map(len, token_bytes.values())) == 4 * sum(
        chunk.length for chunk in chunks
    )
    for chunk in chunks:
        assert (
            zlib.crc32(
                token_bytes[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )


def test_missing_tokenizer_fails_before_first_stage(spark, data, out, monkeypatch):
    write_clean_corpus(data)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        corpus_pipeline.run(spark, data, out)
    assert not out.exists()
