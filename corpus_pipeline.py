"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes a session, the previous stage's output, and the data directory. Its result is written to Parquet and
read back, so executor loss never triggers recomputation of an earlier stage. All stages except the last preserve their
input columns. Null text is treated as empty. From the second stage on, rows with a null ``doc_id`` are dropped, rows
are deduplicated by ``doc_id``, and empty input produces empty output.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

from meteospark.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from meteospark.llm.decontamination import remove_contaminated
from meteospark.llm.jaccard_join import remove_near_duplicates
from meteospark.llm.quality import filter_by_quality
from meteospark.llm.queries import (
    TOKENIZER_FILE,
    train_quality_classifier,
    build_packing_manifest,
    build_token_sequences,
)
from meteospark.llm.secret_scan import redact_secrets
from meteospark.llm.tokens import read_vocabulary
from meteospark.session import build_session
from meteospark.sources.files import fingerprint
from meteospark.sources.output import OutputFolder
from meteospark.sources.tables import find_tables, read_as_stored, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop the documents it rejects."""
    return filter_by_quality(docs, train_quality_classifier(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return remove_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that assigns every document chunk to a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("redact_credentials", redact_credentials),
    ("pack_sequences", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    *,
    sequences: bool = False,
) -> DataFrame:
    """Run all stages on the documents table, writing each result to ``out_dir`` under the stage's name.

    A rerun with the same ``out_dir`` resumes at the first stage that is incomplete or whose input has changed.
    If ``sequences`` is set, also write a ``sequences`` table with the token ids of every sequence.
    ``report.json`` records the input and output row counts of each stage.
    """
    fingerprints = _fingerprint_stage_inputs(spark, sf_dir)
    output = OutputFolder.for_job(spark, out_dir, "corpus_pipeline")
    progress = output.subfolder("_progress")
    last_completed = None
    docs = read_as_stored(spark, sf_dir, DOCUMENTS, spread=True)
    row_count, report = docs.count(), {}
    for name, stage in STAGES:
        last_completed = progress.run_stage(
            name,
            lambda _: output.write_table(name, stage(spark, docs, sf_dir)),
            last_completed,
            fingerprints.get(name, ""),
        )
        previous_docs, docs = docs, output.read_table(name)
        rows_in, row_count = row_count, docs.count()
        report[name] = {"rows_in": rows_in, "rows_out": row_count}
    output.write_json("report", report)
    if sequences:
        output.write_table("sequences", build_token_sequences(previous_docs, docs))
    return docs


def _fingerprint_stage_inputs(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Fingerprint each stage's external inputs, failing fast if any are missing."""
    paths = find_tables(spark, sf_dir, DOCUMENTS, LABELS, BENCHMARK)
    documents, labels, benchmark = (fingerprint(spark, path) for path in paths)
    tokenizer = hashlib.sha256(
        read_vocabulary(TOKENIZER_FILE).definition.encode()
    ).hexdigest()
    return {
        "filter_quality": f"{documents}; {labels}",
        "decontaminate": benchmark,
        "pack_sequences": tokenizer,
    }


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="the folder to write each stage's result to")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="also write the token ids of every sequence",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        arguments.data_dir,
        arguments.out_dir,
        sequences=arguments.sequences,
    )
