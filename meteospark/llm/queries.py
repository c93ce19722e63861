"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    deduplicate_documents,
)
from meteospark.llm.decontamination import find_contamination
from meteospark.llm.jaccard_join import JoinSettings, find_near_duplicates
from meteospark.llm.labelled import is_held_out
from meteospark.llm.packing import (
    PackingSettings,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from meteospark.llm.quality import QualityModel, fit_quality_model
from meteospark.llm.secret_scan import DETECTORS, find_secrets
from meteospark.llm.suffix_dedup import find_repeated_spans
from meteospark.llm.tokens import read_vocabulary
from meteospark.llm.top_k import quantize, top_inner_products
from meteospark.llm.toxicity import fit_toxicity_model
from meteospark.sources.tables import read_as_stored, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

# (number of folds, index of the fold held out from training)
_QUALITY_HOLD_OUT = (3, 1)
_TOXICITY_HOLD_OUT = (5, 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document covered by 50-word passages that occur more than once."""
    return find_repeated_spans(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    scores = docs.select(
        "doc_id", train_quality_classifier(docs, data_dir).score().alias("score")
    )
    return _as_predictions(scores, is_held_out(*_QUALITY_HOLD_OUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on four fifths of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(*_TOXICITY_HOLD_OUT)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _as_predictions(model.score(docs), held_out)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per strong detector, a SHA-256 of the strong spans, and all detected spans.

    Spans are formatted as ``kind:start:end``, sorted by start and then by detector, and comma-separated. A strong
    detector's span covers its full match, so an assignment's span runs from the key name to the end of the value.
    """
    docs = _read_documents(spark, data_dir)
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]
    detector_rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    start = F.when(F.col("kind").isin(strong_kinds), F.col("match_start")).otherwise(
        F.col("start")
    )
    span = F.struct(
        start, detector_rank, F.concat_ws(":", "kind", start, "end").alias("written")
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans)).written, ",")

    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
                for kind in strong_kinds
            ),
            format_spans(F.when(F.col("kind").isin(strong_kinds), span)).alias(
                "base_sha256"
            ),
            format_spans(span).alias("spans"),
            F.count_if("linked").alias("n_linked"),
        )
    )
    report = (
        deduplicate_documents(docs)
        .select("doc_id")
        .join(findings, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    return report.withColumn("base_sha256", F.sha2("base_sha256", 256))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, BENCHMARK)
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, EMBEDDINGS).withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components (Jaccard similarity >= 0.85 on 4-word shingles)."""
    return find_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS),
        JoinSettings(shingle_words=4, min_similarity=0.85),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document chunk in 2,048-token training sequences."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the ``docs`` that have labels in ``data_dir``, excluding the held-out fold."""
    return fit_quality_model(
        docs,
        _read_training_labels(
            docs.sparkSession, data_dir, "quality", is_held_out(*_QUALITY_HOLD_OUT)
        ),
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per chunk with its document and sequence positions and the CRC-32 of its token ids."""
    chunks = materialize_as_table(
        _tokenize_and_chunk(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return chunks.join(pack_pieces(chunks).placements, ["doc_id", "piece"])


def build_token_sequences(
    docs: DataFrame, manifest: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble training-ready token id sequences from ``docs`` and their ``build_packing_manifest`` output."""
    return assemble_sequences(_tokenize_and_chunk(docs, tokenizer_dir), manifest)


def _tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = read_vocabulary(TOKENIZER_FILE, tokenizer_dir, by_word=True)
    return chunk_documents(
        docs, vocabulary, END_OF_DOCUMENT, PackingSettings().sequence_tokens
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS, spread=True)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: Column
) -> DataFrame:
    labels = read_as_stored(spark, data_dir, LABELS.only("doc_id"))
    return labels.filter(~held_out).select("doc_id", F.col(label_column).alias("label"))


def _as_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
