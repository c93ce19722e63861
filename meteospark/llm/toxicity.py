"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Features use fixed lexicons plus one mined from the labelled texts. To avoid target leakage, training features are
computed out of fold: each text uses the lexicon mined from the other folds, so the lexicon is as reliable in training
as on unseen texts. The trees are fitted on all folds except the first, which is held out for calibration.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize
from meteospark.llm.arrays import find_run_offsets, slice_batches
from meteospark.llm.labelled import build_training_sample
from meteospark.llm.toxicity_features import (
    ENGLISH_LEXICONS,
    FeatureExtractor,
    LearnedLexicon,
    normalize_words,
    term_hashes,
)

_COUNTING_BYTES = 4 << 20
_MIN_TOXIC_TEXTS = 3
_MIN_WEIGHT = 1.0
_CONFIDENCE_Z_SCORE = 1.96


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_training_rows`` caps the sample size and ``learned_terms`` the mined lexicon size."""

    max_training_rows: int = 20_000
    shards: int = 4
    folds: int = 5
    learned_terms: int = 2_000
    rounds: int = 30
    max_depth: int = 3
    seed: int = 42
    lexicons: Mapping[str, Sequence[str]] = field(default_factory=ENGLISH_LEXICONS.copy)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``scorer`` holds the trees and the calibrator, or is None if the sample was empty."""

    lexicons: Mapping[str, Sequence[str]]
    learned: LearnedLexicon
    scorer: PipelineModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability, for every row. Scores are 0 without a ``scorer``.

        Each row is scored only on its full text, so null ids and duplicate rows are kept. Null text counts as empty.
        """
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        if self.scorer is None:
            return texts.select("doc_id", F.lit(0.0).alias("score"))
        lexicons = self.lexicons
        learned_lexicon = self.learned

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            extractor = FeatureExtractor(lexicons, learned_lexicon)
            for batch in slice_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "features": extractor.matrix(batch["text"]),
                    }
                )

        features_df = texts.mapInArrow(
            extract_features, "doc_id long, features array<double>"
        )
        return self.scorer.transform(_as_vectors(features_df)).select("doc_id", "score")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the sample that ``build_training_sample`` draws from ``docs`` and ``labels``.

    If the training or calibration split lacks either label, the whole sample is used for both steps.
    """
    sample = build_training_sample(
        docs, labels, settings.max_training_rows, settings.shards
    )
    sample = sample.withColumn(
        "fold", F.pmod(F.xxhash64("text_hash"), F.lit(settings.folds))
    )
    label_counts = np.zeros((settings.folds, 2), np.int64)
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        label_counts[fold, label] = count
    *oof_lexicons, full_lexicon = _mine_lexicons(
        sample, label_counts, settings.learned_terms
    )
    if not label_counts.any():
        return ToxicityModel(settings.lexicons, full_lexicon, None)

    train_df = calibration_df = features_df = materialize(
        _cross_fitted_features(sample, settings.lexicons, oof_lexicons)
    )
    if label_counts[0].all() and label_counts[1:].sum(axis=0).all():
        train_df = features_df.filter("fold > 0")
        calibration_df = features_df.filter("fold = 0")
    gbt = GBTClassifier(
        maxIter=settings.rounds, maxDepth=settings.max_depth, seed=settings.seed
    ).fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        settings.lexicons,
        full_lexicon,
        PipelineModel([gbt, isotonic.fit(gbt.transform(calibration_df))]),
    )


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def _count_terms(sample: DataFrame, num_folds: int) -> DataFrame:
    """Return the document frequency of each ``term`` by fold and label, in ``texts_<fold>_<label>`` columns."""
    count_cols = [
        f"texts_{fold}_{label}" for fold in range(num_folds) for label in (0, 1)
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNTING_BYTES):
            words, _ = normalize_words(batch["text"])
            col_ids = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
            for terms in term_hashes(words):
                vocab, term_ids = np.unique(terms.view(np.int64), return_inverse=True)
                pairs = np.sort(term_ids * len(batch) + words.owners)
                term_ids, text_ids = np.divmod(
                    pairs[find_run_offsets(pairs)[:-1]], len(batch)
                )
                counts = np.bincount(
                    col_ids[text_ids] * len(vocab) + term_ids,
                    minlength=len(count_cols) * len(vocab),
                )
                yield pa.record_batch(
                    [vocab, *counts.reshape(len(count_cols), len(vocab))],
                    ["term", *count_cols],
                )

    partial_counts = sample.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["term", *count_cols])
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _term_weight(folds: list[int], label_counts: np.ndarray) -> Column:
    """Return the lower confidence bound of a term's log likelihood ratio between toxic and clean texts.

    The result is null if the term is below the minimum support or weight.
    """
    clean, toxic = (
        sum(F.col(f"texts_{fold}_{label}") for fold in folds) + 0.5 for label in (0, 1)
    )
    total_clean, total_toxic = (label_counts[folds].sum(axis=0) + 1).tolist()
    bound = F.log(
        toxic / clean * (total_clean / total_toxic)
    ) - _CONFIDENCE_Z_SCORE * F.sqrt(1 / toxic + 1 / clean)
    return F.when((toxic > _MIN_TOXIC_TEXTS) & (bound >= _MIN_WEIGHT), bound)


def _mine_lexicons(
    sample: DataFrame, label_counts: np.ndarray, max_terms: int
) -> list[LearnedLexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    folds = range(len(label_counts))
    weights = [
        _term_weight([fold for fold in folds if fold != held_out], label_counts)
        for held_out in (*folds, None)
    ]
    terms = _count_terms(sample, len(label_counts)).select(
        "term", F.array(*weights).alias("weights")
    )
    max_weight = F.array_max("weights")
    top_terms = (
        terms.filter(max_weight.isNotNull())
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    hashes = np.array([row.term for row in top_terms], np.int64).view(np.uint64)
    matrix = np.nan_to_num(
        np.array([row.weights for row in top_terms], np.float64)
    ).reshape(len(top_terms), len(weights))
    order = np.argsort(hashes)
    return [LearnedLexicon(hashes[order], column) for column in matrix[order].T]


def _cross_fitted_features(
    sample: DataFrame,
    lexicons: Mapping[str, Sequence[str]],
    oof_lexicons: Sequence[LearnedLexicon],
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractors = [
            FeatureExtractor(lexicons, learned_lexicon)
            for learned_lexicon in oof_lexicons
        ]
        for batch in slice_batches(batches):
            for fold, extractor in enumerate(extractors):
                fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
                yield fold_rows.select(["fold", "label"]).append_column(
                    "features", extractor.matrix(fold_rows["text"])
                )

    return _as_vectors(
        sample.mapInArrow(
            extract_features, "fold long, label int, features array<double>"
        )
    )
