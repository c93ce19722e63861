"""Tests for the quality and toxicity classifiers. The abusive and low-quality text is synthetic test data."""

import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from meteospark.execution import create_small_dataframe
from meteospark.llm import queries
from meteospark.llm.labelled import build_training_sample
from meteospark.llm.quality import (
    FtrlOptimizer,
    QualitySettings,
    fit_quality_model,
    extract_hashed_features,
    filter_by_quality,
)
from meteospark.llm.toxicity import ToxicitySettings, fit_toxicity_model
from meteospark.llm.toxicity_features import (
    ENGLISH_LEXICONS,
    FeatureExtractor,
    LearnedLexicon,
)
from tests.llm.corpora import documents, make_edge_case_documents, make_random_text

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [
    (-5, 0),
    (-4, None),
    (None, 1),
    (2**40, 0),
    (2**40, 0),
    (2**41, 1),
    (-3, 7),
]


def held_out_results(
    scores: pd.DataFrame, data_dir: str, num_folds: int, held_out_fold: int
) -> pd.DataFrame:
    assert sorted(scores.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % num_folds == held_out_fold
        for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    return scores[scores.held_out].merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


def test_predicts_held_out_quality_without_label_leakage(spark, medium_dir, data):
    scores = queries.quality_scores(spark, medium_dir).orderBy("doc_id").toPandas()
    results = held_out_results(scores, medium_dir, 3, 1)
    assert (results.predicted == results.quality).groupby(
        results.quality
    ).mean().min() >= 0.9

    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    labels.loc[labels.doc_id.isin(results.doc_id), "quality"] ^= 1
    labels.to_parquet(data / "labels.parquet")
    shutil.copyfile(f"{medium_dir}/documents.parquet", data / "documents.parquet")
    assert_allclose(
        queries.quality_scores(spark, data).orderBy("doc_id").toPandas().score,
        scores.score,
    )


def test_predicts_held_out_toxicity(spark, medium_dir):
    results = held_out_results(
        queries.toxicity_scores(spark, medium_dir).toPandas(), medium_dir, 5, 0
    )
    recall = (results.predicted == results.toxic).groupby(results.toxic).mean()
    assert recall[0] >= 0.95 and recall[1] >= 0.6
    assert ((results.score - results.toxic) ** 2).mean() < 0.5 * results.toxic.var()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(100)])
    labels = create_small_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(50, 500)], LABELS_SCHEMA
    )
    samples = [
        build_training_sample(
            docs.repartition(num_partitions), labels, 20, shards=3
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert len(samples[0]) == 20 and samples[0] == samples[1]


def test_ftrl_without_regularization_matches_adagrad():
    rng = np.random.default_rng(10)
    settings = QualitySettings(alpha=0.5, beta=1, l1=0, l2=0)
    optimizer, (weights, squared_gradient_sums) = FtrlOptimizer(
        settings, *np.zeros((2, 6))
    ), np.zeros((2, 6))
    for label in rng.integers(0, 2, 50):
        indices = rng.choice(6, 3, replace=False)
        values = rng.random(3)
        optimizer.learn(indices, values, label)
        gradient = (1 / (1 + np.exp(-weights[indices] @ values)) - label) * values
        squared_gradient_sums[indices] += gradient**2
        weights[indices] -= (
            0.5 / (1 + np.sqrt(squared_gradient_sums[indices])) * gradient
        )
    assert_allclose(optimizer.weights(), weights)
    assert (
        not FtrlOptimizer(
            QualitySettings(l1=np.abs(optimizer.z).max()), optimizer.z, optimizer.n
        )
        .weights()
        .any()
    )


def test_hashed_features_are_independent_of_other_rows_in_batch():
    texts = pa.array(["echo", "echo echo, Echo", None, "echo"])
    indices, values, offsets = extract_hashed_features(texts, QualitySettings())
    for row in range(len(texts)):
        expected = extract_hashed_features(texts[row : row + 1], QualitySettings())
        row_slice = slice(*offsets[row : row + 2])
        assert (indices[row_slice].tolist(), values[row_slice].tolist()) == (
            expected[0].tolist(),
            expected[1].tolist(),
        )


def test_quality_model_handles_edge_case_rows_and_missing_labels(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, make_random_text(rng, 40).replace(" ", " " if doc_id % 2 else " ### "))
        for doc_id in range(80)
    ]
    docs = documents(spark, rows + make_edge_case_documents())
    labels = create_small_dataframe(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(60)] + EDGE_CASE_LABELS,
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs, labels)
    assert (
        docs.select(model.score()).toPandas().iloc[:, 0].between(0, 1).sum()
        == docs.count()
    )
    filtered_docs = filter_by_quality(docs, model).where("doc_id BETWEEN 60 AND 79")
    assert filtered_docs.columns == docs.columns and sorted(
        row.doc_id for row in filtered_docs.collect()
    ) == list(range(61, 80, 2))

    untrained_model = fit_quality_model(
        docs.limit(0), labels, QualitySettings(epochs=1)
    )
    assert {score for [score] in docs.select(untrained_model.score()).collect()} == {
        0.5
    }


def test_toxicity_features_match_hand_computed_values():
    empty_lexicon = LearnedLexicon(np.empty(0, np.uint64), np.empty(0))
    texts = pa.array(["YOU id1ot!!!", "fool a b c d e you", "moron, sooo", None])
    features = FeatureExtractor(ENGLISH_LEXICONS, empty_lexicon).features(texts)
    expected = {
        "insult_density": [1 / 2, 1 / 7, 1 / 2, 0],
        "aimed_count": [1, 0, 0, 0],
        "disguise_rate": [1 / 2, 0, 0, 0],
        "capital_rate": [3 / 13, 0, 0, 0],
        "emphasis_rate": [3 / 13, 0, 0, 0],
        "punctuation_rate": [3 / 13, 0, 1 / 12, 0],
        "stretch_rate": [0, 0, 1 / 12, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected
    assert not any(values[-1] for values in features.values())


def test_learns_out_of_lexicon_toxic_terms_despite_edge_case_rows(spark):
    rng = random.Random(12)
    rows = [
        (
            doc_id,
            make_random_text(rng, 40)
            + (f" Grumble{rng.randrange(9)}!" if doc_id % 4 == 0 else " Welcome!"),
        )
        for doc_id in range(200)
    ]
    docs = documents(spark, rows + make_edge_case_documents())
    labels = create_small_dataframe(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)] + EDGE_CASE_LABELS,
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs, labels, ToxicitySettings(rounds=3))
    scores = model.score(docs).toPandas()
    assert scores.score.between(0, 1).sum() == docs.count()
    assert sorted(scores.doc_id[scores.score >= 0.5]) == list(range(0, 200, 4))
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_toxicity_score_is_constant_with_fewer_than_two_classes(
    spark, labels, expected
):
    docs = documents(spark, [(1, "one text"), (2, "you fool"), (3, None)])
    model = fit_toxicity_model(
        docs,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(rounds=1),
    )
    assert [row.score for row in model.score(docs).collect()] == [expected] * 3
