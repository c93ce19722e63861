"""Tests for saving and loading classifiers. The abusive text is synthetic test data."""

import random

import pytest
from pyspark.sql import DataFrame

from meteospark.errors import MissingInputError
from meteospark.execution import create_small_dataframe
from meteospark.llm.classifier_files import (
    load_quality,
    load_toxicity,
    save_quality_model,
    save_toxicity_model,
)
from meteospark.llm.quality import QualitySettings, fit_quality_model
from meteospark.llm.toxicity import ToxicitySettings, fit_toxicity_model
from tests.llm.corpora import documents, make_random_text


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    rng = random.Random(19)
    rows = [
        (doc_id, make_random_text(rng, 20) + " you Grumble!" * (doc_id % 4 == 0))
        for doc_id in range(120)
    ]
    return documents(spark, [*rows, (120, None)])


@pytest.fixture(params=[100, 0], ids=["fitted", "without labels"])
def labels(spark, request) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(request.param)],
        "doc_id long, label int",
    )


def test_quality_model_round_trip_preserves_scores(spark, docs, labels, out):
    model = fit_quality_model(
        docs, labels, QualitySettings(epochs=1, hash_bits=12, longest_ngram=3)
    )
    save_quality_model(spark, model, out)
    before, after = (
        docs.select(classifier.score()).collect()
        for classifier in (model, load_quality(spark, out))
    )
    assert before == after and (len(set(after)) == 1) == labels.isEmpty()


def test_toxicity_model_round_trip_preserves_scores(spark, docs, labels, out):
    model = fit_toxicity_model(
        docs, labels, ToxicitySettings(rounds=1, lexicons={"own": ("grumble",)})
    )
    save_toxicity_model(spark, model, out)
    loaded_model = load_toxicity(spark, out)
    before, after = (
        classifier.score(docs).collect() for classifier in (model, loaded_model)
    )
    assert (
        before == after and (len({row.score for row in after}) == 1) == labels.isEmpty()
    )
    assert loaded_model.learned.terms.tolist() == model.learned.terms.tolist()


@pytest.mark.parametrize("load", [load_quality, load_toxicity])
def test_missing_model_error_includes_file_name(spark, data, load):
    with pytest.raises(MissingInputError, match="_model.json"):
        load(spark, data)
