"""Save and load fitted classifiers for reuse across corpora.

Each classifier is stored as JSON, with a size bounded by its settings. Tree models are stored alongside it as a
Spark ML pipeline.
"""

import uuid
from dataclasses import asdict

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from meteospark.llm.quality import QualityModel, QualitySettings
from meteospark.llm.toxicity import ToxicityModel
from meteospark.llm.toxicity_features import LearnedLexicon
from meteospark.sources.output import OutputFolder

_QUALITY = "quality_model"
_TOXICITY = "toxicity_model"


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save the model's settings and the weights that are non-zero after L1 regularization."""
    indices = np.flatnonzero(model.weights)
    payload = {
        "settings": asdict(model.settings),
        "indices": indices.tolist(),
        "values": model.weights[indices].tolist(),
    }
    OutputFolder.for_job(spark, folder, _QUALITY).write_json(_QUALITY, payload)


def load_quality(spark: SparkSession, folder: str) -> QualityModel:
    """Load the model last written to ``folder`` by ``save_quality_model``. Scores are reproduced exactly."""
    payload = OutputFolder(spark, folder).read_json(_QUALITY)
    settings = QualitySettings(**payload["settings"])
    weights = np.zeros(1 << settings.hash_bits)
    weights[payload["indices"]] = payload["values"]
    return QualityModel(settings, weights)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save the tree pipeline to a unique path, then the lexicon JSON that references it, so the two stay consistent."""
    output = OutputFolder.for_job(spark, folder, _TOXICITY)
    scorer_name = None
    if model.scorer is not None:
        scorer_name = f"toxicity_trees-{uuid.uuid4().hex}"
        model.scorer.save(output.path(scorer_name))
    payload = {
        "lexicons": {name: list(entries) for name, entries in model.lexicons.items()},
        "terms": model.learned.terms.tolist(),
        "weights": model.learned.weights.tolist(),
        "scorer": scorer_name,
    }
    output.write_json(_TOXICITY, payload)


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the model last written to ``folder`` by ``save_toxicity_model``. Scores are reproduced exactly."""
    output = OutputFolder(spark, folder)
    payload = output.read_json(_TOXICITY)
    learned_lexicon = LearnedLexicon(
        np.array(payload["terms"], np.uint64), np.array(payload["weights"])
    )
    scorer = (
        PipelineModel.load(output.path(payload["scorer"]))
        if payload["scorer"]
        else None
    )
    return ToxicityModel(payload["lexicons"], learned_lexicon, scorer)
