"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). In each epoch, every
shard of the sample trains from the same initial state, and the resulting states are averaged (iterative parameter
mixing). Scoring is one sparse dot product per text and requires no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.llm.arrays import find_run_offsets, slice_batches, text_slices
from meteospark.llm.labelled import build_training_sample
from meteospark.llm.words import SPLIT_ISOLATE_PUNCTUATION, Words, hash_ngrams, mix64

_CHAR_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation)
_FIRST_CHAR_FLAGS = np.array(
    [
        sum(1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_LONG_WORD_LENGTH = 8


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality classifier.

    ``max_training_rows`` caps the training sample size, and the model has ``2 ** hash_bits`` weights. ``alpha`` and
    ``beta`` control the per-coordinate learning rate; ``l1`` and ``l2`` are the regularization strengths.
    """

    max_training_rows: int = 20_000
    shards: int = 4
    epochs: int = 3
    hash_bits: int = 18
    longest_ngram: int = 2
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


def _word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: first character class, capped length, and whether it repeats one of the previous two."""
    is_repeat = np.zeros(len(words.starts), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (words.hashes[lag:] == words.hashes[:-lag]) & (
            words.remaining[:-lag] > lag
        )
    char_flags = _FIRST_CHAR_FLAGS[np.frombuffer(words.data, np.uint8)[words.starts]]
    return mix64(
        (
            np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH) << 4
            | char_flags << 1
            | is_repeat
        ).view(np.uint64)
    )


def extract_hashed_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in sparse CSR form: indices, values and row offsets.

    N-grams are built from words and from word shapes, which generalize to unseen words. Each value is the square
    root of the feature's relative frequency in the text, which L2-normalizes the row. The last index is the intercept.
    """
    words = Words.split(texts, SPLIT_ISOLATE_PUNCTUATION)
    bits = settings.hash_bits
    intercept = (1 << settings.hash_bits) - 1
    row_starts = np.arange(len(texts) + 1) << bits
    word_rows = words.owners << bits
    keys = [row_starts[:-1] | intercept]
    for tokens in (words.hashes, _word_shapes(words)):
        for size in range(1, settings.longest_ngram + 1):
            indices = (hash_ngrams(tokens, size) >> np.uint64(64 - bits)).view(np.int64)
            keys.append((word_rows | indices)[words.remaining >= size])
    sorted_keys = np.sort(np.concatenate(keys))
    row_totals = np.diff(np.searchsorted(sorted_keys, row_starts))
    run_offsets = find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    offsets = np.searchsorted(unique_keys, row_starts)
    values = np.sqrt(np.diff(run_offsets) / np.repeat(row_totals, np.diff(offsets)))
    values[offsets[1:] - 1] = 1.0
    return unique_keys & intercept, values, offsets


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal state. For each weight, ``z`` sums the adjusted gradients and ``n`` sums the squared gradients."""

    settings: QualitySettings
    z: np.ndarray
    n: np.ndarray

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, settings = self.z[indices], self.settings
        inverse_rate = (settings.beta + np.sqrt(self.n[indices])) / settings.alpha
        return (np.clip(z, -settings.l1, settings.l1) - z) / (
            inverse_rate + settings.l2
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(indices)
        prev_n = self.n[indices]
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = prev_n + gradient**2
        self.z[indices] += (
            gradient
            - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.settings.alpha * weights
        )
        self.n[indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, computed over the full text. Null or empty text uses only the intercept."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for row_slice in text_slices(texts):
                indices, values, offsets = extract_hashed_features(
                    texts[row_slice], self.settings
                )
                margins[row_slice] = np.add.reduceat(
                    self.weights[indices] * values, offsets[:-1]
                )
            return pa.array(_sigmoid(margins))

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model on the output of ``build_training_sample``. With no labelled examples, every score is 0.5."""
    sample = build_training_sample(
        docs, labels, settings.max_training_rows, settings.shards
    )
    state = FtrlOptimizer(settings, *np.zeros((2, 1 << settings.hash_bits)))
    for _ in range(settings.epochs):
        state = _run_epoch(sample, state)
    return QualityModel(settings, state.weights())


def _run_epoch(sample: DataFrame, initial_state: FtrlOptimizer) -> FtrlOptimizer:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = FtrlOptimizer(
            initial_state.settings, initial_state.z.copy(), initial_state.n.copy()
        )
        num_rows = 0
        for batch in slice_batches(batches):
            indices, values, offsets = extract_hashed_features(
                batch["text"], initial_state.settings
            )
            for (start, end), label in zip(
                pairwise(offsets.tolist()), batch["label"].to_pylist()
            ):
                state.learn(indices[start:end], values[start:end], label)
            num_rows += len(batch)
        yield pa.record_batch(
            {"rows": [num_rows], "z": [state.z.tobytes()], "n": [state.n.tobytes()]}
        )

    shard_states = (
        sample.mapInArrow(train_shard, "rows long, z binary, n binary")
        .filter("rows > 0")
        .collect()
    )
    if not shard_states:
        return initial_state
    total_rows = sum(shard.rows for shard in shard_states)
    z, n = (
        sum(
            np.frombuffer(shard[name]) * (shard.rows / total_rows)
            for shard in shard_states
        )
        for name in ("z", "n")
    )
    return FtrlOptimizer(initial_state.settings, z, n)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``. Rows are scored on text alone and are not deduplicated."""
    return docs.filter(model.score() >= min_score)
