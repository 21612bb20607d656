"""A quality classifier based on supervised subword embeddings (after Joulin, Grave, Bojanowski and Mikolov, 2017).

Each hashed word, word bigram and character n-gram has a learned embedding. A document is represented by the mean of its
embeddings, which a softmax layer maps to class probabilities. Both are trained jointly by stochastic gradient descent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.llm.corpus import limit_arrow_batch_size, text_bytes
from islario.llm.ngrams import NgramHasher
from islario.llm.supervised import TrainingSample, score_texts, draw_training_sample

_HASHER = NgramHasher(bits=18, char_orders=(2, 3), word_pairs=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one ``embeddings`` row per hashed n-gram and per-class ``output`` weights and ``bias``."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Projecting before averaging gives the same logits with fewer additions.
        projected = self.output.T @ self.embeddings.T
        logits = [
            np.column_stack([features.dot(weights) for weights in projected])
            for features in _HASHER.shares(texts)
        ]
        return _softmax(np.concatenate(logits) + self.bias)[:, 1]


def fit_embeddings(
    sample: TrainingSample, dimensions: int, steps: int, rate: float, seed: int
) -> QualityModel:
    """Run ``steps`` single-example SGD updates, alternating classes and decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    features = [row for batch in _HASHER.shares(sample.texts) for row in batch]
    indices_by_label = [
        np.flatnonzero(np.equal(sample.labels, label)) for label in (0, 1)
    ]
    embeddings = np.zeros((_HASHER.width, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)

    for step in range(steps if all(map(len, indices_by_label)) else 0):
        label, learning_rate = step % 2, rate * (1 - step / steps)
        feature_ids, weights = features[
            indices_by_label[label][rng.integers(len(indices_by_label[label]))]
        ]
        vectors = embeddings.take(feature_ids, axis=0)
        doc_vector = weights @ vectors
        error = _softmax(doc_vector @ output)
        error[label] -= 1
        # Divide by the squared norm so the document vector moves equally far for long and short texts.
        embeddings[feature_ids] = vectors - np.outer(
            weights, output @ error * (learning_rate / (weights @ weights))
        )
        output -= np.outer(doc_vector, error) * (
            learning_rate / (1 + doc_vector @ doc_vector) / 10
        )

    # Training is class-balanced, so the bias restores the true class priors.
    return QualityModel(
        embeddings,
        output,
        np.log([1 + sample.population.get(label, 0) for label in (0, 1)]),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    dimensions: int = 8,
    steps: int = 20_000,
    rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has one ``label``, 0 or 1, per ``doc_id``. If either class has no examples, the model scores every text
    with the smoothed prior of label 1, which is 0.5 when there are no examples at all.
    """
    return fit_embeddings(
        draw_training_sample(docs, labels, max_rows, max_bytes, seed),
        dimensions,
        steps,
        rate,
        seed,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and quality ``score``, which depends only on that row's full text.

    Null texts are scored as empty, and very long texts are processed in slices. Duplicate rows are preserved, and
    empty input returns no rows.
    """
    return score_texts(
        docs, lambda texts: [pa.array(model.scores(texts))], "score double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, preserving all columns and duplicate rows."""
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return docs.filter(score(text_bytes()) >= threshold)
