"""Language identification with a two-level hierarchical classifier.

The first level predicts the language family and the second a language within that family. Both use one-vs-one
classification: each pair of classes has its own linear SVM, trained only on texts from those two classes, so the
second-level SVMs focus on the features that distinguish closely related languages.

Languages without a listed family are clustered into small families by their n-gram profiles, and each SVM is pruned to
its largest weights. Model size therefore grows only slightly faster than the number of languages: 150 languages take
about 35 MB.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from islario.llm.ngrams import NgramHasher, SparseRows
from islario.llm.supervised import TrainingSample, score_texts, draw_training_sample

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes grouped by language family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_HASHER = NgramHasher(bits=16, char_orders=(1, 2, 3), lower_case=True)
# Sigmoid slope that maps an SVM margin to a confidence: 0.5 on the decision boundary and 0.95 at a margin of 1.
_MARGIN_SLOPE = 3.0
_MAX_NONZERO_WEIGHTS = 1 << 13
_PROFILE_WIDTH = 1 << 12

SparseVector = tuple[np.ndarray, np.ndarray]


def _extract_normalized_features(texts: Sequence[bytes]) -> Iterator[SparseRows]:
    """Return square roots of the relative n-gram frequencies, so rows have unit norm and no single n-gram dominates."""
    return (
        replace(batch, weights=np.sqrt(batch.weights))
        for batch in _HASHER.shares(texts)
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def fit_svm(
    features: Sequence[SparseVector], targets: np.ndarray, cost: float, epochs: int
) -> np.ndarray:
    """Fit linear SVM weights on unit-norm rows by dual coordinate descent (squared hinge loss; Hsieh et al., 2008)."""
    weights = np.zeros(_HASHER.width, np.float32)
    duals = np.zeros(len(features))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(features)):
            columns, values = features[i]
            gradient = (
                targets[i] * (weights.take(columns) @ values) - 1 + ridge * duals[i]
            )
            if delta := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += delta
                weights[columns] += float(delta * targets[i]) * values
    return weights


def _prune_weights(weights: np.ndarray) -> SparseVector:
    columns = np.argpartition(np.abs(weights), -_MAX_NONZERO_WEIGHTS)[
        -_MAX_NONZERO_WEIGHTS:
    ]
    return columns.astype(np.min_scalar_type(_HASHER.width - 1)), weights[columns]


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier over the class labels in ``entrants``.

    ``machines`` holds a sparse SVM per pair of classes, in ``combinations`` order. A positive margin favours the first
    class of the pair.
    """

    entrants: list[str]
    machines: list[SparseVector]

    @classmethod
    def fit(
        cls,
        features: Sequence[SparseVector],
        labels: np.ndarray,
        cost: float,
        epochs: int,
    ) -> "Contest":
        classes, svms = sorted(set(labels)), []
        for positive, negative in combinations(classes, 2):
            indices = np.flatnonzero((labels == positive) | (labels == negative))
            targets = np.where(labels[indices] == positive, 1, -1)
            svms.append(
                _prune_weights(
                    fit_svm([features[i] for i in indices], targets, cost, epochs)
                )
            )
        return cls(classes, svms)

    def decide(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each row, and that class's minimum pairwise confidence.

        Ties are broken by that confidence, then in favour of the class that sorts first.
        """
        shape = len(self.entrants), len(features.columns)
        votes = np.zeros(shape)
        min_confidence = np.ones(shape)
        for (i, j), (columns, weights) in zip(
            combinations(range(shape[0]), 2), self.machines, strict=True
        ):
            dense_weights = np.zeros(_HASHER.width, np.float32)
            dense_weights[columns] = weights
            confidence = 0.5 + 0.5 * np.tanh(
                features.dot(dense_weights) * _MARGIN_SLOPE / 2
            )
            for class_idx, class_confidence in ((i, confidence), (j, 1 - confidence)):
                votes[class_idx] += class_confidence > 0.5
                min_confidence[class_idx] = np.minimum(
                    min_confidence[class_idx], class_confidence
                )
        best_idx = (votes + min_confidence / 2).argmax(axis=0)
        return (
            np.array(self.entrants, object)[best_idx],
            min_confidence[best_idx, np.arange(shape[1])],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``families``) and one language classifier per family (``languages``)."""

    families: Contest
    languages: dict[str, Contest]

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the product of its family and language confidences."""
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        pending_idx = np.flatnonzero(
            [bool(self.languages) and _has_letter(text) for text in texts]
        )
        for batch in _extract_normalized_features([texts[i] for i in pending_idx]):
            batch_idx, pending_idx = np.split(pending_idx, [len(batch.columns)])
            families, family_scores = self.families.decide(batch)
            for family in set(families):
                indices = np.flatnonzero(families == family)
                labels, confidences = self.languages[family].decide(batch.take(indices))
                languages[batch_idx[indices]], scores[batch_idx[indices]] = (
                    labels,
                    family_scores[indices] * confidences,
                )
        return languages, scores


def cluster_languages(
    features: Sequence[SparseVector], languages: Sequence[str]
) -> dict[str, str]:
    """Map each language to a synthetic family by agglomerative clustering of n-gram profiles.

    Family size is capped at the value that minimises the total number of SVMs across both levels.
    """
    names, language_ids = np.unique(np.array(languages, object), return_inverse=True)
    profiles = np.zeros((len(names), _PROFILE_WIDTH), np.float32)
    for language_id, (columns, values) in zip(language_ids, features, strict=True):
        profiles[language_id] += np.bincount(
            columns % _PROFILE_WIDTH, values, _PROFILE_WIDTH
        )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

    pairs = np.triu_indices(len(names), 1)
    max_cluster_size = math.ceil((2 * len(names)) ** (1 / 3))
    clusters = [[i] for i in range(len(names))]
    for left, right in np.transpose(pairs)[
        np.argsort(-(profiles @ profiles.T)[pairs], kind="stable")
    ]:
        if (
            clusters[left] is not clusters[right]
            and len(merged := clusters[left] + clusters[right]) <= max_cluster_size
        ):
            for i in merged:
                clusters[i] = merged
    return {
        name: f"like {names[min(cluster)]}"
        for name, cluster in zip(names, clusters, strict=True)
    }


def fit_language_model(
    sample: TrainingSample,
    families: Mapping[str, Sequence[str]],
    cost: float,
    epochs: int,
) -> LanguageModel:
    """Fit the family and language classifiers on the sample texts that contain at least one letter."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    valid_idx = [i for i, text in enumerate(sample.texts) if _has_letter(text)]
    features = [
        row
        for batch in _extract_normalized_features([sample.texts[i] for i in valid_idx])
        for row in batch
    ]
    languages = np.array([sample.labels[i] for i in valid_idx], object)
    family_labels = np.array(
        [
            family_by_code.get(language.partition("-")[0].lower())
            for language in languages
        ],
        object,
    )
    unlisted_idx = np.flatnonzero([family is None for family in family_labels])
    inferred_families = cluster_languages(
        [features[i] for i in unlisted_idx], languages[unlisted_idx]
    )
    family_labels[unlisted_idx] = [
        inferred_families[language] for language in languages[unlisted_idx]
    ]
    language_classifiers = {}
    for family in set(family_labels):
        indices = np.flatnonzero(family_labels == family)
        language_classifiers[family] = Contest.fit(
            [features[i] for i in indices], languages[indices], cost, epochs
        )
    return LanguageModel(
        Contest.fit(features, family_labels, cost, epochs), language_classifiers
    )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 4.0,
    epochs: int = 8,
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang``, sampling at most ``max_rows`` rows and ``max_bytes`` of text."""
    return fit_language_model(
        draw_training_sample(docs, "lang", max_rows, max_bytes), families, cost, epochs
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Texts that are null or contain no letters get ``'und'`` with score 0, as do all texts if the model was trained on
    no languages. Duplicate rows each get a prediction, very long texts are processed in chunks, and empty input
    produces no rows.
    """

    def predict_batch(texts: list[bytes]) -> list[pa.Array]:
        languages, scores = model.predict(texts)
        return [pa.array(languages, pa.string()), pa.array(scores)]

    return score_texts(docs, predict_batch, "lang_pred string, score double")
