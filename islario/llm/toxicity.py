"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is compressed
with both, and its *gain* is the number of bytes that the toxic dictionary saves over the other. A document's
*evidence* is the sum of its highest window gains, and thresholds on the evidence are calibrated against the labels.

Toxic documents are mostly ordinary prose, and insults share substrings with harmless words. Texts are therefore first
encoded as fixed-width hash codes, so that the compressor can match only whole stems and words. Each dictionary holds
the codes that are far more frequent in its class than in the other, plus the codes most common in both.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.llm.ragged import (
    Ragged,
    hash_spans,
    sliding_uint64_windows,
    mix64,
    iter_batch_ranges,
    run_start_mask,
    find_word_spans,
)
from islario.llm.supervised import TrainingSample, score_texts, draw_training_sample
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize

_STEM_BYTES = (4, 6)
_WINDOW_WORDS = 128
_TOP_WINDOW_COUNT = 3
_COMMON_CODE_COUNT = 256
_BATCH_BYTES = 1 << 18
# Compressible padding prevents a short window from being stored uncompressed, which would hide a small gain.
_TAIL_PADDING = bytes(64)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def _encode_words(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield a matrix of 64-bit codes for each text, with one row per word: its stem hashes, then its full hash.

    ASCII case and punctuation are ignored.
    """
    normalized = Ragged.from_binary(
        pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in texts], pa.large_binary()
        )
    )
    for batch_start, batch_end in iter_batch_ranges(normalized.bounds, _BATCH_BYTES):
        batch = normalized.between(batch_start, batch_end)
        starts, lengths = find_word_spans(batch)
        prefixes, word_sizes = sliding_uint64_windows(batch.values)[
            starts
        ], lengths.astype(np.uint64)
        stems = [
            mix64(prefixes << (64 - 8 * np.minimum(word_sizes, size)) | size)
            for size in _STEM_BYTES
        ]
        codes = np.column_stack([*stems, hash_spans(batch.values, starts, lengths)])
        yield from np.split(codes, np.searchsorted(starts, batch.bounds[1:-1]))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        window_log=17,
        hash_log=18,
        chain_log=17,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _TAIL_PADDING + content + _TAIL_PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def window_gains(self, texts: Sequence[bytes]) -> Iterator[list[int]]:
        """For each text, yield the compression gains of its consecutive 128-word windows."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        for codes in _encode_words(texts):
            windows = (
                codes[i : i + _WINDOW_WORDS].tobytes() + _TAIL_PADDING
                for i in range(0, len(codes), _WINDOW_WORDS)
            )
            yield [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]

    def evidence(self, texts: Sequence[bytes]) -> list[int]:
        """Sum the top three positive window gains of each text, so surrounding clean text cannot dilute an insult."""
        return [
            sum(max(gain, 0) for gain in sorted(gains)[-_TOP_WINDOW_COUNT:])
            for gains in self.window_gains(texts)
        ]


def _count_codes(texts: set[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes and their weighted counts, counting each word once per text.

    Near-duplicates would make all their words look typical of the class. Even the rarest words of such a text occur
    once per copy, so each text is down-weighted by the 10th percentile of its words' document frequencies.
    """
    doc_words = [
        words[np.unique(words[:, -1], return_index=True)[1]]
        for words in _encode_words([b"", *sorted(texts)])
    ]
    lengths = [len(doc) for doc in doc_words]
    words = np.concatenate(doc_words)
    _, inverse, doc_freqs = np.unique(
        words[:, -1], return_inverse=True, return_counts=True
    )
    copy_counts = [
        np.sort(freqs)[len(freqs) // 10] if len(freqs) else 1
        for freqs in np.split(doc_freqs[inverse], np.cumsum(lengths))
    ]
    weights = np.bincount(inverse, np.repeat(1 / np.array(copy_counts[:-1]), lengths))
    vocabulary = np.empty((len(doc_freqs), words.shape[1]), np.uint64)
    vocabulary[inverse] = words
    codes, inverse = np.unique(vocabulary.ravel(), return_inverse=True)
    return codes, np.bincount(inverse, np.repeat(weights, words.shape[1]))


def _count_codes_by_class(sample: TrainingSample) -> tuple[np.ndarray, np.ndarray]:
    examples = list(zip(sample.texts, sample.labels, strict=True))
    per_class = [
        _count_codes({text for text, label in examples if label == class_label})
        for class_label in (0, 1)
    ]
    codes = np.sort(np.concatenate([class_codes for class_codes, _ in per_class]))
    codes = codes[run_start_mask(codes)]
    counts = np.zeros((2, len(codes)))
    for row, (class_codes, class_counts) in zip(counts, per_class, strict=True):
        row[np.searchsorted(codes, class_codes)] = class_counts
    return codes, counts


def fit_dictionaries(
    sample: TrainingSample, size: int, min_ratio: float, min_surprise: float
) -> CompressionDictionaries:
    """Build each dictionary from the most discriminative codes of its class, then the codes most common in both."""
    codes, counts = _count_codes_by_class(sample)
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    llr = (
        counts
        * np.log(np.where(counts > 0, counts, 1) / (class_priors * counts.sum(axis=0)))
    ).sum(axis=0)
    rates = counts / class_priors
    is_discriminative = (rates >= min_ratio * rates[::-1]) & (llr >= min_surprise)

    def select_top_codes(scores: np.ndarray, mask: np.ndarray, limit: int) -> bytes:
        return codes[mask][np.argsort(-scores[mask], kind="stable")[:limit]].tobytes()

    common_codes = select_top_codes(
        rates.min(axis=0), ~is_discriminative.any(axis=0), _COMMON_CODE_COUNT
    )
    max_codes = max(size - len(common_codes), 0) // codes.itemsize
    return CompressionDictionaries(
        *(
            select_top_codes(llr, is_discriminative[label], max_codes) + common_codes
            for label in (1, 0)
        )
    )


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    size: int = 32 << 10,
    min_ratio: float = 20.0,
    min_surprise: float = 10.0,
) -> CompressionDictionaries:
    """Train dictionaries of up to ``size`` bytes on at most ``max_rows`` labelled texts and ``max_bytes`` in total.

    ``labels`` has one ``label`` per ``doc_id``, where 1 means toxic. A stem or word is discriminative for a class if
    it is at least ``min_ratio`` times as frequent there as in the other class, and its log-likelihood ratio (LLR)
    against chance is at least ``min_surprise``.
    """
    return fit_dictionaries(
        draw_training_sample(docs, labels, max_rows, max_bytes),
        size,
        min_ratio,
        min_surprise,
    )


def compute_evidence(
    docs: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Return each row's ``doc_id`` and ``evidence``, computed from its full text alone (0 if null or empty)."""
    return score_texts(
        docs, lambda texts: [dictionaries.evidence(texts)], "evidence int"
    )


def calibrate(evidence_df: DataFrame, labels: DataFrame) -> list[tuple[float, float]]:
    """Return ascending evidence thresholds, each with the toxic rate of the labelled rows up to the next threshold.

    Uses isotonic regression: each bin is pooled with the previous one until the rates increase. Thresholds lie midway
    between adjacent bins. Evidence cannot exceed the byte size of three windows, which bounds the number of rows
    collected to the driver.
    """
    counts_df = (
        join_aggregate(evidence_df, labels, ["doc_id"])
        .groupBy("evidence")
        .agg(F.sum("label"), F.count("*"))
    )
    bins, prev_evidence = [], None
    for evidence, toxic_count, total_count in sorted(counts_df.collect()):
        threshold, prev_evidence = (
            0 if prev_evidence is None else (prev_evidence + evidence) / 2
        ), evidence
        while bins and bins[-1][1] * total_count >= toxic_count * bins[-1][2]:
            threshold, prev_toxic_count, prev_total_count = bins.pop()
            toxic_count, total_count = (
                toxic_count + prev_toxic_count,
                total_count + prev_total_count,
            )
        bins.append((threshold, toxic_count, total_count))
    return [
        (threshold, toxic_count / total_count)
        for threshold, toxic_count, total_count in bins
    ]


def score_toxicity(
    docs: DataFrame, dictionaries: CompressionDictionaries, labels: DataFrame
) -> DataFrame:
    """Return each row's ``doc_id``, ``evidence`` and ``score``: the toxic rate of labelled rows in its evidence bin.

    Duplicate rows and rows with a null id are scored like any other. If there are no labelled rows, every score is 0.
    An empty input produces no rows.
    """
    evidence_df = materialize(compute_evidence(docs, dictionaries)).frame
    bins = calibrate(evidence_df, labels.select("doc_id", "label"))
    score_cases = [
        F.when(F.col("evidence") >= threshold, toxic_rate)
        for threshold, toxic_rate in reversed(bins)
    ]
    return evidence_df.withColumn("score", F.coalesce(*score_cases, F.lit(0.0)))
