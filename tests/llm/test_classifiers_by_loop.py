"""Compare the vectorized classifiers with reference loops over characters, words, class pairs and windows."""

import math
import pickle
import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from islario.llm import language, quality, toxicity
from islario.llm.language import Contest, fit_language_model, identify_languages
from islario.llm.quality import fit_embeddings, score_quality
from islario.llm.supervised import TrainingSample
from islario.llm.toxicity import fit_dictionaries, compute_evidence
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

WORD, GOLDEN = 2**64, 0x9E3779B97F4A7C15
# Synthetic languages: related ones differ by a single syllable.
LANGUAGE_SYLLABLES = {
    "es": "la ño que",
    "pt": "la ão que",
    "it": "la gli que",
    "de": "sch ung ei",
    "nl": "sch ij ei",
    "ru": "пра вда",
}


def mix(value):
    value %= WORD
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % WORD
    return value


def pack_right_aligned(chunk: bytes) -> int:
    return int.from_bytes(chunk.rjust(8, b"\0"), "little")


def word_hash(word: bytes) -> int:
    lanes = (
        pack_right_aligned(word[i : i + 8]) + (len(word) - i) * GOLDEN
        for i in range(0, len(word), 8)
    )
    return sum(map(mix, lanes)) % WORD


def shares(hasher, text: str | None) -> dict[int, float]:
    text, counts = f" {text or ''} ", Counter()
    text = text.lower() if hasher.lower_case else text
    for order in hasher.char_orders:
        for ngram, count in Counter(
            text[i : i + order] for i in range(len(text) - order + 1)
        ).items():
            value = 0
            for char in ngram:
                value = ((value ^ value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            counts[value >> 32 - hasher.bits] += count
    word_hashes = [word_hash(word) for word in text.encode().split()]
    bigram_hashes = [
        mix(2 if left == right else left * GOLDEN + right)
        for left, right in pairwise(word_hashes)
        if hasher.word_pairs
    ]
    counts.update(
        value >> 64 - hasher.bits for value in (*word_hashes, *bigram_hashes, mix(1))
    )
    total = counts.total()
    return {column: count / total for column, count in counts.items()}


def make_sample(examples) -> TrainingSample:
    labels = [label for _, label in examples]
    return TrainingSample(
        [text.encode() for text, _ in examples], labels, Counter(labels)
    )


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (repr(row[0]), row[-1]))


@pytest.mark.parametrize("hasher", [language._HASHER, quality._HASHER])
def test_ngram_frequencies_match_reference_for_short_and_chunked_texts(hasher):
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "ÀB ÀB  ab",
        "語" * 140_000 + " x x",
        "a " * 65_536 + "b",
    ]
    actual = [
        row
        for batch in hasher.shares([text.encode() for text in texts])
        for row in batch
    ]
    for text, (columns, weights) in zip(texts, actual, strict=True):
        assert dict(
            zip(columns.tolist(), weights.tolist(), strict=True)
        ) == pytest.approx(shares(hasher, text))


def test_language_predictions_match_one_vs_one_reference(spark):
    def predict_class(classifier, vector):
        confidences = {label: [] for label in classifier.entrants}
        for (positive, negative), binary_model in zip(
            combinations(classifier.entrants, 2), classifier.machines, strict=True
        ):
            weights = dict(
                zip(*(array.tolist() for array in binary_model), strict=True)
            )
            margin = sum(
                weights.get(column, 0) * math.sqrt(frequency)
                for column, frequency in vector.items()
            )
            confidences[positive].append(1 / (1 + math.exp(-3 * margin)))
            confidences[negative].append(1 / (1 + math.exp(3 * margin)))
        rank_keys = {
            label: (sum(score > 0.5 for score in scores), min(scores, default=1))
            for label, scores in confidences.items()
        }
        return (best_label := max(rank_keys, key=rank_keys.get)), rank_keys[best_label][
            1
        ]

    def predict_language(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0
        vector = shares(language._HASHER, text)
        family, family_confidence = predict_class(model.families, vector)
        lang, lang_confidence = predict_class(model.languages[family], vector)
        return lang, family_confidence * lang_confidence

    examples = [
        (generate_text(n, 30, LANGUAGE_SYLLABLES[lang].split()), lang)
        for n, lang in enumerate([*LANGUAGE_SYLLABLES] * 12)
    ]
    model = fit_language_model(
        make_sample(examples[:60]), language.LANGUAGE_FAMILIES, cost=4.0, epochs=8
    )
    rows = [
        *enumerate(text for text, _ in examples[60:]),
        (99, "la sch que ei"),
        *make_edge_case_rows(),
    ]
    actual = sort_by_id(collect_rows(identify_languages(documents(spark, rows), model)))
    expected = sort_by_id([(n, *predict_language(text)) for n, text in rows])
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_vote_ties_break_by_min_confidence_then_label_order():
    (features,) = language._extract_normalized_features([b"some text"])

    def predict_class(*margins):
        binary_models = [
            (features.columns.values, margin * features.weights) for margin in margins
        ]
        return Contest(["a", "b", "c"], binary_models).decide(features)[0][0]

    assert [
        predict_class(1, -1, 0.2),
        predict_class(0.2, -1, 1),
        predict_class(0, 0, 0),
    ] == ["c", "b", "a"]


def test_unlisted_languages_cluster_into_families_with_bounded_model_size():
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyzαβγδεζηθжзийклмн"

    def make_syllables(count):
        return ["".join(rng.choices(letters, k=3)) for _ in range(count)]

    syllables_by_family = {prefix: make_syllables(6) for prefix in letters[:25]}
    syllables_by_lang = {
        f"{prefix}x{suffix}": syllables_by_family[prefix] + make_syllables(3)
        for prefix, suffix in product(syllables_by_family, letters[:6])
    }
    examples = [
        (generate_text(n, 40, syllables_by_lang[lang]), lang)
        for n, lang in enumerate([*syllables_by_lang] * 5)
    ]
    model = fit_language_model(
        make_sample(examples[150:]), language.LANGUAGE_FAMILIES, cost=4.0, epochs=8
    )
    assert [
        len({lang[0] for lang in classifier.entrants})
        for classifier in model.languages.values()
    ] == [1] * 25
    assert len(pickle.dumps(model)) < 50e6
    assert (
        np.mean(
            model.predict(make_sample(examples[:150]).texts)[0]
            == list(syllables_by_lang)
        )
        >= 0.97
    )


def test_quality_score_matches_softmax_over_mean_embedding(spark):
    def compute_expected_score(text):
        frequencies = shares(quality._HASHER, text)
        vectors = [
            frequency * model.embeddings[column].astype(float)
            for column, frequency in frequencies.items()
        ]
        negative_logit, positive_logit = sum(vectors) @ model.output + model.bias
        return 1 / (1 + math.exp(negative_logit - positive_logit))

    # Each synthetic low-quality example repeats a single word.
    examples = [
        (generate_text(n, 40) if n % 2 else f"{generate_text(n, 1)} " * 40, n % 2)
        for n in range(30)
    ]
    model = fit_embeddings(
        make_sample(examples), dimensions=4, steps=200, rate=0.5, seed=0
    )
    rows = [*enumerate(text for text, _ in examples[:6]), *make_edge_case_rows()]
    expected = sort_by_id([(n, compute_expected_score(text)) for n, text in rows])
    actual = sort_by_id(collect_rows(score_quality(documents(spark, rows), model)))
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_evidence_sums_top_window_compression_gains(spark):
    def compute_expected_evidence(text):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        gains = []
        for start in range(0, len(words), 128):
            window = b""
            for word in words[start : start + 128]:
                hashes = *(
                    mix(pack_right_aligned(word[:size]) | size) for size in (4, 6)
                ), word_hash(word)
                window += b"".join(value.to_bytes(8, "little") for value in hashes)
            gains.append(
                len(non_toxic_compressor.compress(window + bytes(64)))
                - len(toxic_compressor.compress(window + bytes(64)))
            )
        return sum(sorted(gain for gain in gains if gain > 0)[-3:])

    # Synthetic toxic terms.
    insults = " Blorgish, grumpwit! "
    examples = [
        (generate_text(n, 60) + insults * (n % 5 == 0), int(n % 5 == 0))
        for n in range(100)
    ]
    dictionaries = fit_dictionaries(
        make_sample(examples), size=32 << 10, min_ratio=20.0, min_surprise=10.0
    )
    toxic_compressor, non_toxic_compressor = map(
        toxicity._build_compressor, (dictionaries.toxic, dictionaries.ordinary)
    )
    rows = [
        (1, insults),
        (2, insults.join(generate_text(n, 150) for n in range(6))),
        (3, generate_text(3, 127) + insults),
        *make_edge_case_rows(),
    ]
    expected = [(n, compute_expected_evidence(text)) for n, text in rows]
    assert 0 < expected[0][1] < expected[1][1]
    assert_same_rows(compute_evidence(documents(spark, rows), dictionaries), expected)
