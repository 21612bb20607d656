"""Test axis ticks against hand-computed values and a brute-force search without pruning."""

import math
import random
from itertools import product

import pytest

from islario.operators.ticks import find_best_ticks, scale_breaks, tick_labels
from tests.builders import table
from tests.support import assert_same_rows

NICE_STEPS = [1, 5, 2, 2.5, 4, 3]


def all_labellings(lo: float, hi: float, target_count: int):
    power = math.floor(math.log10(hi - lo))
    for skip, step, count, exponent in product(
        range(1, 4), NICE_STEPS, range(2, 3 * target_count), range(power - 2, power + 2)
    ):
        unit = step * 10.0**exponent
        for start in range(
            (math.floor(hi / unit / skip) - count + 1) * skip,
            math.ceil(lo / unit / skip) * skip + 1,
        ):
            ticks = [(start + skip * i) * unit for i in range(count)]
            simplicity = 1 - NICE_STEPS.index(step) / 5 - skip + (0 in ticks)
            coverage = (
                1
                - 0.5
                * ((hi - ticks[-1]) ** 2 + (lo - ticks[0]) ** 2)
                / (0.1 * (hi - lo)) ** 2
            )
            ratio = (
                (count - 1)
                / (ticks[-1] - ticks[0])
                / ((target_count - 1) / (max(hi, ticks[-1]) - min(lo, ticks[0])))
            )
            yield 0.25 * simplicity + 0.2 * coverage + 0.5 * (
                2 - max(ratio, 1 / ratio)
            ), ticks


def test_pruned_search_matches_brute_force():
    rng = random.Random(0)
    for _ in range(60):
        scale, target_count = 10 ** rng.uniform(-4, 6), rng.choice([3, 5, 5, 7])
        lo = rng.uniform(-2, 2) * scale * rng.choice([1, 50])
        hi = lo + rng.uniform(0.1, 3) * scale
        scored = sorted(all_labellings(lo, hi, target_count), reverse=True)
        best_labellings = [
            pytest.approx(ticks, rel=1e-12)
            for score, ticks in scored
            if score > scored[0][0] - 1e-9
        ]
        assert [
            float(tick) for tick in find_best_ticks(lo, hi, target_count)
        ] in best_labellings


@pytest.mark.parametrize(
    ("lo", "hi", "labels"),
    [
        (-5.0, 105.0, "0 25 50 75 100"),
        (0.0, 1.0, "0.00 0.25 0.50 0.75 1.00"),
        (2013.5, 2024.5, "2016 2019 2022"),
        (-0.4, -0.0, "-0.4 -0.3 -0.2 -0.1 0.0"),
        (1e-7, 5e-7, "0.0000001 0.0000002 0.0000003 0.0000004 0.0000005"),
        (2023.0, 2023.0, "2023"),
        (-0.0, 0.0, "0"),
        (-1.25e-5, -1.25e-5, "-0.0000125"),
        (1e22, 1e22, "10000000000000000000000"),
        (None, None, ""),
        (1.0, math.nan, ""),
        (0.0, math.inf, ""),
        (2.0, 1.0, ""),
    ],
)
def test_labels(lo, hi, labels):
    assert tick_labels(lo, hi) == labels.split()


@pytest.mark.parametrize(
    ("lo", "hi"),
    [(-1.7e308, 1.7e308), (0.0, 5e-324), (1e16, 1e16 + 2), (0.3, 0.1 + 0.2)],
)
def test_extreme_ranges_are_labelled_without_scientific_notation(lo, hi):
    labels = tick_labels(lo, hi)
    assert len(set(labels)) > 2 and all(
        lo <= float(label) <= hi and "E" not in label.upper() for label in labels
    )


def test_breaks_are_computed_per_scale(spark):
    scales = table(
        spark,
        [("flat", 7, 7), ("none", None, None), (None, -20, 0)],
        "name string, lo long, hi long",
    )
    expected = [
        (None, i, -20.0 + 10 * i, str(-20 + 10 * i), -20.0, 0.0) for i in range(3)
    ]
    assert_same_rows(
        scale_breaks(scales, wanted=3), [("flat", 0, 7.0, "7", 7.0, 7.0), *expected]
    )
