"""Nice ticks for continuous axes and legends, using the extended Wilkinson algorithm (Talbot, Lin and Hanrahan, 2010).

A labelling takes every ``skip``-th multiple of a *unit*, which is a nice number times a power of ten. It is scored on
simplicity, coverage of the range and closeness to the target density. Each score has an upper bound that decreases
as the search widens, so the search can be pruned and still find the global optimum. Ticks are exact decimals.
"""

import math
from collections.abc import Iterator
from decimal import Context, Decimal
from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The nice numbers 1, 5, 2, 2.5, 4 and 3 in tenths, in order of preference, and the weights of the three scores.
NICE_TENTHS = (10, 50, 20, 25, 40, 30)
SIMPLICITY, COVERAGE, DENSITY = 0.25, 0.2, 0.5

# A candidate must beat the best score by more than floating-point error.
_SCORE_TOLERANCE = 1e-12
_EXACT_CONTEXT = Context(prec=1000)


def _coverage_score(lower_overhang: float, upper_overhang: float, span: float) -> float:
    return 1 - 50 * ((lower_overhang / span) ** 2 + (upper_overhang / span) ** 2)


def _candidate_placements(
    low: Fraction, high: Fraction, skip: int, num_ticks: int, wanted: int
) -> Iterator[tuple[float, range]]:
    """Yield the score and ticks of each placement over a range given in units. Scores exclude the unit's simplicity."""
    span = float(high - low)
    tick_span = skip * (num_ticks - 1)
    for start in range(
        math.floor(high / skip) * skip - tick_span, math.ceil(low / skip) * skip + 1
    ):
        multiples = range(start, start + tick_span + 1, skip)
        lower_overhang = float(low - start)
        upper_overhang = tick_span - span - lower_overhang
        density_ratio = (
            (span + max(lower_overhang, 0) + max(upper_overhang, 0))
            / skip
            / (wanted - 1)
        )
        density = 2 - max(density_ratio, 1 / density_ratio)
        yield SIMPLICITY * (0 in multiples) + COVERAGE * _coverage_score(
            lower_overhang, upper_overhang, span
        ) + DENSITY * density, multiples


def find_best_ticks(lo: float, hi: float, wanted: int = 5) -> list[Decimal]:
    """Return the best-scoring ticks for a range with ``lo < hi``. They may extend past its bounds or stop short."""
    low = Fraction(lo)
    high = Fraction(hi)
    best_score = -math.inf
    best_ticks = []
    magnitude = math.log10((high - low).numerator) - math.log10(
        (high - low).denominator
    )
    for skip, rank, tenths in (
        (skip, *nice) for skip in count(1) for nice in enumerate(NICE_TENTHS)
    ):
        simplicity = SIMPLICITY * (1 - rank / (len(NICE_TENTHS) - 1) - skip)
        if simplicity + SIMPLICITY + COVERAGE + DENSITY < best_score:
            break
        for num_ticks in count(2):
            max_partial_score = (
                simplicity
                + SIMPLICITY
                + DENSITY * min(2 - (num_ticks - 1) / (wanted - 1), 1)
            )
            if max_partial_score + COVERAGE < best_score:
                break
            for exponent in count(
                math.ceil(magnitude - math.log10((num_ticks + 1) * skip * tenths))
            ):
                unit = tenths * Fraction(10) ** exponent
                span = float((high - low) / unit)
                overhang = max(skip * (num_ticks - 1) - span, 0) / 2
                if (
                    max_partial_score
                    + COVERAGE * _coverage_score(overhang, overhang, span)
                    < best_score
                ):
                    break
                for score, multiples in _candidate_placements(
                    low / unit, high / unit, skip, num_ticks, wanted
                ):
                    if simplicity + score > best_score + _SCORE_TOLERANCE:
                        best_score = simplicity + score
                        best_ticks = [
                            _EXACT_CONTEXT.scaleb(n * tenths, exponent)
                            for n in multiples
                        ]
    return best_ticks


def tick_labels(lo: float | None, hi: float | None, wanted: int = 5) -> list[str]:
    """Format the ticks from ``lo`` to ``hi`` in fixed-point notation, with the fewest decimal places that fit them all.

    Equal bounds produce a single tick. Null, non-finite or reversed bounds produce none.
    """
    if lo is None or hi is None or not -math.inf < lo <= hi < math.inf:
        return []
    ticks = find_best_ticks(lo, hi, wanted) if lo < hi else [Decimal(repr(lo))]
    visible_ticks = [
        tick.normalize(_EXACT_CONTEXT) for tick in ticks if lo <= float(tick) <= hi
    ]
    decimal_places = max([0, *(-tick.as_tuple().exponent for tick in visible_ticks)])
    return [f"{tick:z.{decimal_places}f}" for tick in visible_ticks]


def expand_range(scales: DataFrame, margin: Column | float) -> DataFrame:
    """Pad each scale's ``lo`` and ``hi`` by a fraction of its range, so that no mark is drawn on the edge."""
    padding = (F.col("hi") - F.col("lo")) * margin
    return scales.withColumns(
        {"lo": F.col("lo") - padding, "hi": F.col("hi") + padding}
    )


def scale_breaks(scales: DataFrame, wanted: int = 5) -> DataFrame:
    """Expand each scale's ``lo`` and ``hi`` into one row per tick: zero-based ``break_idx``, ``value`` and ``label``."""
    if wanted < 2:
        raise ValueError("An axis needs at least two ticks")

    @F.arrow_udf("array<string>")
    def tick_labels_udf(lows: pa.Array, highs: pa.Array) -> pa.Array:
        ranges = zip(lows.to_pylist(), highs.to_pylist(), strict=True)
        return pa.array(
            [tick_labels(lo, hi, wanted) for lo, hi in ranges], pa.list_(pa.string())
        )

    bounds = [F.col(name).cast("double") for name in ("lo", "hi")]
    ticks = scales.select(
        "*", F.posexplode(tick_labels_udf(*bounds)).alias("break_idx", "label")
    )
    value = F.col("label").cast("double").alias("value")
    return ticks.select(
        *scales.drop("lo", "hi").columns, "break_idx", value, "label", *bounds
    )
