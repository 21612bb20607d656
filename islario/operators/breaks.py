"""Natural breaks: classes of consecutive values that approximately minimise the within-class squared deviation.

Spark aggregates the values into a histogram, and the optimal breaks between its bins are found by dynamic programming
(Fisher, "On grouping for maximum homogeneity", 1958). Further passes over the values split the bins until the error
from breaking only at bin boundaries is provably within tolerance.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df

# Per pass and group: the maximum number of bins to split, and the approximate total number of resulting bins.
_SPLITS_PER_PASS = 64
_BINS_PER_PASS = 512


class _Bin(NamedTuple):
    low: float
    high: float
    members: int
    mean: float
    scatter: float

    @property
    def slack(self) -> float:
        return self.members * (self.high - self.low) ** 2


def _summarise_bins(
    values: DataFrame, group: str, value: str, *bin_keys: Column
) -> list[tuple[str, _Bin]]:
    aggregates = [
        F.min(value),
        F.max(value),
        F.count("*"),
        F.avg(value),
        F.var_pop(value) * F.count("*"),
    ]
    return [
        (row[0], _Bin(*row[-5:]))
        for row in values.groupBy(group, *bin_keys).agg(*aggregates).collect()
    ]


def _find_optimal_breaks(bins: list[_Bin], classes: int) -> tuple[list[int], float]:
    """Return the bin indexes of the optimal class boundaries and the resulting sum of squared deviations."""
    _, _, counts, means, scatters = np.array(bins).T
    classes = min(classes, len(bins))
    cost = np.full((classes + 1, len(bins) + 1), np.inf)
    cost[0, 0] = 0
    best_start = np.zeros(cost.shape, int)
    for end in range(1, len(bins) + 1):
        # Measure deviations from the class's last bin, so a distant outlier elsewhere causes no loss of precision.
        weight = counts[:end][::-1]
        offset = means[:end][::-1] - means[end - 1]
        squares = np.cumsum(scatters[:end][::-1] + weight * offset**2)
        candidate_costs = (
            cost[:-1, :end]
            + (squares - np.cumsum(weight * offset) ** 2 / np.cumsum(weight))[::-1]
        )
        cost[1:, end], best_start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    breaks = [len(bins)]
    for remaining in range(classes, 0, -1):
        breaks.insert(0, int(best_start[remaining, breaks[0]]))
    return breaks, float(cost[classes, -1])


def _find_bins_to_refine(
    bins: list[_Bin], classes: int, cost: float, tolerance: float
) -> list[_Bin]:
    """Return the bins whose splitting might reduce the cost by more than ``tolerance``, largest error bound first.

    Moving a whole bin to one side of an optimal break adds at most twice its width to each value's deviation,
    and there are ``classes - 1`` breaks; the threshold follows from the triangle inequality.
    """
    threshold = (
        cost * (1 - 1 / math.sqrt(1 + tolerance)) ** 2 / (4 * max(classes - 1, 1))
        if len(bins) >= classes
        else 0
    )
    coarse_bins = [
        bin_ for bin_ in bins if bin_.high > bin_.low and bin_.slack >= threshold
    ]
    return sorted(coarse_bins, key=lambda bin_: -bin_.slack)[:_SPLITS_PER_PASS]


def _split(
    values: DataFrame, group: str, value: str, coarse_bins: dict[str, list[_Bin]]
) -> list[tuple[str, _Bin]]:
    ranges = [
        {
            group: name,
            "_low": bin_.low,
            "_high": bin_.high,
            "_parts": _BINS_PER_PASS // len(bins),
        }
        for name, bins in coarse_bins.items()
        for bin_ in bins
    ]
    ranges_df = create_local_df(
        values.sparkSession,
        ranges,
        f"{group} string, _low double, _high double, _parts int",
    )
    in_range_df = values.join(F.broadcast(ranges_df), group).filter(
        f"{value} BETWEEN _low AND _high"
    )
    return _summarise_bins(
        in_range_df,
        group,
        value,
        F.col("_low"),
        F.expr(f"floor(({value} - _low) / (_high - _low) * _parts)"),
    )


def compute_natural_breaks(
    df: DataFrame,
    group: str,
    groups: Sequence[str],
    value: str,
    classes: int,
    tolerance: float = 0.04,
) -> DataFrame:
    """Divide the values of each listed group into ``classes``, or one class per distinct value if there are fewer.

    Returns one row per class: ``color_class`` (from 1), ``low``, ``high`` and ``members``. The sum of squared
    deviations exceeds the optimum by at most the fraction ``tolerance``.
    """
    values = materialize(
        df.filter(F.col(group).isin(*groups))
        .select(group, F.col(value).cast("double"))
        .dropna()
    ).frame
    bins: dict[str, list[_Bin]] = {}
    breaks: dict[str, list[int]] = {}
    new_bins = _summarise_bins(values, group, value)
    while new_bins:
        for name, bin_ in new_bins:
            bins.setdefault(name, []).append(bin_)
        coarse_bins = {}
        for name in {name for name, _ in new_bins}:
            bins[name].sort()
            breaks[name], cost = _find_optimal_breaks(bins[name], classes)
            coarse_bins[name] = _find_bins_to_refine(
                bins[name], classes, cost, tolerance
            )
            bins[name] = sorted(set(bins[name]) - set(coarse_bins[name]))
        new_bins = (
            _split(values, group, value, coarse_bins)
            if any(coarse_bins.values())
            else []
        )

    rows = [
        {
            group: name,
            "color_class": class_number,
            "low": bins[name][start].low,
            "high": bins[name][end - 1].high,
            "members": sum(bin_.members for bin_ in bins[name][start:end]),
        }
        for name in sorted(bins)
        for class_number, (start, end) in enumerate(pairwise(breaks[name]), start=1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        f"{group} string, color_class int, low double, high double, members long",
    )
