"""Decompose a map patch into trapezoids, each entirely inside or outside every ring.

Vertical lines through all vertices and intersections split the patch into *slabs*. The edge segments within a slab are
ordered vertically, and each is the lower boundary of a trapezoid. Runs in Python workers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from islario.spatial.patches import Patch

# A run's ``depth`` adds 1 for being inside the polygon's exterior ring and 2 for each hole it is inside.
GROUND, IN_HOLE = 1, 3

_SEGMENT_BATCH_SIZE = 1 << 16
_ITEMS_PER_POINT, _MOST_ITEMS = 32, 1 << 20
_NOISE_ULPS = 32


class PatchTooComplexError(Exception):
    """Raised when so many edges lie side by side that a task's work would be quadratic in the edge count."""


class Trapezoids(NamedTuple):
    """Trapezoid ``areas`` and the runs of trapezoids, ``[first, end)``, that share a ``depth`` within a polygon."""

    areas: np.ndarray
    first: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    feature: np.ndarray

    def topmost(self, runs: np.ndarray) -> np.ndarray:
        """Return the maximum feature among the selected runs covering each trapezoid, or -1 if there is none.

        Each run is covered by two spans of power-of-two length, as in a sparse table.
        """
        first = self.first[runs]
        end = self.end[runs]
        feature = self.feature[runs]
        levels = np.frexp(end - first)[1] - 1
        max_feature = np.full(len(self.areas), -1)
        for level in range(levels.max(initial=0), -1, -1):
            span, at_level = 1 << level, levels == level
            max_feature[span:] = np.maximum(max_feature[span:], max_feature[:-span])
            np.maximum.at(
                max_feature,
                np.append(first[at_level], end[at_level] - span),
                np.tile(feature[at_level], 2),
            )
        return max_feature


def max_expansion_size(patch: Patch) -> int:
    """Return how many items a patch's points may expand into before ``PatchTooComplexError`` is raised."""
    return 4 * _SEGMENT_BATCH_SIZE + min(
        _ITEMS_PER_POINT * len(patch.ring), _MOST_ITEMS
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray, max_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indexes and values."""
    if counts.sum() > max_items:
        raise PatchTooComplexError
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + counts - counts.cumsum())[range_idx],
    )


def _count_slab_segments(patch: Patch) -> int:
    x_rank = np.unique(patch.points[:, 0], return_inverse=True)[1]
    return np.abs(x_rank - x_rank[patch.following()]).sum()


def _split_into_bands(patch: Patch, segment_count: int) -> Iterator[Patch]:
    """Bisect a patch horizontally while that reduces the segment count, as a vertex only splits edges in its own band."""
    if segment_count > _SEGMENT_BATCH_SIZE:
        median_y = np.median(np.unique(patch.points[:, 1]))
        halves = [patch.clipped(1, median_y, side) for side in (-1, 1)]
        if sum(counts := [*map(_count_slab_segments, halves)]) < 0.9 * segment_count:
            for half, count in zip(halves, counts, strict=True):
                yield from _split_into_bands(half, count)
            return
    if segment_count:
        yield patch


def _compute_slab_segments(band: Patch) -> tuple[np.ndarray, ...]:
    """Return each segment's slab, ring, width, and left and right y coordinates."""
    (x, y), start_idx, end_idx = (
        band.points.T,
        np.arange(len(band.ring)),
        band.following(),
    )
    slab_bounds, x_rank = np.unique(x, return_inverse=True)
    west, east = np.where(
        x_rank < x_rank[end_idx], [start_idx, end_idx], [end_idx, start_idx]
    )
    edge, slab = expand_ranges(
        x_rank[west], x_rank[east] - x_rank[west], max_expansion_size(band)
    )
    x1, y1, dx, dy = (
        column[edge]
        for column in (x[west], y[west], x[east] - x[west], y[east] - y[west])
    )
    heights = (y1 + dy * ((slab_bounds[index] - x1) / dx) for index in (slab, slab + 1))
    return slab, band.ring[edge], np.diff(slab_bounds)[slab], *heights


def _stack_slab_segments(band: Patch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each segment's ring and the area above it, bottom to top per slab. Split slabs where segments cross."""
    segments, budget = _compute_slab_segments(band), max_expansion_size(band)
    epsilon = _NOISE_ULPS * np.spacing(np.abs(band.points[:, 1]).max())
    while len(segments[0]):
        if (budget := budget - len(segments[0])) < 0:
            raise PatchTooComplexError
        order = np.lexsort((segments[3] + segments[4], segments[0]))
        slab, ring, width, left, right = (column[order] for column in segments)
        is_top = np.diff(slab, append=-1) != 0
        slab = is_top.cumsum() - is_top
        left_gap, right_gap = (
            np.where(is_top, 0, np.diff(heights, append=0)) for heights in (left, right)
        )

        crossed = np.flatnonzero(np.minimum(left_gap, right_gap) < -epsilon)
        crossing_fractions = left_gap[crossed] / (
            left_gap[crossed] - right_gap[crossed]
        )
        centrality_order = np.argsort(-np.abs(crossing_fractions - 0.5))
        cuts = np.full(slab[-1] + 1, np.nan)
        cuts[slab[crossed][centrality_order]] = crossing_fractions[centrality_order]
        done = np.isnan(cut := cuts[slab])
        yield ring[done], (width * (left_gap + right_gap) / 2)[done]

        slab, ring, width, left, right, cut = (
            column[~done] for column in (slab, ring, width, left, right, cut)
        )
        cut_y = left + (right - left) * cut
        halves = (2 * slab, ring, width * cut, left, cut_y), (
            2 * slab + 1,
            ring,
            width * (1 - cut),
            cut_y,
            right,
        )
        segments = [*map(np.append, *halves)]


def decompose_into_trapezoids(patch: Patch) -> Iterator[Trapezoids]:
    """Yield a patch's trapezoids band by band, using the even-odd fill rule. May raise ``PatchTooComplexError``."""
    for band in _split_into_bands(patch, _count_slab_segments(patch)):
        ring, areas = map(np.concatenate, zip(*_stack_slab_segments(band), strict=True))
        # A ring has an even number of segments in every slab, which alternate between entering and exiting it.
        depth_deltas = 1 + band.is_hole[ring]
        depth_deltas[np.argsort(ring, kind="stable")[1::2]] *= -1
        order = np.argsort(band.polygon[ring], kind="stable")
        inside = np.flatnonzero(depth := depth_deltas[order].cumsum())
        yield Trapezoids(
            areas,
            order[inside],
            order[inside + 1],
            depth[inside],
            band.feature[ring[order[inside]]],
        )
