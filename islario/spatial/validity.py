"""Validity checks for individual rings. Each ring is stored in a single row, so no shuffle is needed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.spatial.arrays import flatten_positions

RING_ERROR_COLUMNS = ["too_short", "is_open", "self_crossing"]

_PAIR_BATCH_SIZE = 100_000


def _find_intersecting_boxes(
    mins: np.ndarray, maxs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of boxes that touch or overlap, using a bounding volume hierarchy over consecutive boxes."""
    levels = [(mins, maxs)]
    while len(mins) > 1:
        pair_starts = np.arange(0, len(mins), 2)
        mins = np.minimum.reduceat(mins, pair_starts)
        maxs = np.maximum.reduceat(maxs, pair_starts)
        levels.append((mins, maxs))
    siblings = [
        (np.arange(0, len(boxes) - 1, 2), np.arange(1, len(boxes), 2))
        for boxes, _ in levels
    ]
    pending = [(depth, a, b) for depth, (a, b) in enumerate(siblings)]
    while pending:
        depth, a, b = pending.pop()
        mins, maxs = levels[depth]
        a, b = a[b < len(mins)], b[b < len(mins)]
        intersects = ((mins[a] <= maxs[b]) & (mins[b] <= maxs[a])).all(axis=1)
        a, b = a[intersects], b[intersects]
        if depth == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            children_a = 2 * a[batch, None] + [0, 0, 1, 1]
            children_b = 2 * b[batch, None] + [0, 1, 0, 1]
            pending.append((depth - 1, children_a.ravel(), children_b.ravel()))


def _straddles(
    start: np.ndarray, end: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Check whether ``first`` and ``second`` lie strictly on opposite sides of the line from ``start`` to ``end``."""
    normal = (end - start)[:, ::-1] * [1, -1]
    return (
        np.sign((normal * (first - start)).sum(axis=1))
        * np.sign((normal * (second - start)).sum(axis=1))
        < 0
    )


def _detect_ring_errors(rings: pa.Array) -> pa.Array:
    points, offsets = flatten_positions(rings)
    ring_idx = np.repeat(np.arange(len(rings)), np.diff(offsets))
    next_idx = np.arange(1, len(points) + 1)
    is_closing = next_idx == offsets[ring_idx + 1]
    next_idx[is_closing] = offsets[ring_idx[is_closing]]
    has_length = (points != points[next_idx]).any(axis=1)

    def to_ring_mask(indexes: np.ndarray) -> np.ndarray:
        return np.bincount(indexes, minlength=len(rings)) > 0

    is_open = to_ring_mask(ring_idx[is_closing & has_length])
    start, end, ring_idx = (
        points[has_length],
        points[next_idx[has_length]],
        ring_idx[has_length],
    )
    first_edge = np.searchsorted(ring_idx, ring_idx)
    is_third_vertex = (end != start[first_edge]).any(axis=1) & (
        end != end[first_edge]
    ).any(axis=1)

    # Use the ring index as a third dimension so that boxes from different rings never intersect.
    mins, maxs = (
        np.column_stack([bound(start, end), ring_idx])
        for bound in (np.minimum, np.maximum)
    )
    self_crossing = np.zeros(len(rings), bool)
    for a, b in _find_intersecting_boxes(mins, maxs):
        crosses = _straddles(start[a], end[a], start[b], end[b]) & _straddles(
            start[b], end[b], start[a], end[a]
        )
        self_crossing[ring_idx[a[crosses]]] = True
    return pa.StructArray.from_arrays(
        [~to_ring_mask(ring_idx[is_third_vertex]), is_open, self_crossing],
        RING_ERROR_COLUMNS,
    )


def check_rings(rings: DataFrame) -> DataFrame:
    """Replace each ``ring`` with its vertex count (``positions``) and three error flags.

    ``too_short``: fewer than three distinct vertices. ``is_open``: the last vertex differs from the first.
    ``self_crossing``: two edges, including the closing edge, properly intersect; touching does not count.
    """
    detect_errors = F.arrow_udf(
        _detect_ring_errors, ", ".join(f"{name} boolean" for name in RING_ERROR_COLUMNS)
    )
    checked = rings.withColumns(
        {"positions": F.size("ring").cast("long"), "_faults": detect_errors("ring")}
    )
    return checked.select(
        *rings.drop("ring").columns, "positions", F.inline(F.array("_faults"))
    )
