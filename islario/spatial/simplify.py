"""Douglas-Peucker simplification of individual lines, vectorized over Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.spatial.arrays import flatten_positions


def _distance_to_segment(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    delta, offset = end - start, points - start
    squared_length = (delta * delta).sum(axis=1)
    fraction = np.divide(
        (offset * delta).sum(axis=1),
        squared_length,
        out=np.zeros(len(points)),
        where=squared_length > 0,
    )
    return np.hypot(*(offset - np.clip(fraction, 0, 1)[:, None] * delta).T)


def douglas_peucker(
    points: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    tolerance: float,
    must_split: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Simplify the lines ``points[first[i]:last[i] + 1]`` and return the sorted indexes of the retained points.

    All lines are split together, one level per iteration. ``must_split`` takes arrays of start and end indexes
    and can force a split of segments that are within the tolerance.
    """
    retained = [first, last]
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        line_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior = np.arange(sizes.sum()) + (first + 1 - offsets)[line_idx]
        distance = np.nan_to_num(
            _distance_to_segment(
                points[interior], points[first[line_idx]], points[last[line_idx]]
            )
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[line_idx], interior, len(points)), offsets
        )
        split = max_distance > tolerance
        if must_split is not None:
            split |= must_split(first, last)
        retained.append(farthest[split])
        first = np.concatenate([first[split], farthest[split]])
        last = np.concatenate([farthest[split], last[split]])
    return np.unique(np.concatenate(retained))


def simplified_indexes(
    line_col: str, tolerance: float, keep_loops: bool = False
) -> Column:
    """Return the vertex indexes to retain in ``line_col``. ``keep_loops`` prevents loops from collapsing to a point."""

    @F.arrow_udf("array<int>")
    def simplify(lines: pa.Array) -> pa.Array:
        points, offsets = flatten_positions(lines)
        non_empty = np.diff(offsets) > 0

        def is_loop(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return (points[first] == points[last]).all(axis=1)

        endpoints = offsets[:-1][non_empty], offsets[1:][non_empty] - 1
        retained = douglas_peucker(
            points, *endpoints, tolerance, is_loop if keep_loops else None
        )
        retained_offsets = np.searchsorted(retained, offsets)
        local_indexes = retained - np.repeat(offsets[:-1], np.diff(retained_offsets))
        return pa.ListArray.from_arrays(
            retained_offsets.astype(np.int32), local_indexes.astype(np.int32)
        )

    return simplify(line_col)


def simplify_rings(rings: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each ``ring`` and return one row per retained vertex: its original ``vertex_idx``, ``x`` and ``y``.

    Rings are simplified independently and without a shuffle, so shared borders may no longer match.
    """
    other_columns = rings.drop("ring").columns
    vertices = "transform(_kept, index -> named_struct('vertex_idx', index, 'x', ring[index][0], 'y', ring[index][1]))"
    return rings.withColumn("_kept", simplified_indexes("ring", tolerance)).selectExpr(
        *other_columns, f"inline({vertices})"
    )
