"""Polygonize the directed boundary edges of a region."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.functions.geometry import POLYGONS_TYPE
from islario.spatial.shapes import EDGE_COLUMNS

Point = tuple[float, float]

_POLYGONS_ARROW_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


def _choose_leftmost_turn(
    previous: Point, current: Point, targets: list[Point]
) -> Point:
    def bearing(target: Point) -> float:
        return math.atan2(target[1] - current[1], target[0] - current[0])

    return (
        targets[0]
        if len(targets) == 1
        else min(targets, key=lambda p: (bearing(previous) - bearing(p)) % math.tau)
    )


def _trace_simple_rings(adjacency: dict[Point, list[Point]]) -> Iterator[list[Point]]:
    """Traverse each face boundary, yielding a closed ring whenever a vertex on the current path is revisited."""
    for start in sorted(adjacency):
        while adjacency[start]:
            path, path_index = [start], {start: 0}
            previous, current = start, adjacency[start].pop()
            while True:
                if current in path_index:
                    ring = path[path_index[current] :]
                    yield [*ring, current]
                    for vertex in ring:
                        del path_index[vertex]
                    del path[-len(ring) :]
                    if not path:
                        break
                path_index[current] = len(path)
                path.append(current)
                next_vertex = _choose_leftmost_turn(
                    previous, current, adjacency[current]
                )
                adjacency[current].remove(next_vertex)
                previous, current = current, next_vertex


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _ring_contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    crosses = (y[:-1] > 0) != (y[1:] > 0)
    to_the_right = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > y[:-1])
    return bool(np.count_nonzero(crosses & to_the_right) % 2)


def _polygons(edges: list[list[float]]) -> list | None:
    if sorted(edge[:2] for edge in edges) != sorted(edge[2:] for edge in edges):
        return None
    adjacency = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        adjacency[x1, y1].append((x2, y2))
    rings = [
        (_signed_area(ring), ring)
        for ring in map(np.array, _trace_simple_rings(adjacency))
    ]
    shells = [
        ring for area, ring in sorted(rings, key=lambda pair: pair[0]) if area > 0
    ]
    polygons = [[shell.tolist()] for shell in shells]
    mins, maxs = (
        np.array([bound(shell, axis=0) for shell in shells]).reshape(-1, 2)
        for bound in (np.min, np.max)
    )
    for hole in (ring for area, ring in rings if area < 0):
        point = hole[:2].mean(axis=0)
        candidates = np.flatnonzero(((mins <= point) & (point <= maxs)).all(axis=1))
        smallest_shell_idx = next(
            (
                index
                for index in candidates
                if _ring_contains_point(shells[index], point)
            ),
            None,
        )
        if smallest_shell_idx is None:
            return None
        polygons[smallest_shell_idx].append(hole.tolist())
    return polygons[::-1]


def _trace_polygons(outlines: pa.Array) -> pa.Array:
    edges = (
        outline.values.flatten().to_numpy().reshape(-1, 4).tolist()
        for outline in outlines
    )
    return pa.array(map(_polygons, edges), _POLYGONS_ARROW_TYPE)


def trace_polygons(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assemble each key's edges into ``polygons``. Edges must not cross and must have the interior on their left.

    Exteriors are anticlockwise, largest first, and holes are clockwise; ``polygons`` is null if the edges do not
    form closed rings. One group is collected per output row, and is at most twice the size of that row.
    """
    outlines = edges.groupBy(*keys).agg(
        F.collect_list(F.array(*EDGE_COLUMNS)).alias("_edges")
    )
    return outlines.select(
        *keys, F.arrow_udf(_trace_polygons, POLYGONS_TYPE)("_edges").alias("polygons")
    )
