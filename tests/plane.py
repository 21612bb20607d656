"""Naive pure-Python geometry functions used as a reference for testing the spatial operators."""

import json
import math
from fractions import Fraction
from itertools import combinations, pairwise


def polygons_of(geometry) -> list:
    """Extract the polygons from a well-formed geometry, with positions as (x, y) tuples."""
    if geometry is None:
        return []
    if geometry["type"] == "GeometryCollection":
        return [
            polygon
            for member in geometry["geometries"]
            for polygon in polygons_of(member)
        ]
    if geometry["type"] not in ("Polygon", "MultiPolygon"):
        return []
    coordinates = json.loads(geometry["coordinates"])
    polygons = coordinates if geometry["type"] == "MultiPolygon" else [coordinates]
    return [
        [[tuple(position[:2]) for position in ring] for ring in rings]
        for rings in polygons
    ]


def edges_of(ring) -> list:
    return [(a, b) for a, b in pairwise([*ring, *ring[:1]]) if a != b]


def all_edges(polygons) -> list:
    return [edge for rings in polygons for ring in rings for edge in edges_of(ring)]


def signed_area(ring) -> float:
    return math.fsum((a[0] - b[0]) * (a[1] + b[1]) for a, b in edges_of(ring)) / 2


def area(polygons) -> float:
    """Return the total area, assuming counterclockwise exterior rings and clockwise holes."""
    return sum(signed_area(ring) for rings in polygons for ring in rings)


def in_ring(point, ring) -> bool:
    x, y = point
    crossings = (
        a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1])
        for a, b in edges_of(ring)
        if (a[1] > y) != (b[1] > y)
    )
    return sum(crossing_x > x for crossing_x in crossings) % 2 == 1


def covers(polygons, point) -> bool:
    return any(
        rings
        and in_ring(point, rings[0])
        and not any(in_ring(point, hole) for hole in rings[1:])
        for rings in polygons
    )


def _orientation(edge, point) -> Fraction:
    (ax, ay), (bx, by), (x, y) = (
        map(Fraction, position) for position in (*edge, point)
    )
    return (bx - ax) * (y - ay) - (by - ay) * (x - ax)


def _bboxes_disjoint(edge_a, edge_b) -> bool:
    return any(
        max(first[0][axis], first[1][axis]) < min(second[0][axis], second[1][axis])
        for first, second in ((edge_a, edge_b), (edge_b, edge_a))
        for axis in (0, 1)
    )


def any_edges_cross(edges) -> bool:
    """Return whether any two edges properly intersect, using exact arithmetic."""
    return any(
        _orientation(a, b[0]) * _orientation(a, b[1]) < 0
        and _orientation(b, a[0]) * _orientation(b, a[1]) < 0
        for a, b in combinations({tuple(sorted(edge)) for edge in edges}, 2)
        if not _bboxes_disjoint(a, b)
    )


def distance_to_edge(point, edge) -> float:
    position, start, end = (complex(*coords) for coords in (point, *edge))
    projection = ((position - start) / (end - start)).real if end != start else 0
    return abs(position - start - min(max(projection, 0), 1) * (end - start))


def reference_douglas_peucker(ring, tolerance, first, last) -> set[int]:
    """Return the vertex indexes that Douglas-Peucker retains from ``first`` to ``last``, inclusive."""
    distances = {
        index: distance_to_edge(ring[index], (ring[first], ring[last]))
        for index in range(first + 1, last)
    }
    if max(distances.values(), default=0) <= tolerance:
        return {first, last}
    farthest = max(distances, key=distances.get)
    return reference_douglas_peucker(
        ring, tolerance, first, farthest
    ) | reference_douglas_peucker(ring, tolerance, farthest, last)
