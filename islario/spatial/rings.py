"""Identify the *clean* rings of a noded map: simple rings that neither overlap nor nest with another.

A clean ring's interior is determined by its winding order, and none of its edges lies inside another ring. Most rings
are clean, which can be verified with local checks. Rings that overlap and touch share a vertex where their interior
angles (*wedges*) overlap. Rings that overlap without touching are nested, and so are their bounding boxes.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from islario.runtime.scratch import materialize
from islario.spatial.bundles import BoundingCapsule
from islario.spatial.grid import BBOX_COLUMNS, Grids
from islario.spatial.shapes import (
    EDGE_COLUMNS,
    RING_KEY,
    directed_edges,
    explode_rings,
    normalize_edge_direction,
)

# Bounding capsule around the chord between a ring's extreme vertices on its longer axis.
CHORD_CAPSULE = BoundingCapsule(*BoundingCapsule._fields)


def edges_with_heading(shapes: DataFrame) -> DataFrame:
    """Return all ring edges with a heading vector that preserves their direction after splitting and normalization."""
    edges = directed_edges(explode_rings(shapes.select("feature_id", "polygons")))
    return edges.selectExpr(
        "*", *(f"float({axis}2 - {axis}1) AS heading_{axis}" for axis in "xy")
    )


def _corners(edges: DataFrame) -> DataFrame:
    """Return the distinct vertices of each ring.

    The next vertex and the bearings to both neighbours are only meaningful for vertices that the ring visits ``once``.
    """
    is_forward = "(x2 - x1) * heading_x + (y2 - y1) * heading_y > 0"
    endpoints = edges.repartition(*RING_KEY).selectExpr(
        *RING_KEY,
        f"stack(2, x1, y1, x2, y2, {is_forward}, x2, y2, x1, y1, NOT {is_forward}) AS (x, y, far_x, far_y, leaves)",
    )
    # Adding zero normalizes -0 to 0, so due west always has the same bearing.
    bearing = "atan2(far_y - y + 0D, far_x - x)"
    return endpoints.groupBy(*RING_KEY, "x", "y").agg(
        F.expr("count(*) = 2 AND count_if(leaves) = 1 AS once"),
        *(
            F.expr(f"max(far_{axis}) FILTER (WHERE leaves) AS next_{axis}")
            for axis in "xy"
        ),
        F.expr(f"max({bearing}) FILTER (WHERE leaves) AS ahead"),
        F.expr(f"max({bearing}) FILTER (WHERE NOT leaves) AS behind"),
    )


def _with_ring_properties(vertices: DataFrame) -> DataFrame:
    """Add the ring's ``simple`` and ``anticlockwise`` flags, bounding box and ``CHORD_CAPSULE`` to each vertex."""
    ring_window = f"OVER (PARTITION BY {', '.join(RING_KEY)})"
    total_turning_angle = f"sum(pi() - pmod(behind - ahead, {math.tau}D)) {ring_window}"
    with_ring_stats = vertices.selectExpr(
        "*",
        f"every(once) {ring_window} AND count(*) {ring_window} > 2 AND abs(abs({total_turning_angle}) - {math.tau}D) < 1 AS simple",
        f"{total_turning_angle} > 0 AS anticlockwise",
        *(
            f"{bound}({axis}) {ring_window} AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
        *(
            f"{bound}_by({a}, {b}) {ring_window} AS {a}_at_{bound}"
            for bound in ("min", "max")
            for a, b in ("xy", "yx")
        ),
    )
    is_wide = "max_x - min_x >= max_y - min_y"
    with_chords = with_ring_stats.selectExpr(
        *vertices.drop("once").columns,
        "simple",
        "anticlockwise",
        *BBOX_COLUMNS,
        *(
            f"IF({is_wide}, {bound}_x, x_at_{bound}) AS {end}_x"
            for end, bound in (("from", "min"), ("to", "max"))
        ),
        *(
            f"IF({is_wide}, y_at_{bound}, {bound}_y) AS {end}_y"
            for end, bound in (("from", "min"), ("to", "max"))
        ),
    )
    abs_cross_product = (
        "abs((to_x - from_x) * (y - from_y) - (to_y - from_y) * (x - from_x))"
    )
    return with_chords.selectExpr(
        "*",
        f"max({abs_cross_product}) {ring_window} / hypot(to_x - from_x, to_y - from_y) AS reach",
    )


class Rings:
    """Rings built from the noded output of ``edges_with_heading``.

    ``outlines`` has one row per ring, with its bounding box and ``CHORD_CAPSULE``.
    """

    def __init__(self, edges: DataFrame):
        self._corners = materialize(_with_ring_properties(_corners(edges))).frame
        self.outlines = self._corners.filter("x = from_x AND y = from_y").select(
            *RING_KEY, *BBOX_COLUMNS, *CHORD_CAPSULE
        )

    def doubtful(self) -> DataFrame:
        """Return the ``outlines`` of rings not proven clean. Exact duplicates of a clean ring count as clean."""
        touching = self._corners.join(
            self._disputed_positions(), ["x", "y"], "left_semi"
        ).select(*RING_KEY)
        nested = self.outlines.join(
            self._nested_boxes(), BBOX_COLUMNS, "left_semi"
        ).select(*RING_KEY)
        return self.outlines.join(
            touching.union(nested).distinct(), RING_KEY, "left_semi"
        )

    def sides_by_winding(self) -> DataFrame:
        """Return the edges of simple rings, flagging whether the ring's interior is ``on_left`` or ``on_right``."""
        interior_on_left = "anticlockwise = (x < next_x OR (x = next_x AND y < next_y))"
        endpoint_exprs = "x AS x1", "y AS y1", "next_x AS x2", "next_y AS y2"
        edges = self._corners.filter("simple").selectExpr(
            *endpoint_exprs, *RING_KEY, f"{interior_on_left} AS on_left"
        )
        return normalize_edge_direction(edges).selectExpr(
            *EDGE_COLUMNS, *RING_KEY, "on_left", "NOT on_left AS on_right"
        )

    def _disputed_positions(self) -> DataFrame:
        """Return vertices where distinct wedges overlap, plus those of non-simple rings, which have no wedges."""
        start_angle = "IF(anticlockwise, ahead, behind)"
        end_angle = "IF(anticlockwise, behind, ahead)"
        wedges = self._corners.filter("simple").selectExpr(
            "x", "y", f"{start_angle} AS opens", f"{end_angle} AS closes"
        )
        vertex_window = Window.partitionBy("x", "y").orderBy("opens", "closes")
        neighbour_angles = {
            "next": F.lead("opens").over(vertex_window),
            "first": F.first("opens").over(vertex_window),
        }
        with_neighbours = wedges.distinct().withColumns(neighbour_angles)
        # Only the last wedge may wrap around from pi to -pi, and only up to the start of the first wedge.
        overlapping = with_neighbours.filter(
            "IF(closes > opens, closes > next, next IS NOT NULL OR closes > first)"
        )
        return (
            overlapping.select("x", "y")
            .union(self._corners.filter("NOT simple").select("x", "y"))
            .distinct()
        )

    def _nested_boxes(self) -> DataFrame:
        """Return bounding boxes that strictly contain, or are strictly contained in, another."""
        ring_bounds = materialize(self.outlines.drop(*RING_KEY).distinct()).frame
        candidate_pairs = Grids.fitted_to(ring_bounds, CHORD_CAPSULE).points_in_boxes(
            ring_bounds.selectExpr(
                "from_x AS x",
                "from_y AS y",
                f"struct({', '.join(BBOX_COLUMNS)}) AS inner_box",
            ),
            ring_bounds,
        )
        is_strictly_inside = " AND ".join(
            f"box_min_{axis} < inner_box.min_{axis} AND inner_box.max_{axis} < box_max_{axis}"
            for axis in "xy"
        )
        outer_box = F.struct(
            *(F.col(f"box_{name}").alias(name) for name in BBOX_COLUMNS)
        )
        return (
            candidate_pairs.filter(is_strictly_inside)
            .select(F.inline(F.array("inner_box", outer_box)))
            .distinct()
        )
