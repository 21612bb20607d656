"""Determine which polygons lie on either side of each edge of a noded map (one with no crossing edges).

A ray cast from an edge's midpoint counts its crossings with the edges (``walls``) of each surrounding ring. Each ring
is bucketed into bands about one edge wide, so a ray is joined only to the few edges in its band, never to a whole ring.
Rays are cast east. Where an east-west border skews their band, they are cast north instead, across that border. Rings
that can be classified by winding order are excluded from ray casting, both as sources and as targets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.runtime.scratch import materialize
from islario.spatial.grid import Grids
from islario.spatial.noding import node_edges
from islario.spatial.rings import CHORD_CAPSULE, Rings, edges_with_heading
from islario.spatial.shapes import EDGE_COLUMNS, RING_KEY

SIDES = ("on_left", "on_right")

# Trapezoid formula: sum this term over a region's edges, adding where it lies to their left and subtracting otherwise.
STRIP = "(x1 - x2) * (y1 + y2) / 2"

_CROWDED_BAND = 32
_BANDING = ["min_x", "min_y", "band_x", "band_y"]
_MIDDLE = ["(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y"]


def _band_index_sql(ordinate: str, axis: str) -> str:
    return f"floor(({ordinate} - min_{axis}) / band_{axis})"


def _explode_edge_bands(edges: DataFrame, axis: str) -> DataFrame:
    """Return one row per edge and ``band`` it spans along ``axis``. Skip edges parallel to the rays, which never cross."""
    band_range = ", ".join(
        _band_index_sql(f"{bound}({axis}1, {axis}2)", axis)
        for bound in ("least", "greatest")
    )
    wall_columns = (f"{name} AS wall_{name}" for name in EDGE_COLUMNS)
    crossable = edges.filter(f"{axis}1 != {axis}2")
    return crossable.selectExpr(
        *RING_KEY,
        f"{axis == 'x'} AS north",
        *wall_columns,
        f"explode(sequence({band_range})) AS band",
    )


class RayCaster:
    """Casts rays against a set of rings, given a map's noded edges and the ``outlines`` of those ``Rings``."""

    def __init__(self, edges: DataFrame, outlines: DataFrame):
        band_widths = (
            F.expr(f"avg(abs({axis}2 - {axis}1)) AS band_{axis}") for axis in "xy"
        )
        rings = (
            edges.join(outlines, RING_KEY).groupBy(*outlines.columns).agg(*band_widths)
        )
        self.rings = materialize(rings.filter("band_x > 0 AND band_y > 0")).frame
        self.edges = materialize(
            edges.join(self.rings.select(*RING_KEY, *_BANDING), RING_KEY)
        ).frame
        self.walls, self.crowded = {}, {}
        edges_to_bucket = self.edges
        for axis in "yx":
            self.walls[axis] = _explode_edge_bands(edges_to_bucket, axis)
            skewed_bands = (
                self.walls[axis]
                .groupBy(*RING_KEY, "band")
                .count()
                .filter(f"count > {_CROWDED_BAND}")
            )
            self.crowded[axis] = materialize(
                skewed_bands.withColumnRenamed("count", f"load_{axis}")
            ).frame
            edges_to_bucket = self.edges.join(self.crowded[axis], RING_KEY, "left_semi")

    def _aimed(self, rays: DataFrame) -> DataFrame:
        for axis, skewed_bands in self.crowded.items():
            rays = rays.withColumn("band", F.expr(_band_index_sql(axis, axis))).join(
                skewed_bands, [*RING_KEY, "band"], "left"
            )
        directed_rays = rays.withColumn(
            "north", F.expr("zeroifnull(load_y) > zeroifnull(load_x)")
        )
        return directed_rays.withColumn(
            "band", F.expr(f"IF(north, band, {_band_index_sql('y', 'y')})")
        )

    def encounters(self) -> DataFrame:
        """Join each distinct edge to the ring edges in its ray's band, for each ring around its midpoint (``x``, ``y``)."""
        midpoints = (
            self.edges.select(*EDGE_COLUMNS).distinct().selectExpr("*", *_MIDDLE)
        )
        bbox_matches = Grids.fitted_to(self.rings, CHORD_CAPSULE).points_in_boxes(
            midpoints, self.rings
        )
        rays = bbox_matches.selectExpr(
            *midpoints.columns,
            *(f"box_{name} AS {name}" for name in (*RING_KEY, *_BANDING)),
        )
        walls = self.walls["y"].unionByName(self.walls["x"])
        return self._aimed(rays).join(walls.hint("merge"), [*RING_KEY, "north", "band"])

    def passages(self) -> DataFrame:
        """Return one row per edge and ring edge crossed by a ray starting just ``on_left`` or ``on_right`` of the edge."""

        def ray_crossing_sql(along: str, across: str) -> str:
            cross_lhs = f"(wall_{along}1 - {along}) * (wall_{across}2 - {across})"
            cross_rhs = f"(wall_{along}2 - {along}) * (wall_{across}1 - {across})"
            straddles_ray = (
                f"(wall_{across}1 > {across}) != (wall_{across}2 > {across})"
            )
            return f"{straddles_ray} AND ({cross_lhs} > {cross_rhs}) = (wall_{across}2 > wall_{across}1)"

        is_same_edge = " AND ".join(f"wall_{name} = {name}" for name in EDGE_COLUMNS)
        crosses_ray = (
            f"IF(north, {ray_crossing_sql('y', 'x')}, {ray_crossing_sql('x', 'y')})"
        )
        crossings = self.encounters().filter(f"{crosses_ray} AND NOT ({is_same_edge})")
        # A ray exits its source edge on one side, so it crosses that edge only when starting from the other side.
        exits_right = "IF(north, x = x2, y1 <= y AND y < y2)"
        source_edges = self._aimed(self.edges.selectExpr("*", *_MIDDLE))
        return crossings.selectExpr(
            *EDGE_COLUMNS, *RING_KEY, "true AS on_left", "true AS on_right"
        ).union(
            source_edges.selectExpr(
                *EDGE_COLUMNS, *RING_KEY, exits_right, f"NOT {exits_right}"
            )
        )


def classify_edge_sides(shapes: DataFrame, snap: float) -> DataFrame:
    """For each noded edge and surrounding polygon, flag whether the polygon lies ``on_left`` and ``on_right`` of it."""
    edges = node_edges(edges_with_heading(shapes), snap)
    rings = Rings(edges)
    crossings = rings.sides_by_winding()
    ambiguous_rings = materialize(rings.doubtful())
    if ambiguous_rings.rows:
        unambiguous = crossings.join(ambiguous_rings.frame, RING_KEY, "left_anti")
        crossings = unambiguous.unionByName(
            RayCaster(edges, ambiguous_rings.frame).passages()
        )
    # Even-odd rule: each crossing XORs in its ring's hash, leaving only the hashes of the rings containing the point.
    # An edge that a ring traverses twice therefore cancels out and encloses nothing.
    inside_flags = (
        F.expr(f"bit_xor(IF({side}, xxhash64(ring_idx), 0)) = xxhash64(0) AS {side}")
        for side in SIDES
    )
    return (
        crossings.groupBy(*EDGE_COLUMNS, "feature_id", "polygon_idx")
        .agg(*inside_flags)
        .drop("polygon_idx")
    )
