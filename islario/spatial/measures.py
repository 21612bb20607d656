"""Planar area, perimeter and centroid of polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.spatial.shapes import directed_edges, explode_rings

# A ring with an area below this threshold is degenerate and has no centroid.
FLAT_RING_AREA = 1e-12


def measure_polygons(shapes: DataFrame) -> DataFrame:
    """Replace the ``polygons`` column with ``area``, ``perimeter``, ``centroid_x`` and ``centroid_y``.

    The other columns must form a unique key. Holes are subtracted, winding order is ignored and open rings are
    treated as closed. Edges are aggregated map-side, so only one row per ring is shuffled.
    """
    key_cols = shapes.drop("polygons").columns
    # Use coordinates relative to the ring's first vertex to preserve precision for small rings far from the origin.
    rings = explode_rings(shapes).selectExpr(
        "*", "get(ring, 0)[0] AS _x", "get(ring, 0)[1] AS _y"
    )
    edges = directed_edges(rings).selectExpr(
        "*", "((x1 - _x) * (y2 - _y) - (x2 - _x) * (y1 - _y)) / 2 AS _wedge"
    )
    ring_stats = edges.groupBy(*key_cols, "polygon_idx", "ring_idx", "_x", "_y").agg(
        F.expr("sum(_wedge) AS _area"),
        F.expr("sum(_wedge * ((x1 - _x) + (x2 - _x))) / 3 AS _moment_x"),
        F.expr("sum(_wedge * ((y1 - _y) + (y2 - _y))) / 3 AS _moment_y"),
        F.expr("sum(sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))) AS _length"),
    )
    sign = F.expr(
        f"IF(abs(_area) < {FLAT_RING_AREA}, 0, sign(_area)) * IF(ring_idx = 0, 1, -1)"
    )
    return (
        ring_stats.withColumn("_sign", sign)
        .groupBy(*key_cols)
        .agg(
            F.expr("sum(_sign * _area) AS area"),
            F.expr("sum(_length) AS perimeter"),
            F.expr(
                "try_divide(sum(_sign * (_moment_x + _area * _x)), sum(_sign * _area)) AS centroid_x"
            ),
            F.expr(
                "try_divide(sum(_sign * (_moment_y + _area * _y)), sum(_sign * _area)) AS centroid_y"
            ),
        )
    )
