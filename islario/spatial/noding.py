"""Edge noding: split edges until any two either coincide or intersect only at their endpoints."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from islario.functions.columns import with_optimizer_barrier
from islario.runtime.scratch import materialize
from islario.spatial.bundles import BoundingCapsule
from islario.spatial.grid import Grids
from islario.spatial.shapes import EDGE_COLUMNS, normalize_edge_direction

_OTHER_EDGE = [f"other_{name}" for name in EDGE_COLUMNS]


class SnapPrecisionError(RuntimeError):
    """Raised when noding does not converge because rounding error is too large for the snap tolerance."""


class _Edge(NamedTuple):
    """An edge's coordinate columns and the geometric predicates on them."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @property
    def ends(self) -> list[tuple[Column, Column]]:
        return [(self.x1, self.y1), (self.x2, self.y2)]

    def side(self, x: Column, y: Column) -> Column:
        """Return the cross product: the point's signed distance to the left of the edge's line, times edge length."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def separates(self, other: "_Edge") -> Column:
        """Test whether the other edge's endpoints lie strictly on opposite sides of this edge's line."""
        return self.side(other.x1, other.y1) * self.side(other.x2, other.y2) < 0

    def carries(self, x: Column, y: Column, tolerance: float) -> Column:
        """Test whether the point lies on the edge within ``tolerance``, strictly between its endpoints."""
        is_between = (x - self.x1) * (x - self.x2) + (y - self.y1) * (y - self.y2) < 0
        extent = F.greatest(F.abs(self.x2 - self.x1), F.abs(self.y2 - self.y1))
        return is_between & (F.abs(self.side(x, y)) <= tolerance * extent)

    def cut(self, x: Column, y: Column, condition: Column) -> Column:
        """Return a struct of the edge and its split point when ``condition`` is true, otherwise null."""
        columns = zip([*EDGE_COLUMNS, "x", "y"], [*self, x, y], strict=True)
        return F.when(
            condition, F.struct(*(column.alias(name) for name, column in columns))
        )


def snap_ordinate(ordinate: Column, tolerance: float) -> Column:
    """Round an ordinate to a tenth of the tolerance, so positions differing by floating-point noise become equal."""
    scale = float(round(10 / tolerance))
    return F.rint(ordinate * scale) / scale


def _with_bboxes(edges: DataFrame, margin: float) -> DataFrame:
    min_exprs = (f"least({axis}1, {axis}2) - {margin}D AS min_{axis}" for axis in "xy")
    max_exprs = (
        f"greatest({axis}1, {axis}2) + {margin}D AS max_{axis}" for axis in "xy"
    )
    return edges.selectExpr(*EDGE_COLUMNS, *min_exprs, *max_exprs)


def _find_cuts(pairs: DataFrame, tolerance: float) -> DataFrame:
    """Return the points (``x``, ``y``) at which the edges in the candidate pairs must be split."""
    left = _Edge(*map(F.col, EDGE_COLUMNS))
    right = _Edge(*map(F.col, _OTHER_EDGE))
    endpoint_checks = [
        (edge, endpoint)
        for edge, other in ((left, right), (right, left))
        for endpoint in other.ends
    ]
    # Pushing these predicates into the join condition would make its generated code too large to compile.
    flagged_pairs = pairs.select(
        with_optimizer_barrier(*EDGE_COLUMNS, *_OTHER_EDGE)
    ).withColumn(
        "_touches",
        F.array(
            *(edge.carries(*endpoint, tolerance) for edge, endpoint in endpoint_checks)
        ),
    )
    is_touching = F.array_contains("_touches", True)
    intersecting_pairs = materialize(
        flagged_pairs.filter(
            is_touching | (left.separates(right) & right.separates(left))
        )
    ).frame

    start_side, end_side = (right.side(*endpoint) for endpoint in left.ends)
    fraction = F.try_divide(start_side, start_side - end_side)
    intersection = [
        snap_ordinate(start + (end - start) * fraction, tolerance)
        for start, end in zip(*left.ends, strict=True)
    ]
    split_points = [
        edge.cut(*endpoint, F.col("_touches")[index])
        for index, (edge, endpoint) in enumerate(endpoint_checks)
    ]
    split_points += [edge.cut(*intersection, ~is_touching) for edge in (left, right)]
    return (
        intersecting_pairs.select(F.inline(F.array(*split_points)))
        .filter("(x != x1 OR y != y1) AND (x != x2 OR y != y2)")
        .distinct()
    )


def _split(edges: DataFrame, split_points: DataFrame) -> DataFrame:
    edge_window = Window.partitionBy(*EDGE_COLUMNS).orderBy(
        F.expr("(x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)"), "x", "y"
    )
    point = F.array("x", "y")
    start = F.array("x1", "y1")
    end = F.array("x2", "y2")
    ordered_points = split_points.withColumns(
        {
            "_next": F.lead(point).over(edge_window),
            "_is_first": F.row_number().over(edge_window) == 1,
        }
    )
    next_segment = F.concat(point, F.coalesce("_next", end))
    segments = F.when(
        F.col("_is_first"), F.array(F.concat(start, point), next_segment)
    ).otherwise(F.array(next_segment))
    joined = edges.join(
        ordered_points.select(
            with_optimizer_barrier(*EDGE_COLUMNS), segments.alias("_parts")
        ),
        EDGE_COLUMNS,
        "left",
    )
    endpoint_cols = {
        name: F.coalesce(F.col("_part")[index], F.col(name))
        for index, name in enumerate(EDGE_COLUMNS)
    }
    return normalize_edge_direction(
        joined.withColumn("_part", F.explode_outer("_parts")).withColumns(endpoint_cols)
    ).select(*edges.columns)


def node_edges(edges: DataFrame, tolerance: float, max_passes: int = 25) -> DataFrame:
    """Split edges where they cross, or where another edge's endpoint lies within ``tolerance`` of them.

    The segments are undirected, snapped with ``snap_ordinate``, and keep their edge's other columns. A split bends an
    edge very slightly, which may create new intersections, so nearby edges are rechecked until none remain.
    Raise ``SnapPrecisionError`` if this does not converge within ``max_passes``.
    """
    snapped_edges = edges.withColumns(
        {name: snap_ordinate(F.col(name), tolerance) for name in EDGE_COLUMNS}
    )
    current = materialize(
        normalize_edge_direction(snapped_edges).filter("x1 != x2 OR y1 != y2")
    )
    candidates = _with_bboxes(current.frame, tolerance)
    grids = Grids.fitted_to(
        candidates, BoundingCapsule(*EDGE_COLUMNS, reach=f"{tolerance}D")
    )
    for _ in range(max_passes):
        split_points = _find_cuts(
            grids.overlapping_pairs(candidates.distinct()), tolerance
        )
        if split_points.isEmpty():
            return current.frame
        previous = current
        current = materialize(_split(current.frame, split_points))
        previous.release()
        candidates = grids.around(
            _with_bboxes(current.frame, tolerance),
            _with_bboxes(split_points, 2 * tolerance),
        )
    raise SnapPrecisionError(
        f"Edges still cross after {max_passes} passes; {tolerance} is too fine for these coordinates"
    )
