"""A bounding volume hierarchy for skewed grid cells that hold many long, thin shapes with overlapping bounding boxes.

The cell is treated as a *slab*, and each shape as its capsule's centre line, defined by its intercepts at the slab's
two sides. Steep shapes are handled the same way with the axes swapped. Lines with similar intercepts form a *bundle*,
and bundles nest into a tree. A bundle's minimum and maximum intercepts define a trapezoid, its *hull*, that contains
all its shapes. A probe shape traverses the tree top-down, entering only bundles whose hull it intersects, so it is
compared only with nearby shapes and those that cross it. Edges converging on one point are still all compared.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.operators.ordering import number_rows
from islario.runtime.scratch import materialize

# Each bundle has 2 ** _BITS members.
_BITS = 4
_CURVE_BITS = 30
_ROUNDING = 1e-14


class BoundingCapsule(NamedTuple):
    """SQL expressions for a segment inside a bounding box and the shape's maximum distance (``reach``) from it."""

    from_x: str
    from_y: str
    to_x: str
    to_y: str
    reach: str

    def is_steep(self) -> str:
        return f"abs({self.to_y} - {self.from_y}) > abs({self.to_x} - {self.from_x})"

    def framed(self) -> str:
        """Return SQL for a struct of the capsule and its bounding box, with ``u`` along the slab and ``v`` across it."""

        def build_struct(u_axis: str, v_axis: str) -> str:
            fields = [f"double({self.reach}) AS reach"]
            for name, axis in (("u", u_axis), ("v", v_axis)):
                endpoints = getattr(self, f"from_{axis}"), getattr(self, f"to_{axis}")
                fields += [f"{endpoints[0]} AS {name}1", f"{endpoints[1]} AS {name}2"]
                fields += [
                    f"{bound}_{axis} AS {bound}_{name}" for bound in ("min", "max")
                ]
            return f"struct({', '.join(fields)})"

        return f"IF(_steep, {build_struct('y', 'x')}, {build_struct('x', 'y')})"


def _lines(
    build_side: DataFrame, cells: DataFrame, capsule: BoundingCapsule
) -> DataFrame:
    """Return each build row (``home``) with its line's intercepts, padding (``slack``) and Z-order key (``place``)."""
    slabs = cells.selectExpr(
        "_cell",
        """stack(2, false, min_x, max_x, min_y, max_y, true, min_y, max_y, min_x, max_x)
            AS (_steep, start, stop, foot, top)""",
    )
    oriented = build_side.selectExpr(
        "*", "struct(*) AS _home", f"{capsule.is_steep()} AS _steep"
    ).selectExpr(
        "_home AS home", "_cell", "_steep", f"inline(array({capsule.framed()}))"
    )
    slope = "zeroifnull(try_divide(v2 - v1, u2 - u1))"
    lines = oriented.join(slabs, ["_cell", "_steep"]).selectExpr(
        "*",
        "xxhash64(_cell, _steep) AS slab",
        *(f"v1 + {slope} * ({side} - u1) AS at_{side}" for side in ("start", "stop")),
        f"IF(u1 = u2, max_v - min_v, 2 * reach) + {_ROUNDING} * (abs(start) + abs(stop) + abs(v1)) AS slack",
    )
    scaled_start, scaled_stop = (
        f"bigint({2**_CURVE_BITS} * try_divide(at_{side} - foot + stop - start, top - foot + 2 * (stop - start)))"
        for side in ("start", "stop")
    )
    interleave = f"(place, bit) -> 4 * place + 2 * bit_get({scaled_start}, bit) + bit_get({scaled_stop}, bit)"
    return lines.withColumn(
        "place", F.expr(f"aggregate(sequence({_CURVE_BITS}, 0), 0L, {interleave})")
    )


def _bundle(level: int | str, depth: int) -> str:
    """Return SQL for a line's bundle key at a 1-based level. Above the top level, the key is the slab itself."""
    return f"IF({level} > {depth}, slab, xxhash64(slab, {level}, shiftright(rank, {_BITS} * ({level}))))"


def _build_bundle_hulls(ranked_lines: DataFrame, depth: int) -> DataFrame:
    """Return each ``_bundle`` with its tree level (``_height``), ``_hull`` and parent key (``_cell``)."""
    members = ranked_lines.withColumn(
        "_height", F.expr(f"explode(sequence(1, {depth}))")
    )
    keys = F.expr(f"{_bundle('_height', depth)} AS _bundle"), F.expr(
        f"{_bundle('_height + 1', depth)} AS parent"
    )
    bounds = members.groupBy("_height", *keys, "start", "stop").agg(
        *(
            F.expr(f"min(at_{side} - slack) AS low_{side}")
            for side in ("start", "stop")
        ),
        *(
            F.expr(f"max(at_{side} + slack) AS high_{side}")
            for side in ("start", "stop")
        ),
        *(
            F.expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
            for bound in ("min", "max")
            for axis in "uv"
        ),
    )
    slopes = (
        f"zeroifnull(try_divide({edge}_stop - {edge}_start, stop - start)) AS {edge}_slope"
        for edge in ("low", "high")
    )
    hull = f"struct(start, low_start, high_start, min_u, max_u, min_v, max_v, {', '.join(slopes)})"
    return bounds.selectExpr(
        "_height", "_bundle", "parent AS _cell", f"{hull} AS _hull"
    )


def _is_separated_sql() -> str:
    """Return a SQL separating axis test between a probe shape (``_visitor``) and a ``_hull``.

    The candidate separating lines are the bounding box sides, the hull's lower and upper edges, and the probe segment.
    """
    u1, v1, u2, v2, radius = (
        f"_visitor.{name}" for name in ("u1", "v1", "u2", "v2", "reach")
    )

    def interpolate_edge(edge: str, u: str) -> str:
        return f"(_hull.{edge}_start + _hull.{edge}_slope * ({u} - _hull.start))"

    corners = [
        (u, interpolate_edge(edge, u))
        for u in ("_hull.min_u", "_hull.max_u")
        for edge in ("low", "high")
    ]
    cross_products = ", ".join(
        f"({u2} - {u1}) * ({v} - {v1}) - ({v2} - {v1}) * ({u} - {u1})"
        for u, v in corners
    )
    clearance = f"{radius} * (abs({u2} - {u1}) + abs({v2} - {v1}))"
    conditions = [
        f"_visitor.min_{axis} > _hull.max_{axis} OR _visitor.max_{axis} < _hull.min_{axis}"
        for axis in "uv"
    ]
    conditions.append(
        f"least({v1} - {interpolate_edge('high', u1)}, {v2} - {interpolate_edge('high', u2)}) > 2 * {radius}"
    )
    conditions.append(
        f"least({interpolate_edge('low', u1)} - {v1}, {interpolate_edge('low', u2)} - {v2}) > 2 * {radius}"
    )
    conditions.append(
        f"least({cross_products}) > {clearance} OR -greatest({cross_products}) > {clearance}"
    )
    return " OR ".join(conditions)


def split_cells_into_bundles(
    probe_side: DataFrame,
    build_side: DataFrame,
    cells: DataFrame,
    probe_capsule: BoundingCapsule,
    build_capsule: BoundingCapsule,
) -> list[DataFrame]:
    """Return the probe and build rows in ``cells``, with the ``_cell`` join key replaced by a leaf bundle key.

    A build row is assigned to one bundle, and a probe row is replicated to every bundle whose hull it intersects.
    ``cells`` holds the bounding box of each cell's build rows.
    """
    ranked_lines = materialize(
        number_rows(
            _lines(build_side, cells, build_capsule), ["place"], "rank", ["slab"]
        ),
        last=F.max("rank"),
    )
    depth = max((ranked_lines.metrics["last"].bit_length() - 1) // _BITS, 1)
    hulls = materialize(_build_bundle_hulls(ranked_lines.frame, depth)).frame

    oriented_probes = probe_side.join(cells, "_cell", "left_semi").selectExpr(
        "*", "explode(array(false, true)) AS _steep"
    )
    frontier = oriented_probes.withColumns(
        {
            "_cell": F.xxhash64("_cell", "_steep"),
            "_visitor": F.expr(probe_capsule.framed()),
        }
    )
    for level in range(depth, 0, -1):
        intersecting = frontier.join(
            hulls.filter(f"_height = {level}"), "_cell"
        ).filter(f"NOT ({_is_separated_sql()})")
        frontier = intersecting.withColumn("_cell", F.col("_bundle")).select(
            *frontier.columns
        )
    bundled = ranked_lines.frame.select(
        F.col("home").withField("_cell", F.expr(_bundle(1, depth))).alias("home")
    )
    return [frontier.select(*probe_side.columns), bundled.select("home.*")]
