"""Geometry repair: rebuild a map as valid, non-overlapping polygons.

Features that fail screening are exploded into a single edge table. The edges are split at their intersections and
labelled with the feature on each side, and those that separate different owners are traced back into polygons. Adjacent
features therefore share exactly the same boundary. A feature whose resulting boundary matches its original simple
outline is left unchanged. Duplicate features are represented by the one with the highest id.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import with_pushdown_barrier
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.spatial.noding import SnapPrecisionError, snap_ordinate
from islario.spatial.screening import repeated_features, unsound_features
from islario.spatial.shapes import EDGE_COLUMNS
from islario.spatial.sides import SIDES, STRIP, classify_edge_sides
from islario.spatial.tracing import trace_polygons

# Snap tolerance in degrees, about a tenth of a millimetre.
DEFAULT_SNAP = 1e-9

# Snap tolerance multipliers for successive repair attempts.
_COARSENINGS = (1, 100, 1000)


def _owners(sides: DataFrame) -> DataFrame:
    """Return the topmost feature (highest id) on each side of every edge."""
    return sides.groupBy(*EDGE_COLUMNS).agg(
        *(
            F.expr(f"max(IF({side}, feature_id, NULL)) AS owner_{side}")
            for side in SIDES
        )
    )


def _edge_hash(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.xxhash64(F.xxhash64(x1, y1).bitwiseXOR(F.xxhash64(x2, y2)))


def _edge_hashes(ring: Column) -> Column:
    starts = F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0)))
    ends = F.slice(ring, 2, F.size(ring))
    return F.zip_with(
        starts, ends, lambda start, end: _edge_hash(start[0], start[1], end[0], end[1])
    )


def _canonicalize_polygons(polygons: str) -> Column:
    """Return a canonical form that ignores polygon order and each ring's start vertex and winding order."""

    def canonicalize_ring(ring: Column, index: Column) -> Column:
        return F.struct(
            (index == 0).alias("is_exterior"),
            F.sort_array(_edge_hashes(ring)).alias("steps"),
        )

    return F.sort_array(
        F.transform(
            polygons, lambda rings: F.sort_array(F.transform(rings, canonicalize_ring))
        )
    )


def _simple_outline_hash(rings: Column) -> Column:
    """Hash the edges if all rings are closed and no vertex is visited twice; otherwise return null."""
    all_closed = F.forall(
        rings,
        lambda ring: (F.size(ring) > 3)
        & (F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))),
    )
    vertices = F.flatten(rings)
    distinct_count = F.size(
        F.array_distinct(F.transform(vertices, lambda vertex: F.xxhash64(vertex)))
    )
    is_simple = all_closed & (distinct_count == F.size(vertices) - F.size(rings))
    hashes = F.flatten(F.transform(rings, _edge_hashes))
    return F.when(
        is_simple,
        F.aggregate(
            hashes, F.expr("0L"), lambda acc, edge_hash: acc.bitwiseXOR(edge_hash)
        ),
    )


def _transform_rings(polygons: str, func: Callable[[Column, Column], Column]) -> Column:
    return F.transform(polygons, lambda rings: F.transform(rings, func))


def _signed_area(ring: Column) -> Column:
    """Compute the area of a simple ring with the shoelace formula; negative for clockwise rings."""

    def cross_product(start: Column, end: Column) -> Column:
        x1, y1, x2, y2 = (
            vertex[axis] - ring[0][axis] for vertex in (start, end) for axis in (0, 1)
        )
        return F.zeroifnull(x1 * y2 - x2 * y1)

    return (
        F.aggregate(
            F.zip_with(ring, F.slice(ring, 2, F.size(ring)), cross_product),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        / 2
    )


def _orient_ring(ring: Column, index: Column) -> Column:
    """Orient a simple ring anticlockwise if it is the exterior, or clockwise if it is a hole."""
    return F.when((_signed_area(ring) > 0) == (index == 0), ring).otherwise(
        F.reverse(ring)
    )


def _valid_feature_area(polygons: str) -> Column:
    """Compute the area of a valid feature with simple rings as its exterior areas minus its hole areas."""
    areas = _transform_rings(
        polygons,
        lambda ring, index: F.abs(_signed_area(ring))
        * F.when(index == 0, 1).otherwise(-1),
    )
    return F.aggregate(F.flatten(areas), F.lit(0.0), lambda acc, x: acc + x)


def _retrace_changed_features(shapes: DataFrame, snap: float) -> DataFrame:
    """Return features whose visible boundary differs from ``_outline``, with new ``_traced`` polygons or null."""
    boundary_edges = _owners(classify_edge_sides(shapes, snap)).filter(
        "NOT owner_on_left <=> owner_on_right"
    )
    directed_edges = materialize(boundary_edges).frame.selectExpr(
        "stack(2, owner_on_left, x1, y1, x2, y2, owner_on_right, x2, y2, x1, y1) AS (feature_id, x1, y1, x2, y2)"
    )
    outline_hashes = directed_edges.groupBy("feature_id").agg(
        F.bit_xor(_edge_hash(*map(F.col, EDGE_COLUMNS))).alias("_outline")
    )
    changed_ids = materialize(
        shapes.join(outline_hashes, outline_hashes.columns, "left_anti").select(
            "feature_id"
        )
    ).frame
    traced = trace_polygons(
        directed_edges.join(changed_ids, "feature_id", "left_semi"), ["feature_id"]
    )
    materialized = materialize(
        traced.toDF("feature_id", "_traced"),
        unclosed=F.expr("count_if(_traced IS NULL)"),
    )
    if unclosed_count := materialized.metrics["unclosed"]:
        raise SnapPrecisionError(
            f"The outlines of {unclosed_count} features do not close at a snapping distance of {snap}"
        )
    return changed_ids.withColumn("_changed", F.lit(True)).join(
        materialized.frame, "feature_id", "left"
    )


def _snap_features(shapes: DataFrame, snap: float) -> DataFrame:
    """Materialize the features with snapped polygons and an ``_outline`` hash, null unless the outline is simple."""

    def snap_ring(ring: Column, _: Column) -> Column:
        return F.transform(
            ring,
            lambda vertex: F.array(
                snap_ordinate(vertex[0], snap), snap_ordinate(vertex[1], snap)
            ),
        )

    snapped = shapes.withColumn(
        "polygons", with_pushdown_barrier(_transform_rings("polygons", snap_ring))
    )
    outline_hash = F.when(
        F.expr("forall(polygons, rings -> size(rings) > 0)"),
        _simple_outline_hash(F.flatten("polygons")),
    )
    return materialize(snapped.withColumn("_outline", outline_hash)).frame


def _repair_with_snap(shapes: DataFrame, snap: float) -> DataFrame:
    is_unchanged = F.isnull("_changed")
    outcome = (
        F.when(F.zeroifnull(F.array_size("polygons")) == 0, "no_polygons")
        .when(is_unchanged, "valid")
        .when(F.isnull("_traced"), "removed")
        .when(
            _canonicalize_polygons("polygons") == _canonicalize_polygons("_traced"),
            "valid",
        )
        .otherwise("repaired")
    )
    polygons = F.when(
        is_unchanged, _transform_rings("polygons", _orient_ring)
    ).otherwise(F.col("_traced"))
    snapped = _snap_features(shapes, snap)
    duplicates = repeated_features(snapped)
    repair_candidates = unsound_features(
        snapped, snap, or_if="_outline IS NULL", repeats=duplicates
    )
    noded = repair_candidates.join(
        _retrace_changed_features(repair_candidates, snap), "feature_id", "left"
    )
    # Join the bulk of the map to ids only, so its polygons avoid a shuffle as long as the ids can be broadcast.
    superseded = duplicates.filter("feature_id < _last_id").selectExpr(
        "feature_id", "true AS _changed"
    )
    remaining = snapped.join(repair_candidates, "feature_id", "left_anti").join(
        superseded, "feature_id", "left"
    )
    combined = noded.unionByName(remaining, allowMissingColumns=True)
    return combined.withColumns({"outcome": outcome, "polygons": polygons}).select(
        *shapes.columns, "outcome"
    )


def repair_features(shapes: DataFrame, snap: float = DEFAULT_SNAP) -> DataFrame:
    """Return every row of ``shapes`` with valid ``polygons`` (null if no area remains) and a repair ``outcome``.

    Rings are treated as closed and filled by the even-odd rule, so a bow tie becomes two polygons, and degenerate
    rings and spikes are removed. Holes are subtracted from their own polygon, and a feature's polygons are unioned.
    Overlaps are assigned to the highest ``feature_id``, matching the drawing order. The outcome is ``'valid'`` if
    at most order or winding changed, ``'repaired'``, ``'removed'`` if no area is left, or ``'no_polygons'``.

    A vertex within ``snap`` of an edge is treated as lying on it; precision below a tenth of ``snap`` is dropped. If
    rounding leaves an outline unclosed, the repair is retried at up to 1000 times ``snap``. Retries cover the whole
    map to keep shared boundaries consistent. Raises ``SnapPrecisionError`` if the final attempt also fails.
    """
    for factor in _COARSENINGS[:-1]:
        with suppress(SnapPrecisionError):
            return _repair_with_snap(shapes, snap * factor)
    return _repair_with_snap(shapes, snap * _COARSENINGS[-1])


def repair_polygons(shapes: DataFrame, snap: float = DEFAULT_SNAP) -> DataFrame:
    """Return ``feature_id`` and valid ``polygons`` for each feature that still has area after ``repair_features``."""
    return (
        repair_features(shapes.select("feature_id", "polygons"), snap)
        .drop("outcome")
        .dropna()
    )


def _compute_areas_by_owner(shapes: DataFrame, snap: float) -> DataFrame:
    """Sum each feature's ``area`` by the topmost feature covering it (``hidden_by``), which may be itself."""
    grouped_sides = classify_edge_sides(shapes, snap).groupBy(
        *EDGE_COLUMNS, "feature_id"
    )
    sides = materialize(
        grouped_sides.agg(*(F.bool_or(side).alias(side) for side in SIDES))
    ).frame
    strips = join_aggregate(sides, _owners(sides), EDGE_COLUMNS).selectExpr(
        "*", f"{STRIP} AS strip"
    )
    side_areas = strips.selectExpr(
        "feature_id",
        "stack(2, on_left, owner_on_left, strip, on_right, owner_on_right, -strip) AS (covers, hidden_by, area)",
    )
    return (
        side_areas.filter("covers")
        .groupBy("feature_id", "hidden_by")
        .agg(F.sum("area").alias("area"))
    )


def hidden_areas(shapes: DataFrame, snap: float = DEFAULT_SNAP) -> DataFrame:
    """Compute the ``area`` of each feature that is ``hidden_by`` a later feature in the drawing order.

    Hidden area is attributed only to the topmost feature, so duplicates produce one row each rather than one per pair.
    """
    snapped = _snap_features(shapes.select("feature_id", "polygons"), snap)
    duplicates = repeated_features(snapped)
    repair_candidates = unsound_features(
        snapped, snap, or_if="_copies > 1 AND _outline IS NULL", repeats=duplicates
    )
    topmost_duplicates = snapped.join(
        duplicates.filter("feature_id = _last_id"), "feature_id", "left_semi"
    )
    full_areas = topmost_duplicates.join(
        repair_candidates, "feature_id", "left_anti"
    ).select(
        "feature_id",
        F.col("feature_id").alias("hidden_by"),
        _valid_feature_area("polygons").alias("area"),
    )
    areas = materialize(
        _compute_areas_by_owner(repair_candidates, snap).unionByName(full_areas)
    ).frame
    superseded = duplicates.filter("feature_id < _last_id")
    superseded_areas = superseded.join(
        areas.withColumnRenamed("feature_id", "_last_id"), "_last_id"
    )
    return areas.filter("hidden_by != feature_id").unionByName(
        superseded_areas.select(*areas.columns)
    )
