"""Spatial overlay of two maps to compute the intersection areas of their features.

Areas are additive, so they are computed per patch and summed. A patch that is too complex for one task falls back to
distributed noding in Spark, and its areas are summed from per-edge contributions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from islario.operators.aggregates import with_group_total
from islario.operators.ordering import number_rows
from islario.runtime.scratch import materialize
from islario.runtime.session import as_schema
from islario.spatial.patches import Patch, deduplicate_polygons, map_patches
from islario.spatial.repair import DEFAULT_SNAP
from islario.spatial.shapes import EDGE_COLUMNS, with_polygons
from islario.spatial.sides import SIDES, STRIP, classify_edge_sides
from islario.spatial.trapezoids import (
    GROUND,
    PatchTooComplexError,
    Trapezoids,
    decompose_into_trapezoids,
)

# Each patch produces area rows or, if it is too complex, one row with its feature ids and bounding box ring.
_MEASURED = (
    "old long, new long, area double, features array<long>, frame array<array<double>>"
)


def _sum_pair_areas(band: Trapezoids) -> pa.Table:
    old, new = (
        band.topmost((band.depth == GROUND) & (band.feature % 2 == layer))
        for layer in (0, 1)
    )
    trapezoid_areas = pa.table(
        {
            "old": pa.array(old, mask=old < 0),
            "new": pa.array(new, mask=new < 0),
            "area": band.areas,
        }
    )
    pairs = trapezoid_areas.filter(
        (band.areas > 0) & (np.maximum(old, new) >= 0)
    ).group_by(["old", "new"], use_threads=False)
    return pairs.aggregate([("area", "sum")]).rename_columns({"area_sum": "area"})


def _compute_noded_areas(
    shapes: DataFrame, snap: float, framed: bool = False
) -> DataFrame:
    """Compute partial ``area`` values for each pair of ``old`` and ``new`` features from noded edges.

    If ``framed`` is set, only the area inside shapes with a negative id is counted.
    """

    def owner_sql(side: str, layer: int) -> str:
        topmost_sql = f"max(IF({side} AND feature_id >= 0 AND feature_id % 2 = {layer}, feature_id, NULL))"
        return (
            f"IF(bool_or({side} AND feature_id < 0), {topmost_sql}, NULL)"
            if framed
            else topmost_sql
        )

    owner_exprs = (F.expr(owner_sql(side, layer)) for side in SIDES for layer in (0, 1))
    edge_owners = (
        classify_edge_sides(shapes, snap)
        .groupBy(*EDGE_COLUMNS)
        .agg(*owner_exprs)
        .toDF(*EDGE_COLUMNS, "old_a", "new_a", "old_b", "new_b")
    )
    boundary_edges = edge_owners.where("NOT (old_a <=> old_b AND new_a <=> new_b)")
    return boundary_edges.selectExpr(
        f"stack(2, old_a, new_a, {STRIP}, old_b, new_b, -{STRIP}) AS (old, new, area)"
    )


def _patch_areas(shapes: DataFrame, snap: float) -> DataFrame:
    """Compute per-patch partial ``area`` values for each pair of ``old`` and ``new`` features."""
    empty_table = to_arrow_schema(as_schema(_MEASURED)).empty_table()

    def compute_areas(patch: Patch, _: np.ndarray) -> pa.Table:
        try:
            tables = [*map(_sum_pair_areas, decompose_into_trapezoids(patch))]
        except PatchTooComplexError:
            (min_x, min_y), (max_x, max_y) = patch.points.min(axis=0), patch.points.max(
                axis=0
            )
            bbox_ring = [[min_x, min_y], [max_x, min_y], [max_x, max_y], [min_x, max_y]]
            tables = [
                pa.table({"features": [np.unique(patch.feature)], "frame": [bbox_ring]})
            ]
        return pa.concat_tables([empty_table, *tables], promote_options="default")

    patches = map_patches(
        deduplicate_polygons(shapes, snap, layers=2), compute_areas, _MEASURED
    )
    patch_results = materialize(patches, tangled=F.count("frame"))
    areas = patch_results.frame.where("frame IS NULL").select("old", "new", "area")
    if not patch_results.metrics["tangled"]:
        return areas
    complex_patches = patch_results.frame.where("frame IS NOT NULL")
    bbox_shapes = complex_patches.selectExpr(
        "-1 - patch AS feature_id", "array(array(frame)) AS polygons"
    )
    fallback_shapes = shapes.join(
        complex_patches.selectExpr("explode(features) AS feature_id"),
        "feature_id",
        "left_semi",
    )
    return areas.union(
        _compute_noded_areas(
            fallback_shapes.select(*bbox_shapes.columns).union(bbox_shapes),
            snap,
            framed=True,
        )
    )


def compute_intersection_areas(
    old: DataFrame, new: DataFrame, snap: float
) -> DataFrame:
    """Return the ``common_area`` per ``old_code`` and ``new_code``, with their total ``old_area`` and ``new_area``.

    Each input needs a ``code``, a ``geometry`` and a unique ``place``, an integer array that sets the drawing order.
    Area is assigned to the code of the topmost feature covering it; area without a code is reported under null. A
    ``snap`` above the default closes gaps that would otherwise count as area, but requires noding both maps in full.
    """
    features = old.withColumn("is_new", F.lit(0)).unionByName(
        new.withColumn("is_new", F.lit(1))
    )
    # Features from the new map get odd ids.
    feature_lookup = number_rows(features.drop("geometry"), ["is_new", "place"], "rank")
    feature_lookup = materialize(
        feature_lookup.withColumn("feature_id", F.expr("2 * rank + is_new"))
    ).frame
    shapes = with_polygons(
        features.drop("code").join(feature_lookup, ["is_new", "place"])
    )

    partial_areas = (_compute_noded_areas if snap > DEFAULT_SNAP else _patch_areas)(
        shapes, snap
    )
    areas = partial_areas.groupBy("old", "new").agg(F.sum("area").alias("area"))
    for side in ("old", "new"):
        areas = areas.join(
            feature_lookup.selectExpr(f"feature_id AS {side}", f"code AS {side}_code"),
            side,
            "left",
        )
    areas = materialize(
        areas.groupBy("old_code", "new_code").agg(F.sum("area").alias("common_area"))
    ).frame
    for side in ("old", "new"):
        areas = with_group_total(areas, [f"{side}_code"], "common_area", f"{side}_area")
    return areas
