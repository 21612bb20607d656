"""Geometry jobs for the municipal boundaries."""

from pyspark.sql import DataFrame, SparkSession

from islario.domain.records import boundary_records
from islario.domain.register import select_valid_register_entries
from islario.functions.geometry import from_polygons, count_positions
from islario.operators.charts import polygon_paths
from islario.operators.joins import join_lookup
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.deliveries import read_delivery
from islario.sources.tables import read_boundaries, read_territories
from islario.spatial.borders import dissolve_edges, find_neighbours
from islario.spatial.measures import measure_polygons
from islario.spatial.overlay import compute_intersection_areas
from islario.spatial.repair import DEFAULT_SNAP, hidden_areas, repair_features
from islario.spatial.shapes import (
    explode_rings,
    flatten_boundaries,
    numbered_parts,
    with_polygons,
)
from islario.spatial.simplify import simplify_rings
from islario.spatial.topology import simplify_map
from islario.spatial.validity import RING_ERROR_COLUMNS, check_rings

# Features with an area at or below this threshold have no meaningful centroid.
_NEGLIGIBLE_AREA = 1e-9

# Municipalities from two maps are treated as touching, not overlapping, if their intersection area is at most this.
_SLIVER_AREA = 1e-8

# Simplification tolerance in degrees (about 100 metres).
OVERVIEW_TOLERANCE = 0.001


def _rings(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    return explode_rings(
        with_polygons(read_boundaries(spark, data_dir).select("feature_id", "geometry"))
    )


def boundary_pieces(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Explode features into single points, lines and polygons, numbered consecutively in feature order."""
    parts = numbered_parts(read_boundaries(spark, data_dir))
    return parts.select(
        "feature_id", "piece_idx", "poly_id", "piece_type", "codigo", "nombre"
    )


def boundary_vertices(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Flatten the boundaries into a table of outline vertices in drawing order, excluding holes."""
    return flatten_boundaries(read_boundaries(spark, data_dir), ["codigo", "nombre"])


def boundary_ring_check(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find invalid rings: those that have too few points, are unclosed or self-intersect."""
    return check_rings(_rings(spark, data_dir)).filter(" OR ".join(RING_ERROR_COLUMNS))


def boundary_area_centroid(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute each feature's area, perimeter and centroid, for label placement and area weighting."""
    shapes = with_polygons(read_boundaries(spark, data_dir).drop("nombre"))
    return measure_polygons(shapes).filter(f"area > {_NEGLIGIBLE_AREA}")


def municipality_neighbours(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find adjacent municipalities and their shared border length, excluding those that only touch at a point."""
    return find_neighbours(read_boundaries(spark, data_dir))


def island_outline_edges(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Dissolve the borders between each island's municipalities and return the edges of its outline."""
    islands = select_valid_register_entries(read_territories(spark, data_dir)).select(
        "codigo", "isla"
    )
    return dissolve_edges(
        join_lookup(read_boundaries(spark, data_dir), islands, "codigo", "feature_id"),
        "isla",
    )


def boundary_simplify(
    spark: SparkSession, data_dir: PathLike, *, tolerance: float = OVERVIEW_TOLERANCE
) -> DataFrame:
    """Simplify each polygon's exterior ring independently, within ``tolerance``, to reduce the vertex count."""
    return simplify_rings(
        _rings(spark, data_dir).filter("ring_idx = 0").drop("ring_idx"), tolerance
    )


def simplified_outline_paths(
    spark: SparkSession, data_dir: PathLike, *, tolerance: float = OVERVIEW_TOLERANCE
) -> DataFrame:
    """Collect the simplified exterior rings into one path per polygon, for a lightweight base map."""
    return polygon_paths(
        boundary_simplify(spark, data_dir, tolerance=tolerance),
        ["feature_id", "polygon_idx"],
    )


def boundary_overlaps(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    snap: float = DEFAULT_SNAP,
    table: str = "boundaries",
) -> DataFrame:
    """Find features overlapped by later ones in drawing order, and the area hidden by each overlap."""
    return hidden_areas(with_polygons(read_boundaries(spark, data_dir, table)), snap)


def boundary_repair(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    snap: float = DEFAULT_SNAP,
    table: str = "boundaries",
) -> DataFrame:
    """Make polygons valid: close rings, fix self-intersections, drop degenerate rings and resolve overlaps.

    Every feature is returned with its repair ``outcome`` and new ``geometry``, which is null if it has no
    area. The result can replace the boundaries table in any other job. ``table`` is the input table to repair.
    """
    repaired = repair_features(
        with_polygons(read_boundaries(spark, data_dir, table)), snap
    )
    return repaired.select(
        "feature_id",
        "codigo",
        "nombre",
        "outcome",
        count_positions("polygons").alias("positions"),
        from_polygons("polygons").alias("geometry"),
    )


def shared_border_simplify(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    tolerance: float = OVERVIEW_TOLERANCE,
    repair: bool = True,
    table: str = "boundaries",
) -> DataFrame:
    """Simplify the boundaries for overview scales, preserving topology so that shared borders stay identical.

    Geometries are repaired first to remove any overlaps or self-intersections in the source; disable ``repair``
    for input known to be valid. Every feature is returned, with a null ``geometry`` if it has no area.
    """
    boundaries = read_boundaries(spark, data_dir, table)
    shapes = with_polygons(boundaries.select("feature_id", "geometry"))
    attributes = boundaries.drop("geometry")
    if repair:
        shapes = repair_features(shapes)
    return attributes.join(
        simplify_map(shapes, tolerance), "feature_id", "left"
    ).select(
        *attributes.columns,
        count_positions("polygons").alias("positions"),
        from_polygons("polygons").alias("geometry"),
    )


def boundary_crosswalk(
    spark: SparkSession, data_dir: PathLike, *, snap: float = DEFAULT_SNAP
) -> DataFrame:
    """Build an area-weighted crosswalk from existing to delivered boundaries, for reallocating values to new ones.

    ``weight`` is the fraction of an old municipality's area within a new one. If the new map has a gap, an old code's
    weights sum to less than 1. Overlapping features and duplicate files are never double-counted.
    """
    existing = read_boundaries(spark, data_dir).selectExpr(
        "array(feature_id) AS place", "codigo AS code", "geometry"
    )
    records = boundary_records(read_delivery(spark, data_dir, "boundary_files")).filter(
        "reason IS NULL"
    )
    incoming = materialize(
        records.selectExpr(
            "array(file_id, feature_idx) AS place", "codigo AS code", "geometry"
        )
    )
    areas = (
        compute_intersection_areas(existing, incoming.frame, snap)
        .dropna()
        .filter(f"common_area > {_SLIVER_AREA}")
    )
    renamed = areas.withColumnsRenamed(
        {"old_code": "old_codigo", "new_code": "new_codigo"}
    )
    return renamed.selectExpr("*", "least(common_area / old_area, 1) AS weight")
