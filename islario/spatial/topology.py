"""Topology-preserving map simplification that introduces no gaps, overlaps or crossings.

Each vertex is retained or dropped once for the whole map, so adjacent polygons keep identical borders. Rings are split
into arcs at junctions, each distinct arc is simplified once, and a replacement chord is rejected if it would move the
border past any other vertex of the map (Saalfeld, "Topologically consistent line simplification with the
Douglas-Peucker algorithm", 1999).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import with_pushdown_barrier
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.runtime.session import task_rows
from islario.spatial.arrays import flatten_positions
from islario.spatial.bundles import BoundingCapsule
from islario.spatial.grid import BBOX_COLUMNS, Grids
from islario.spatial.shapes import (
    EDGE_COLUMNS,
    RING_KEY,
    explode_rings,
    explode_vertices,
)
from islario.spatial.simplify import douglas_peucker, simplified_indexes

_BEARING_BATCH_SIZE = 1 << 18


def _slices(line_col: str, cuts_col: str) -> str:
    """Build SQL that splits ``line_col`` between consecutive indexes in ``cuts_col``, including both endpoints."""
    index_pairs = f"slice({cuts_col}, 1, size({cuts_col}) - 1), slice({cuts_col}, 2, size({cuts_col}))"
    return f"zip_with({index_pairs}, (first, last) -> slice({line_col}, first + 1, last - first + 1))"


def _first_edge_columns(line_col: str) -> list[str]:
    """Return the key columns of an arc or section. Its first edge is unique because it has no interior junctions."""
    return [
        f"{line_col}[{end}][{index}] AS {axis}{end + 1}"
        for end in (0, 1)
        for index, axis in enumerate("xy")
    ]


def _normalize_rings(shapes: DataFrame) -> DataFrame:
    """Return closed 2D rings with consecutive duplicate vertices removed."""
    closed_2d = "transform(concat(ring, slice(ring, 1, 1)), position -> array(position[0] + 0D, position[1] + 0D))"
    rings = explode_rings(shapes.select("feature_id", "polygons")).withColumn(
        "ring", F.expr(closed_2d)
    )
    deduplicated = (
        "filter(ring, (position, index) -> NOT position <=> get(ring, index - 1))"
    )
    return rings.selectExpr(
        *RING_KEY, f"explode(array({deduplicated})) AS ring"
    ).filter("size(ring) > 1")


def _extract_arcs(rings: DataFrame) -> DataFrame:
    """Split rings at junctions into deduplicated arcs, each in a canonical direction independent of its ring.

    A junction is a vertex where a ring starts or doubles back, or whose adjacent vertices differ between rings.
    """
    shifted = rings.selectExpr(
        "*",
        "slice(concat(array(NULL), ring), 1, size(ring)) AS before",
        "slice(ring, 2, size(ring)) AS after",
    )
    vertices = shifted.selectExpr(
        *RING_KEY, "posexplode(arrays_zip(ring, before, after)) AS (vertex_idx, corner)"
    )
    vertices = vertices.selectExpr(
        *RING_KEY,
        "vertex_idx",
        "corner.ring[0] AS x",
        "corner.ring[1] AS y",
        "xxhash64(corner.before) ^ xxhash64(corner.after) AS company",
        "coalesce(corner.before = corner.after, true) AS is_end",
    )
    is_junction = F.expr(
        "bool_or(is_end) OR min(company) != max(company) AS is_junction"
    )
    junctions = vertices.groupBy("x", "y").agg(is_junction).filter("is_junction")
    junctions_by_ring = join_aggregate(
        vertices, junctions.hint("merge"), ["x", "y"]
    ).groupBy(*RING_KEY)
    rings_with_cuts = rings.join(
        junctions_by_ring.agg(F.expr("sort_array(collect_list(vertex_idx)) AS cuts")),
        RING_KEY,
    )
    arcs = rings_with_cuts.selectExpr(f"explode({_slices('ring', 'cuts')}) AS arc")
    arcs = arcs.select(
        with_pushdown_barrier(F.expr("least(arc, reverse(arc))")).alias("arc")
    )
    return (
        arcs.selectExpr(*_first_edge_columns("arc"), "arc")
        .dropDuplicates(EDGE_COLUMNS)
        .select("arc")
    )


def _split_into_sections(arcs: DataFrame, tolerance: float) -> DataFrame:
    """Split arcs into sections (``line``) that one chord could each replace, with their ``ends`` and bounding box."""
    simplified = arcs.withColumn(
        "kept", simplified_indexes("arc", tolerance, keep_loops=True)
    )
    bbox = [
        f"array_{bound}(transform(line, position -> position[{index}])) AS {bound}_{axis}"
        for bound in ("min", "max")
        for index, axis in enumerate("xy")
    ]
    return simplified.selectExpr(
        f"explode({_slices('arc', 'kept')}) AS line"
    ).selectExpr(
        *_first_edge_columns("line"),
        "line",
        "sort_array(array(line[0], element_at(line, -1))) AS ends",
        *bbox,
    )


def _find_obstacles(sections: DataFrame, tolerance: float) -> DataFrame:
    """Find vertices of other sections that could change sides if a section were replaced by its chord.

    A null obstacle means that another section has the same endpoints.
    """
    # An interior vertex belongs to exactly one section; endpoints are identified by their coordinates instead.
    reducible = sections.filter("size(line) > 2")
    inner = reducible.select(
        F.expr("explode(slice(line, 2, size(line) - 2)) AS position"),
        F.xxhash64(*EDGE_COLUMNS).alias("owner"),
    )
    endpoints = sections.selectExpr(
        "explode(ends) AS position", "bigint(NULL) AS owner"
    )
    inner, endpoints = (
        df.selectExpr("position[0] AS x", "position[1] AS y", "owner")
        for df in (inner, endpoints)
    )
    chords = reducible.selectExpr(
        *EDGE_COLUMNS,
        *BBOX_COLUMNS,
        "ends[0][0] AS from_x",
        "ends[0][1] AS from_y",
        "ends[1][0] AS to_x",
        "ends[1][1] AS to_y",
    )
    capsule = BoundingCapsule(
        "from_x", "from_y", "to_x", "to_y", reach=f"{1.001 * tolerance}D"
    )
    bbox_matches = Grids.fitted_to(chords, capsule).points_in_boxes(
        inner.union(endpoints.distinct()), chords
    )
    offsets = bbox_matches.filter(
        ~F.col("owner").eqNullSafe(
            F.xxhash64(*(f"box_{name}" for name in EDGE_COLUMNS))
        )
    ).selectExpr(
        *(f"box_{name} AS {name}" for name in EDGE_COLUMNS),
        "array(x, y) AS obstacle",
        *(f"{axis} - box_from_{axis} AS offset_{axis}" for axis in "xy"),
        *(f"box_to_{axis} - box_from_{axis} AS step_{axis}" for axis in "xy"),
    )
    nearby = offsets.filter(
        f"""(offset_x != 0 OR offset_y != 0) AND (offset_x != step_x OR offset_y != step_y)
        AND abs(step_x * offset_y - step_y * offset_x) <= {capsule.reach} * hypot(step_x, step_y)"""
    )
    shared_chords = reducible.join(
        sections.groupBy("ends").count().filter("count > 1"), "ends", "left_semi"
    )
    return nearby.select(*EDGE_COLUMNS, "obstacle").unionByName(
        shared_chords.select(*EDGE_COLUMNS), allowMissingColumns=True
    )


def _any_obstacle_in_hull(line: np.ndarray, obstacles: np.ndarray) -> bool:
    """Check whether any obstacle is in the line's convex hull, where the line subtends at least 180 degrees."""
    candidates = obstacles[
        ((line.min(axis=0) <= obstacles) & (obstacles <= line.max(axis=0))).all(axis=1)
    ]
    batches = np.array_split(
        candidates, len(candidates) * len(line) // _BEARING_BATCH_SIZE + 1
    )
    angular_spans = (
        np.ptp(np.unwrap(np.arctan2(*(line[:, None] - batch).T)), axis=1)
        for batch in batches
        if len(batch)
    )
    return any((span >= np.pi - 1e-9).any() for span in angular_spans)


def _simplify_around_obstacles(
    line: np.ndarray, obstacles: np.ndarray, shares_chord: bool, tolerance: float
) -> list:
    def must_split(first: int, last: int) -> bool:
        other_points = np.concatenate([obstacles, line[:first], line[last + 1 :]])
        return (
            shares_chord and last - first == len(line) - 1
        ) or _any_obstacle_in_hull(line[first : last + 1], other_points)

    endpoints = np.array([0]), np.array([len(line) - 1])
    return line[
        douglas_peucker(
            line, *endpoints, tolerance, np.vectorize(must_split, otypes=[bool])
        )
    ].tolist()


def _find_required_vertices(sections: DataFrame, tolerance: float) -> DataFrame:
    """Find the vertices that sections must retain to avoid their obstacles.

    Splitting a section only shrinks its convex hull. A section with many obstacles can therefore process them in
    independent buckets and retain the union of the vertices that the buckets require.
    """
    obstacles = materialize(_find_obstacles(sections, tolerance)).frame
    bucket_count = F.ceil(F.count("*") / task_rows(sections.sparkSession))
    buckets = (
        obstacles.join(
            obstacles.groupBy(*EDGE_COLUMNS).agg(bucket_count.alias("lots")),
            EDGE_COLUMNS,
        )
        .groupBy(*EDGE_COLUMNS, F.expr("pmod(xxhash64(obstacle), lots) AS lot"))
        .agg(
            F.expr("collect_list(obstacle) AS obstacles"),
            F.expr("bool_or(obstacle IS NULL) AS has_twin"),
        )
    )

    def to_point_arrays(point_lists: pa.Array) -> list[np.ndarray]:
        points, offsets = flatten_positions(point_lists)
        return np.split(points, offsets[1:-1])

    @F.arrow_udf("array<array<double>>")
    def simplify_sections(
        lines: pa.Array, obstacle_buckets: pa.Array, shares_chord: pa.Array
    ) -> pa.Array:
        rows = zip(
            to_point_arrays(lines),
            to_point_arrays(obstacle_buckets),
            shares_chord.to_pylist(),
            strict=True,
        )
        return pa.array(
            [_simplify_around_obstacles(*row, tolerance) for row in rows],
            pa.list_(pa.list_(pa.float64())),
        )

    required_vertices = simplify_sections("line", "obstacles", "has_twin")
    return sections.join(buckets, EDGE_COLUMNS).select(
        F.explode_outer(required_vertices).alias("position")
    )


def _collect_ordered(index_expr: str, item_expr: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(named_struct('index', {index_expr}, 'item', {item_expr}))).item"
    )


def simplify_map(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Return ``feature_id`` and simplified ``polygons``, with every dropped vertex within ``tolerance`` of the result.

    If no input edges cross or overlap (e.g. after ``repair_polygons``), no output edges do either, every ring
    keeps a non-zero area and every island stays on the same side of each border.
    """
    rings = materialize(_normalize_rings(shapes)).frame
    sections = materialize(_split_into_sections(_extract_arcs(rings), tolerance)).frame
    retained = sections.selectExpr("explode(ends) AS position").unionByName(
        _find_required_vertices(sections, tolerance)
    )
    retained = retained.selectExpr("position[0] AS x", "position[1] AS y").distinct()
    vertices = join_aggregate(
        explode_vertices(rings, "ring"), retained.hint("merge"), ["x", "y"], "left_semi"
    )
    return (
        vertices.groupBy(*RING_KEY)
        .agg(_collect_ordered("vertex_idx", "array(x, y)").alias("ring"))
        .groupBy("feature_id", "polygon_idx")
        .agg(_collect_ordered("ring_idx", "ring").alias("rings"))
        .groupBy("feature_id")
        .agg(_collect_ordered("polygon_idx", "rings").alias("polygons"))
    )
