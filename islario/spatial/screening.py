"""Screen features to separate repair candidates from the valid features that make up most of a map.

A feature passes screening if none of its edges is near another edge (unless they are identical or only share an
endpoint), its holes are disjoint and inside their exteriors, and no other polygon overlaps it. Noding would not change
such a feature, or any other because of it, so it need not be exploded into edges. All checks are local to a patch.

Features duplicated by a later feature can also be skipped: they add no edges to the map and retain no area.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.spatial.patches import Patch, deduplicate_polygons, map_patches
from islario.spatial.trapezoids import (
    GROUND,
    IN_HOLE,
    PatchTooComplexError,
    Trapezoids,
    max_expansion_size,
    expand_ranges,
    decompose_into_trapezoids,
)

# In multiples of the snap tolerance. Exceeds how far two edges can move towards each other over all noding passes.
_CLEARANCE_FACTOR = 64


def _find_nearby_edge_pairs(
    west: np.ndarray, east: np.ndarray, clearance: float, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs of edges whose bounding boxes are within ``clearance`` of each other.

    The ``west`` and ``east`` endpoints are encoded as complex numbers, and ``west`` must be sorted.
    """
    edge_count = len(west)
    min_y = np.minimum(west.imag, east.imag)
    max_y = np.maximum(west.imag, east.imag) + clearance
    first_band, last_band = np.searchsorted(
        np.unique(np.sort(min_y)[:: math.isqrt(edge_count) + 1]),
        [min_y, max_y],
        "right",
    )
    edge_idx, band_idx = expand_ranges(first_band, last_band - first_band + 1, max_size)
    edge_idx = (keys := np.sort(band_idx * edge_count + edge_idx)) % edge_count
    range_ends = np.searchsorted(
        keys,
        keys
        - edge_idx
        + np.searchsorted(west.real, east.real + clearance, "right")[edge_idx],
    )
    range_starts = np.arange(1, len(keys) + 1)
    idx_a, idx_b = (
        edge_idx[indices]
        for indices in expand_ranges(range_starts, range_ends - range_starts, max_size)
    )
    overlaps_in_y = (min_y[idx_a] <= max_y[idx_b]) & (min_y[idx_b] <= max_y[idx_a])
    return idx_a[overlaps_in_y], idx_b[overlaps_in_y]


def _meet(edges_a: np.ndarray, edges_b: np.ndarray, clearance: float) -> np.ndarray:
    """Test whether each pair of edges crosses or has an unshared endpoint within ``clearance`` of the other edge."""
    is_near, is_crossing = False, True
    for (start, end), points in ((edges_a, edges_b), (edges_b, edges_a)):
        direction, offsets = end - start, points - start
        distances = np.abs(
            offsets - np.clip((offsets / direction).real, 0, 1) * direction
        )
        is_near |= ((distances <= clearance) & (points != start) & (points != end)).any(
            axis=0
        )
        is_crossing &= (
            np.sign(direction.real * offsets.imag - direction.imag * offsets.real).prod(
                axis=0
            )
            < 0
        )
    return is_near | is_crossing


def _find_features_with_intersections(
    patch: Patch, bounds: np.ndarray, clearance: float
) -> np.ndarray:
    next_idx = patch.following()
    vertices, vertex_ids = np.unique(
        patch.points[:, 0] + 1j * patch.points[:, 1], return_inverse=True
    )
    # Ignore the edges that clipping creates on the patch boundary. Any real edge there is well inside the next patch.
    on_boundary = patch.points[:, :, None] == bounds
    is_real_edge = (vertex_ids != vertex_ids[next_idx]) & ~(
        on_boundary & on_boundary[next_idx]
    ).any(axis=(1, 2))
    edge_keys = np.minimum(vertex_ids, vertex_ids[next_idx]) * len(
        vertices
    ) + np.maximum(vertex_ids, vertex_ids[next_idx])
    edge_keys, edge_idx = np.unique(edge_keys[is_real_edge], return_inverse=True)
    endpoints = vertices[np.array(np.divmod(edge_keys, len(vertices)))]
    idx_a, idx_b = _find_nearby_edge_pairs(
        *endpoints, clearance, max_expansion_size(patch)
    )
    intersects = _meet(endpoints[:, idx_a], endpoints[:, idx_b], clearance)
    return patch.feature[
        patch.ring[is_real_edge][
            np.isin(edge_idx, [idx_a[intersects], idx_b[intersects]])
        ]
    ]


def _find_features_with_area_conflicts(band: Trapezoids) -> np.ndarray:
    def any_in_span(mask: np.ndarray) -> np.ndarray:
        prefix_counts = np.append(0, (mask & (band.areas > 0)).cumsum())
        return prefix_counts[band.end] > prefix_counts[band.first]

    is_interior = band.depth == GROUND
    start_counts, end_counts = (
        np.bincount(indices[is_interior], minlength=len(band.areas))
        for indices in (band.first, band.end)
    )
    is_invalid_hole = (band.depth != IN_HOLE) & any_in_span(np.True_)
    return band.feature[
        np.where(
            is_interior,
            any_in_span((start_counts - end_counts).cumsum() > 1),
            is_invalid_hole,
        )
    ]


def repeated_features(shapes: DataFrame) -> DataFrame:
    """Find features with identical polygons: each ``feature_id`` with its group's ``_last_id`` and ``_copies``."""
    digest = F.unhex(F.sha2(F.to_json("polygons"), 256)).alias("digest")
    digests = materialize(
        shapes.filter("size(polygons) > 0").select("feature_id", digest)
    )
    groups = digests.frame.groupBy("digest").agg(
        F.max("feature_id").alias("_last_id"), F.count("*").alias("_copies")
    )
    duplicates = materialize(
        join_aggregate(digests.frame, groups.filter("_copies > 1"), ["digest"]).drop(
            "digest"
        )
    )
    digests.release()
    return duplicates.frame


def unsound_features(
    shapes: DataFrame,
    snap: float,
    or_if: str = "false",
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``shapes`` that fail screening or match the SQL predicate ``or_if``.

    If ``repeats`` (the output of ``repeated_features``) is given, only the last feature of each duplicate group is
    screened and the others are ignored; ``or_if`` may reference its ``_copies``. If a patch is too complex for one
    task, all of its features fail screening. Note that ``shapes`` is read three times.
    """
    clearance = _CLEARANCE_FACTOR * snap

    def screen_patch(patch: Patch, bounds: np.ndarray) -> pa.Table:
        try:
            id_arrays = [
                _find_features_with_intersections(patch, bounds, clearance),
                *map(
                    _find_features_with_area_conflicts, decompose_into_trapezoids(patch)
                ),
            ]
        except PatchTooComplexError:
            id_arrays = [patch.feature]
        return pa.table({"feature_id": np.unique(np.concatenate(id_arrays))})

    polygons = deduplicate_polygons(shapes, snap)
    flagged_ids = map_patches(
        polygons, screen_patch, "feature_id long", margin=2 * clearance
    )
    valid_polygons = polygons.frame.join(
        flagged_ids, "feature_id", "left_anti"
    ).withColumnRenamed("copies", "_copies")
    valid_counts = valid_polygons.groupBy("feature_id", "_copies").agg(
        F.count("*").alias("_sound")
    )
    features = shapes.withColumns(
        {"_polygons": F.size("polygons"), "_copies": F.lit(1)}
    )
    if repeats is not None:
        with_copy_counts = (
            features.drop("_copies")
            .join(repeats, "feature_id", "left")
            .fillna(1, "_copies")
        )
        features = with_copy_counts.filter("_copies = 1 OR feature_id = _last_id")
    # A polygon with more copies than its feature also occurs elsewhere, so it fails screening.
    with_valid_counts = features.join(valid_counts, ["feature_id", "_copies"], "left")
    candidate_ids = materialize(
        with_valid_counts.filter(
            f"_sound IS NULL OR _sound < _polygons OR ({or_if})"
        ).select("feature_id")
    )
    polygons.release()
    repair_candidates = materialize(
        shapes.join(candidate_ids.frame, "feature_id", "left_semi")
    )
    candidate_ids.release()
    return repair_candidates.frame
