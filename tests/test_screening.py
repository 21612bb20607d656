"""Tests that only potentially invalid features are split into edges for noding. All geometries are synthetic."""

import random

import pytest

from islario.plans import boundaries
from islario.spatial import noding, repair
from islario.spatial.repair import DEFAULT_SNAP
from islario.spatial.screening import unsound_features
from islario.spatial.shapes import with_polygons
from tests import plane
from tests.builders import box, features, polygon, shape, write_table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def map_dir(tmp_path):
    """Write 100 adjacent squares and two squares that overlap by a quarter of their area."""
    rings = [box(x, y) for x in range(10) for y in range(10)] + [
        box(20, 0, 2),
        box(21, 1, 2),
    ]
    rows = [
        (idx, idx, "place", polygon(ring)) for idx, ring in enumerate(rings, start=1)
    ]
    write_table(tmp_path / "boundaries.parquet", "boundaries", rows)
    return tmp_path


@pytest.fixture
def repeated_map_dir(tmp_path):
    """Write three copies each of ten adjacent squares, one with a hole and two that overlap by a quarter."""
    shapes = [[box(x, 0)] for x in range(10)] + [
        [box(12, 0, 3)[::-1], box(13, 1)],
        [box(20, 0, 2)],
        [box(21, 1, 2)],
    ]
    rows = [
        (idx, idx, "place", polygon(*rings))
        for idx, rings in enumerate(shapes * 3, start=1)
    ]
    write_table(tmp_path / "boundaries.parquet", "boundaries", rows)
    return tmp_path


def test_screening_flags_every_defect_type(spark, either_task_size):
    valid = [
        polygon(box(0, 0)),
        polygon(box(1, 0)),
        polygon(box(3, 0, 3), box(4, 1)),
        polygon(box(4, 1)),
    ]
    crossing = [box(10, 0, 2), box(11, 1, 2)]
    nested = [box(20, 0, 3), box(21, 1)]
    duplicates = [box(30, 0)] * 2
    t_junction = [box(40, 0, 2), box(42, 0)]
    at_snap_tolerance = [box(50, 0), box(51 + DEFAULT_SNAP, 0.5)]
    bow_tie = [[60, 0], [62, 2], [62, 0], [60, 2]]
    collinear = [[70, 0], [71, 1], [73, 3]]
    invalid = [
        *map(
            polygon,
            [
                *crossing,
                *nested,
                *duplicates,
                *t_junction,
                *at_snap_tolerance,
                bow_tie,
                collinear,
            ],
        )
    ]
    invalid += [
        polygon(box(80, 0), box(82, 0)),
        polygon(box(90, 0, 5), box(91, 1, 3), box(92, 2)),
        polygon(),
        None,
    ]
    flagged_df = unsound_features(
        with_polygons(features(spark, *valid, *invalid)), DEFAULT_SNAP
    )
    assert_same_rows(
        flagged_df.select("feature_id"),
        [(len(valid) + 1 + i,) for i in range(len(invalid))],
    )


def test_screening_does_not_change_repair_output(spark, monkeypatch):
    rng = random.Random(5)

    def make_jittered_cell(x, y):
        corners = [
            [c + rng.choice([0] * 90 + [0.5, -0.3, 5e-10]) for c in corner]
            for corner in box(x, y)[:-1]
        ]
        return polygon([*corners, corners[0]])

    shapes = with_polygons(
        features(
            spark, *(make_jittered_cell(x, y) for x in range(12) for y in range(12))
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(repair, "unsound_features", lambda shapes, *_, **__: shapes)
        unscreened = sorted(collect_rows(repair.repair_features(shapes)))
    monkeypatch.setattr("islario.spatial.patches.task_rows", lambda _: 20)
    assert sorted(collect_rows(repair.repair_features(shapes))) == unscreened


def test_simplification_nodes_only_flagged_features(spark, map_dir, watch_writes):
    writes = watch_writes(noding)
    rows = sorted(boundaries.shared_border_simplify(spark, map_dir).collect())
    assert [plane.area(plane.polygons_of(row.geometry)) for row in rows] == [
        1
    ] * 100 + [3, 4]
    assert writes[0].rows == 8


def test_overlap_detection_nodes_only_flagged_features(spark, map_dir, watch_writes):
    writes = watch_writes(noding)
    assert_same_rows(boundaries.boundary_overlaps(spark, map_dir), [(101, 102, 1.0)])
    assert writes[0].rows == 8


def test_repair_nodes_only_flagged_features(spark, map_dir, watch_writes):
    writes = watch_writes(noding)
    rows = sorted(boundaries.boundary_repair(spark, map_dir).collect())
    # The top square gains two vertices where its clipped neighbour now meets it.
    assert [(row.outcome, row.positions) for row in rows] == [("valid", 5)] * 100 + [
        ("repaired", 7)
    ] * 2
    assert writes[0].rows == 8


def test_repair_skips_noding_for_duplicates(spark, repeated_map_dir, watch_writes):
    writes = watch_writes(noding)
    rows = sorted(boundaries.boundary_repair(spark, repeated_map_dir).collect())
    top_layer = [("valid", 5)] * 10 + [("valid", 10)] + [("repaired", 7)] * 2
    assert [(row.outcome, row.positions) for row in rows] == [
        ("removed", 0)
    ] * 26 + top_layer
    assert writes[0].rows == 8


def test_overlap_detection_skips_noding_for_duplicates(
    spark, repeated_map_dir, watch_writes
):
    writes = watch_writes(noding)
    first_copy = [(feature_id, feature_id + 26, 1.0) for feature_id in range(1, 11)]
    first_copy += [(11, 37, 8.0), (12, 38, 3.0), (12, 39, 1.0), (13, 39, 4.0)]
    second_copy = [
        (feature_id + 13, hidden_by, area) for feature_id, hidden_by, area in first_copy
    ]
    assert_same_rows(
        boundaries.boundary_overlaps(spark, repeated_map_dir),
        [*first_copy, *second_copy, (38, 39, 1.0)],
    )
    assert writes[0].rows == 8


@pytest.mark.parametrize("job", [repair.repair_features, repair.hidden_areas])
def test_duplicate_handling_matches_full_noding(spark, monkeypatch, job):
    figure_eight = [[0, 0], [1, 1], [2, 2], [2, 0], [1, 1], [0, 2], [0, 0]]
    geometries = [
        polygon(figure_eight),
        polygon(box(5, 0)[:-1]),
        polygon([[8, 0], [9, 1], [11, 3], [8, 0]]),
    ]
    # Features are not duplicates if the same rings are grouped differently or combined with other polygons.
    geometries += [
        shape("MultiPolygon", [[box(20, 0, 3)], [box(21, 1)]]),
        polygon(box(20, 0, 3), box(21, 1)),
    ]
    geometries += [
        shape("MultiPolygon", [[box(30, 0)], [box(32, 0)]]),
        polygon(box(30, 0)),
    ]
    geometries += [
        shape("MultiPolygon", [[box(40, 0)]] * 2),
        shape("MultiPolygon", [[box(50, 0)], [box(52, 0, 2)]]),
    ]
    geometries += [polygon(), shape("Point", [0, 0]), None]
    shapes = with_polygons(
        features(spark, *geometries[::-1], polygon(box(5.5, 0)), *geometries)
    )
    screened = sorted(collect_rows(job(shapes)))
    empty_duplicates_df = repair.repeated_features(shapes).limit(0)
    monkeypatch.setattr(repair, "repeated_features", lambda _: empty_duplicates_df)
    monkeypatch.setattr(repair, "unsound_features", lambda shapes, *_, **__: shapes)
    assert screened == sorted(collect_rows(job(shapes)))
