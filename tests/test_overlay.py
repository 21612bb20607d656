"""Tests for the patch-based overlay of two maps. All geometries are synthetic."""

import random

import pytest

from islario.runtime.session import TASK_ROWS_SETTING
from islario.spatial import noding, overlay
from islario.spatial.overlay import compute_intersection_areas
from islario.spatial.repair import DEFAULT_SNAP
from tests.builders import box, features, polygon
from tests.support import assert_same_rows, collect_rows


def common(spark, old_geometries, new_geometries, snap=DEFAULT_SNAP) -> list[tuple]:
    columns = "array(feature_id) AS place", "codigo AS code", "geometry"
    map_dfs = (
        features(spark, *geometries).selectExpr(*columns)
        for geometries in (old_geometries, new_geometries)
    )
    areas_df = compute_intersection_areas(*map_dfs, snap).filter(
        "common_area > 1e-8 AND coalesce(old_code, new_code) IS NOT NULL"
    )
    return collect_rows(areas_df.select("old_code", "new_code", "common_area"))


def test_shifted_maps_are_intersected_without_materializing_edges(
    spark, watch_writes, either_task_size
):
    old_geometries = [polygon(box(x, 0)) for x in range(30)]
    new_geometries = [polygon(box(x + 0.25, 0.5)) for x in range(30)] * 2
    writes = watch_writes(noding)
    intersections = [
        row for row in common(spark, old_geometries, new_geometries) if None not in row
    ]
    assert_same_rows(
        intersections,
        [(x, x + 30, 0.375) for x in range(1, 31)]
        + [(x, x + 29, 0.125) for x in range(2, 31)],
    )
    assert writes == []


def test_patch_areas_match_noded_areas(spark, request, monkeypatch):
    rng = random.Random(3)

    def make_random_polygon(x, sample_ordinate):
        ring_sizes = [rng.randint(3, 6) for _ in range(rng.randint(1, 3))]
        return polygon(
            *(
                [
                    [x + sample_ordinate(0, 6), sample_ordinate(0, 6)]
                    for _ in range(size)
                ]
                for size in ring_sizes
            )
        )

    old_geometries, new_geometries = (
        [
            make_random_polygon(*args)
            for args in [(0, rng.randint), (10, rng.uniform)] * 3
        ]
        for _ in range(2)
    )
    old_geometries += [polygon(), polygon([], box(0, 0)), None]
    with monkeypatch.context() as patched:
        patched.setattr(overlay, "_patch_areas", overlay._compute_noded_areas)
        noded_areas = {
            row[:2]: row[2] for row in common(spark, old_geometries, new_geometries)
        }
    request.getfixturevalue("small_tasks")
    assert {
        row[:2]: row[2] for row in common(spark, old_geometries, new_geometries)
    } == pytest.approx(noded_areas, rel=0, abs=1e-9)


def test_only_complex_patches_are_noded_without_double_counting_area(
    spark, watch_writes
):
    def make_strip(index):
        left, right = index / 1024, (index + 1) / 1024
        return polygon([[left, 0], [right, 0], [right + 1, 1], [left + 1, 1]])

    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "5000")
    old_geometries = [
        *map(make_strip, range(600)),
        *(polygon(box(3 + x, 0)) for x in range(1000)),
    ]
    writes = watch_writes(noding)
    intersections = [
        row
        for row in common(session, old_geometries, [polygon(box(0, 0, 1003, 1))])
        if None not in row
    ]
    assert_same_rows(
        intersections,
        [(code, 1, 1 / 1024 if code <= 600 else 1.0) for code in range(1, 1601)],
    )
    assert 0 < writes[0].rows < 4 * 1000


def test_coarse_snap_removes_slivers(spark):
    old_geometries = [polygon([[0, 0], [1, 0], [1.004, 0.5], [1, 1], [0, 1]])]
    intersections = common(
        spark, old_geometries, [polygon(box(0, 0)), polygon(box(1, 0))], snap=0.01
    )
    assert [row[:2] for row in intersections if None not in row] == [(1, 1)]
