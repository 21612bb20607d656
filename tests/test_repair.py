"""Tests for map repair and simplification, covering overlap resolution and edge crossings."""

import math
import random
from collections import Counter

import pytest

from islario.plans import boundaries
from islario.runtime.scratch import materialize
from islario.sources.tables import read_boundaries
from islario.spatial import noding, repair, sides
from islario.spatial.noding import SnapPrecisionError
from islario.spatial.repair import hidden_areas, repair_features, repair_polygons
from islario.spatial.rings import Rings, edges_with_heading
from islario.spatial.shapes import normalize_edge_direction, with_polygons
from islario.spatial.sides import RayCaster
from islario.spatial.topology import simplify_map
from islario.spatial.tracing import trace_polygons
from tests import plane
from tests.builders import box, features, polygon, shape, table
from tests.support import assert_same_rows, collect_rows


def make_shapes(spark, *geometries):
    return with_polygons(features(spark, *geometries))


def group_polygons_by_feature(rows) -> dict:
    return {
        row.feature_id: [
            [[tuple(position) for position in ring] for ring in rings]
            for rings in row.polygons or []
        ]
        for row in rows
    }


def assert_valid(polygons_by_feature):
    """Assert that rings are closed, simple and correctly oriented, with no crossing or duplicate directed edges."""
    polygons = [
        rings
        for feature_polygons in polygons_by_feature.values()
        for rings in feature_polygons
    ]
    for rings in polygons:
        for index, ring in enumerate(rings):
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
            assert plane.signed_area(ring) * (-1 if index else 1) > 0
    edges = plane.all_edges(polygons)
    assert len(set(edges)) == len(edges)
    assert not plane.any_edges_cross(edges)


def test_repair_handles_each_geometry_defect(spark):
    def translate_x(offset, *positions):
        return [[offset + x, y] for x, y in positions]

    cases = [
        (polygon(box(0, 0, 4)[::-1], box(1, 1)), "valid", [2], 15),
        (polygon(box(10, 0, 2)[:-1]), "repaired", [1], 4),
        (
            polygon(translate_x(20, (0, 0), (2, 2), (2, 0), (0, 2), (0, 0))),
            "repaired",
            [1, 1],
            2,
        ),
        (polygon(translate_x(30, (0, 0), (1, 1), (3, 3), (0, 0))), "removed", [], 0),
        (
            polygon(
                translate_x(
                    40, (0, 0), (1, 0), (5, 0), (1, 0), (1, 1), (1, 1), (0, 1), (0, 0)
                )
            ),
            "repaired",
            [1],
            1,
        ),
        (polygon(box(50, 0, 2), box(51, 1, 2), box(55, 0)), "repaired", [1], 3),
        (shape("MultiPolygon", [[box(60, 0, 2)], [box(61, 0, 2)]]), "repaired", [1], 6),
        (polygon(box(70, 0)), "removed", [], 0),
        (polygon(box(70, 0)), "valid", [1], 1),
        (polygon(box(80, 0, 3)), "repaired", [2], 8),
        (polygon(box(81, 1)), "valid", [1], 1),
        (
            polygon(box(90, 0, 4), translate_x(90, (0, 0), (2, 1), (1, 2), (0, 0))),
            "valid",
            [2],
            14.5,
        ),
        (
            shape(
                "MultiPolygon",
                [[box(100, 0, 7), box(101, 1, 5)], [box(102, 2, 3), box(103, 3)]],
            ),
            "valid",
            [2, 2],
            32,
        ),
        (shape("Point", [0, 0]), "no_polygons", [], 0),
        (polygon(), "removed", [], 0),
        (None, "no_polygons", [], 0),
    ]
    rows = sorted(
        repair_features(make_shapes(spark, *(case[0] for case in cases))).collect()
    )
    repaired = group_polygons_by_feature(rows)
    assert_valid(repaired)
    for row, (_, outcome, rings_per_polygon, area) in zip(rows, cases, strict=True):
        polygons = repaired[row.feature_id]
        assert (row.outcome, list(map(len, polygons)), plane.area(polygons)) == (
            outcome,
            rings_per_polygon,
            area,
        )


@pytest.mark.parametrize("on_lattice", [True, False])
def test_overlaps_are_assigned_to_last_feature_in_draw_order(spark, on_lattice):
    rng = random.Random(10)

    def make_random_ring(x):
        sample_ordinate = (
            (lambda: rng.randint(0, 6)) if on_lattice else (lambda: rng.uniform(0, 6))
        )
        return [
            [x + sample_ordinate(), sample_ordinate()] for _ in range(rng.randint(3, 6))
        ]

    geometries = [
        polygon(*(make_random_ring(x) for _ in range(rng.randint(1, 2))))
        for x in (0, 10, 20, 30)
        for _ in range(3)
    ]
    repaired = group_polygons_by_feature(
        repair_polygons(make_shapes(spark, *geometries)).collect()
    )
    assert all(repaired.values())
    assert_valid(repaired)
    originals = dict(enumerate(map(plane.polygons_of, geometries), start=1))
    for _ in range(1500):
        point = rng.uniform(0, 36), rng.uniform(0, 6)
        covering_ids = [
            feature_id
            for feature_id, polygons in originals.items()
            if plane.covers(polygons, point)
        ]
        assert [
            feature_id
            for feature_id, polygons in repaired.items()
            if plane.covers(polygons, point)
        ] == covering_ids[-1:]


def make_long_border(num_segments, jitter, vertical):
    """Build two polygons that share a straight, many-vertex border with optional jitter."""
    rng = random.Random(20)
    border = [
        [step / num_segments, rng.uniform(-jitter, jitter) / num_segments]
        for step in range(num_segments + 1)
    ]
    rings = [[*border, [1, side], [0, side], border[0]] for side in (1, -1)]
    return [
        polygon([position[::-1] if vertical else position for position in ring])
        for ring in rings
    ]


@pytest.mark.parametrize("jitter", [0, 0.05, 20])
def test_ray_join_size_is_bounded_for_horizontal_and_vertical_borders(spark, jitter):
    def count_ray_edge_pairs(vertical):
        edges_df = materialize(
            normalize_edge_direction(
                edges_with_heading(
                    make_shapes(spark, make_long_border(30_000, jitter, vertical)[0])
                )
            )
        ).frame
        return RayCaster(edges_df, Rings(edges_df).outlines).encounters().count()

    assert all(
        30_000 <= count_ray_edge_pairs(vertical) < 5 * 30_000
        for vertical in (False, True)
    )


@pytest.mark.parametrize("upright", [False, True])
def test_only_changed_features_are_traced(spark, watch_writes, upright):
    nested = [polygon(box(5, 0, 3)), polygon(box(6, 1))]
    writes = watch_writes(repair)
    rows = sorted(
        repair_features(
            make_shapes(spark, *make_long_border(400, 0.05, upright), *nested)
        ).collect()
    )
    assert [row.outcome for row in rows] == ["valid", "valid", "repaired", "valid"]
    assert [
        plane.area(polygons) for polygons in group_polygons_by_feature(rows).values()
    ] == pytest.approx([1, 1, 8, 1], abs=1e-4)
    assert collect_rows(writes[-1].frame.select("feature_id")) == [(3,)]


def test_ray_casting_is_limited_to_invalid_overlapping_and_nested_rings(
    spark, watch_writes
):
    simple_polygons = [
        polygon(box(x, y)[:: 1 if x else -1]) for x in (0, 1) for y in (0, 1)
    ] + [polygon(box(1, 1))]
    simple_polygons += [polygon([[2, 1], [3, 0], [3, 2]]), polygon(box(0.5, 2))]
    bow_tie = [[20, 0], [22, 2], [22, 0], [20, 2]]
    ray_cast_polygons = map(
        polygon, [box(10, 0, 2), box(11, 1, 2), bow_tie, box(30, 0, 3), box(31, 1)]
    )
    writes = watch_writes(sides)
    assert_same_rows(
        hidden_areas(make_shapes(spark, *simple_polygons, *ray_cast_polygons)),
        [(4, 5, 1.0), (8, 9, 1.0), (11, 12, 1.0)],
    )
    assert sorted(collect_rows(writes[0].frame.select("feature_id"))) == [
        (8,),
        (9,),
        (10,),
        (11,),
        (12,),
    ]


def test_intersection_candidates_are_bounded_for_long_diagonal_strips(
    spark, monkeypatch
):
    def make_strip(offset, width=1):
        left = offset / 4096
        right = (offset + width) / 4096
        return polygon(
            [[left, 0], [right, 0], [right + 1, 1], [left + 1, 1], [left, 0]]
        )

    candidate_counts = []
    find_cuts = noding._find_cuts
    monkeypatch.setattr(
        noding,
        "_find_cuts",
        lambda *args: candidate_counts.append(args[0].count()) or find_cuts(*args),
    )
    hidden_df = hidden_areas(
        make_shapes(spark, *map(make_strip, range(3000)), make_strip(10.5, 2))
    )
    assert_same_rows(
        hidden_df,
        [(11, 3001, 0.5 / 4096), (12, 3001, 1 / 4096), (13, 3001, 0.5 / 4096)],
    )
    assert max(candidate_counts) < 100 * 3000


def test_repair_is_valid_when_vertex_spacing_is_near_snap_tolerance(spark):
    def make_random_polygons(seed, x):
        rng = random.Random(seed)

        def make_random_ring():
            num_vertices = rng.randint(3, 6)
            return [
                [
                    offset + rng.randint(0, 3) + rng.uniform(-2e-9, 2e-9)
                    for offset in (x, 15)
                ]
                for _ in range(num_vertices)
            ]

        return [
            polygon(*(make_random_ring() for _ in range(rng.randint(1, 2))))
            for _ in range(3)
        ]

    geometries = [
        geometry
        for index in range(8)
        for geometry in make_random_polygons(45 + index, 5 * index)
    ]
    assert_valid(
        group_polygons_by_feature(
            repair_features(make_shapes(spark, *geometries)).collect()
        )
    )


def test_repair_retries_unclosed_outline_with_coarser_snap(spark, monkeypatch):
    attempt_filters = iter(["x1 < x2", "true"])
    monkeypatch.setattr(
        repair,
        "trace_polygons",
        lambda edges, keys: trace_polygons(edges.filter(next(attempt_filters)), keys),
    )
    repaired = group_polygons_by_feature(
        repair_features(make_shapes(spark, polygon(box(0, 0, 1 + 1e-9)[:-1]))).collect()
    )
    assert plane.area(repaired[1]) == 1


def test_repair_raises_when_outlines_never_close(spark, monkeypatch):
    monkeypatch.setattr(repair, "_COARSENINGS", (1,))
    monkeypatch.setattr(
        repair,
        "trace_polygons",
        lambda edges, keys: trace_polygons(edges.filter("x1 < x2"), keys),
    )
    with pytest.raises(SnapPrecisionError, match="do not close"):
        repair_features(make_shapes(spark, polygon(box(0, 0)[:-1])))


def test_borders_differing_by_floating_point_error_are_merged(spark):
    shapes_df = make_shapes(
        spark, polygon(box(0, 0, 0.1 + 0.2)), polygon(box(0.3, 0, 0.3))
    )
    rows = repair_features(shapes_df).collect()
    assert [row.outcome for row in rows] == ["valid", "valid"]
    assert {(1, 2), (2, 1)} < _find_neighbour_pairs(group_polygons_by_feature(rows))


def test_hidden_area_is_attributed_to_topmost_feature(spark):
    shapes_df = make_shapes(
        spark,
        polygon(box(0, 0, 4)),
        polygon(box(2, 0, 4)),
        polygon(box(3, 3, 2)),
        polygon(box(6, 0)),
    )
    assert_same_rows(hidden_areas(shapes_df), [(1, 2, 7.0), (1, 3, 1.0), (2, 3, 2.0)])


def test_trace_polygons_returns_null_for_unclosed_ring(spark):
    edges_df = table(
        spark,
        [(1, 0, 0, 1, 0), (1, 1, 0, 1, 1)],
        "id int, x1 double, y1 double, x2 double, y2 double",
    )
    assert collect_rows(trace_polygons(edges_df, ["id"])) == [(1, None)]


def test_simplify_preserves_shared_borders_and_enclave_containment(
    spark, either_task_size
):
    border = [
        [step / 2, 5 + 0.8 * math.sin(step * math.pi / 20) + 0.01 * (step % 2)]
        for step in range(21)
    ]
    enclaves = [box(3 + step / 2, 5.3, 0.1) for step in range(8)]
    thin_ring = [[20, 0], [21, -0.1], [22, 0], [21, 0.1], [20, 0]]
    geometries = [
        polygon(
            [[0, 0], [10, 0], *border[::-1], [0, 0]],
            *(enclave[::-1] for enclave in enclaves),
        ),
        polygon([*border, [10, 10], [0, 10], border[0]]),
        shape(
            "MultiPolygon", [[[*enclave[2:-1], *enclave[:3]]] for enclave in enclaves]
        ),
        polygon(thin_ring),
        polygon([[22, 0], [22, 3], [20, 3], [20, 0], [21, 0.1], [22, 0]]),
    ]
    simplified = group_polygons_by_feature(
        simplify_map(make_shapes(spark, *geometries), 1.0).collect()
    )
    assert_valid(simplified)
    edges = {
        feature_id: {frozenset(edge) for edge in plane.all_edges(polygons)}
        for feature_id, polygons in simplified.items()
    }
    assert len(edges[2] - edges[1]) == 3 and 1 < len(edges[2] & edges[1]) < 8
    assert edges[3] < edges[1] and len(simplified[3]) == len(enclaves)
    assert all(
        plane.in_ring(position, simplified[1][0][0])
        for rings in simplified[3]
        for position in rings[0]
    )
    for feature_id, geometry in enumerate(geometries, start=1):
        for position, _ in plane.all_edges(plane.polygons_of(geometry)):
            assert (
                min(
                    plane.distance_to_edge(position, tuple(edge))
                    for edge in edges[feature_id]
                )
                <= 1.0
            )


def _find_neighbour_pairs(polygons_by_feature):
    feature_by_edge = {
        edge: feature_id
        for feature_id, polygons in polygons_by_feature.items()
        for edge in plane.all_edges(polygons)
    }
    return {
        (feature_id, feature_by_edge.get(edge[::-1]))
        for edge, feature_id in feature_by_edge.items()
    }


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_repair_and_simplify_jobs_produce_valid_topology(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    repaired_rows = boundaries.boundary_repair(spark, data_dir).collect()
    repaired, simplified = (
        {row.feature_id: plane.polygons_of(row.geometry) for row in rows}
        for rows in (
            repaired_rows,
            boundaries.shared_border_simplify(spark, data_dir).collect(),
        )
    )
    outcomes = Counter(row.outcome for row in repaired_rows)
    assert (
        outcomes.total() == len(simplified) == read_boundaries(spark, data_dir).count()
    )
    assert outcomes["valid"] and outcomes.keys() <= {
        "valid",
        "repaired",
        "removed",
        "no_polygons",
    }
    assert_valid(simplified)
    assert _find_neighbour_pairs(simplified) == _find_neighbour_pairs(repaired)
    for feature_id, polygons in repaired.items():
        assert list(map(len, simplified[feature_id])) == list(map(len, polygons))
        simplified_edges = plane.all_edges(simplified[feature_id])
        for position, _ in plane.all_edges(polygons):
            assert (
                min(plane.distance_to_edge(position, edge) for edge in simplified_edges)
                <= 0.001
            )


def test_repair_preserves_coverage_of_independently_digitized_boundaries(
    spark, tiny_dir
):
    rows = boundaries.boundary_repair(
        spark, tiny_dir, table="traced_boundaries"
    ).collect()
    repaired = {row.feature_id: plane.polygons_of(row.geometry) for row in rows}
    originals = group_polygons_by_feature(
        with_polygons(read_boundaries(spark, tiny_dir, "traced_boundaries")).collect()
    )
    assert sum(row.outcome == "repaired" for row in rows) > 5
    rng = random.Random(21)
    for edges in filter(None, map(plane.all_edges, originals.values())):
        for (x, y), _ in rng.choices(edges, k=4):
            point = x + rng.gauss(0, 1e-3), y + rng.gauss(0, 1e-3)
            covering_ids = sorted(
                feature_id
                for feature_id, polygons in originals.items()
                if plane.covers(polygons, point)
            )
            assert [
                feature_id
                for feature_id, polygons in repaired.items()
                if plane.covers(polygons, point)
            ] == covering_ids[-1:]
