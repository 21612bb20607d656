"""Tests for spatial joins, ring validation, simplification and tiles against brute-force results."""

import math
import random
import struct
import zlib
from itertools import combinations

import numpy as np
import pytest

from islario.plans import boundaries, maps
from islario.sources.tables import read_boundaries
from islario.spatial.bundles import BoundingCapsule
from islario.spatial.grid import Grids
from islario.spatial.raster import rasterize
from islario.spatial.simplify import simplify_rings
from islario.spatial.tiles import render_tiles
from islario.spatial.validity import check_rings
from tests import plane
from tests.builders import box, features, polygon, table
from tests.support import assert_same_rows, collect_rows

RINGS_SCHEMA = "id int, ring array<array<double>>"
BOXES_SCHEMA = "id int, min_x double, min_y double, max_x double, max_y double"


def _make_mixed_size_boxes():
    rng = random.Random(7)
    boxes = []
    for box_id in range(300):
        x = rng.randint(-40, 40) / 4
        y = rng.randint(-40, 40) / 4
        width, height = (
            rng.choice([0, 2**-20, 0.25, 0.25, 0.5, 1, 3, 3, 20]) for _ in range(2)
        )
        boxes.append((box_id, x, y, x + width, y + height))
    return [*boxes, (300, -1e6, -1e6, 1e6, 1e6)]


def _boxes_intersect(a, b):
    return a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]


def test_grid_join_finds_each_intersecting_pair_once(spark, either_task_size):
    rows = _make_mixed_size_boxes()
    boxes = table(spark, rows, BOXES_SCHEMA)
    pairs = (
        Grids.fitted_to(boxes)
        .overlapping_pairs(boxes)
        .selectExpr("least(id, other_id)", "greatest(id, other_id)")
    )
    assert_same_rows(
        pairs,
        [(a[0], b[0]) for a, b in combinations(rows, 2) if _boxes_intersect(a, b)],
    )


def test_grid_join_finds_all_boxes_containing_a_point(spark, either_task_size):
    rows = _make_mixed_size_boxes()
    points = [(x / 2, y * 2.0) for x in range(-9, 9) for y in range(-4, 4)]
    boxes = table(spark, rows, BOXES_SCHEMA)
    matches = Grids.fitted_to(boxes).points_in_boxes(
        table(spark, points, "x double, y double"), boxes
    )
    expected = [
        (*point, row[0])
        for point in points
        for row in rows
        if _boxes_intersect(row, (None, *point, *point))
    ]
    assert_same_rows(matches.select("x", "y", "box_id"), expected)


def test_skewed_cell_pairs_are_distributed_across_join_keys(spark, small_tasks):
    boxes = table(
        spark,
        [(n, n / 1000, 0.1, 0.7 + n / 1000, 0.9) for n in range(200)],
        BOXES_SCHEMA,
    )
    pairs = Grids.fitted_to(boxes).overlapping_pairs(boxes)
    pair_counts = [count for _, count in pairs.groupBy("_cell").count().collect()]
    assert (
        sum(pair_counts) == math.comb(200, 2)
        and max(pair_counts) < sum(pair_counts) / 4
    )


def _find_candidate_pairs(spark, segments):
    rows = [(edge_id, *start, *end) for edge_id, (start, end) in enumerate(segments)]
    edges = table(spark, rows, "id int, x1 double, y1 double, x2 double, y2 double")
    bounds = [f"least({a}1, {a}2) AS min_{a}" for a in "xy"] + [
        f"greatest({a}1, {a}2) AS max_{a}" for a in "xy"
    ]
    boxes = edges.selectExpr("*", *bounds)
    pairs = Grids.fitted_to(
        boxes, BoundingCapsule("x1", "y1", "x2", "y2", "0")
    ).overlapping_pairs(boxes)
    return pairs.selectExpr("least(id, other_id)", "greatest(id, other_id)")


def test_candidate_pairs_include_all_intersecting_edges(spark, small_tasks):
    def edges_intersect(first, second):
        def orientation_product(edge, points):
            (x1, y1), (x2, y2) = edge
            return math.prod(
                (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x, y in points
            )

        boxes = [(None, *map(min, *edge), *map(max, *edge)) for edge in (first, second)]
        return (
            _boxes_intersect(*boxes)
            and orientation_product(first, second) <= 0
            and orientation_product(second, first) <= 0
        )

    rng = random.Random(9)
    segments = [
        [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(2)] for _ in range(150)
    ]
    segments += [[(i / 8, 3), (i / 8 + dx, 60)] for i in range(160) for dx in (0, 35)]
    segments += [[(i / 8, 3), (i / 8 + 0.125, 3)] for i in range(160)] + [
        [(5, 30), (5, 30)]
    ]
    candidates = collect_rows(_find_candidate_pairs(spark, segments))
    assert len(candidates) == len(set(candidates))
    assert {
        (a, b)
        for a, b in combinations(range(len(segments)), 2)
        if edges_intersect(segments[a], segments[b])
    } <= set(candidates)


def test_candidate_count_scales_linearly_with_long_edges(spark):
    def make_edges(count):
        """Build parallel segments with random endpoints, next to a set of nested chevrons."""
        rng = random.Random(count)
        offsets = [i / count / 4 for i in range(count)]
        parallel = [
            [(y + offset, y) for y in (rng.uniform(0, 0.2), rng.uniform(0.5, 0.7))]
            for offset in offsets
        ]
        return parallel + [
            [(2.5, 0.5 + offset), (2.5 + dx, offset)]
            for offset in offsets
            for dx in (-0.45, 0.45)
        ]

    small_count, large_count = (
        _find_candidate_pairs(spark, make_edges(count)).count()
        for count in (1000, 4000)
    )
    assert large_count < 4.5 * small_count and large_count < 20 * 3 * 4000


def test_check_rings_detects_invalid_rings(spark):
    rng = random.Random(8)
    rings = [
        [(rng.randint(0, 3), rng.randint(0, 3)) for _ in range(rng.randint(0, 7))]
        for _ in range(600)
    ]
    circle = [(math.cos(step / 50), math.sin(step / 50)) for step in range(314)]
    rings += [circle, [*circle[:100], (0.1, -5), *circle[100:]], []]
    expected = [
        (
            ring_id,
            len(ring),
            len(set(ring)) < 3,
            ring[:1] != ring[-1:],
            plane.any_edges_cross(plane.edges_of(ring)),
        )
        for ring_id, ring in enumerate(rings)
    ]
    rings_3d = [[[*position, rng.random()] for position in ring] for ring in rings]
    assert_same_rows(
        check_rings(table(spark, enumerate(rings_3d), RINGS_SCHEMA)), expected
    )
    assert_same_rows(
        check_rings(table(spark, [(0, [])], RINGS_SCHEMA)), [(0, 0, True, False, False)]
    )


def test_simplification_matches_recursive_douglas_peucker(spark):
    rng = random.Random(9)
    rings = [
        [(step + rng.random(), rng.gauss(0, 1)) for step in range(rng.randint(0, 60))]
        for _ in range(60)
    ]
    rings += [[*ring, ring[0]] for ring in rings if ring]
    rings += [[], [(1.0, 1.0)] * 4]
    rings += [
        [(0.0, 0.0), (1.0, 2.0), (2.0, 2.0), (3.0, 0.0)],
        [(0.0, 0.0), (1.0, 1.0), (2.0, 0.0)],
    ]
    expected = [
        (ring_id, index, *ring[index])
        for ring_id, ring in enumerate(rings)
        for index in (
            plane.reference_douglas_peucker(ring, 1.0, 0, len(ring) - 1) if ring else ()
        )
    ]
    assert_same_rows(
        simplify_rings(table(spark, enumerate(rings), RINGS_SCHEMA), 1.0), expected
    )


def test_sample_map_simplification_matches_reference(spark, sample_dir):
    vertices, paths = [], []
    for feature in read_boundaries(spark, sample_dir).collect():
        for polygon_idx, rings in enumerate(plane.polygons_of(feature.geometry)):
            for ring in filter(None, rings[:1]):
                indices = sorted(
                    plane.reference_douglas_peucker(ring, 0.001, 0, len(ring) - 1)
                )
                vertices += [
                    (feature.feature_id, polygon_idx, i, *ring[i]) for i in indices
                ]
                paths.append(
                    (
                        feature.feature_id,
                        polygon_idx,
                        *([ring[i][axis] for i in indices] for axis in (0, 1)),
                    )
                )
    assert_same_rows(boundaries.boundary_simplify(spark, sample_dir), vertices)
    assert_same_rows(boundaries.simplified_outline_paths(spark, sample_dir), paths)


def test_span_wider_than_a_chunk_is_fully_rasterized(spark):
    cells = rasterize(
        features(spark, polygon(box(-5000, 0, 9000, 2)), polygon(box(0, 1, 1, 5000))), 1
    )
    assert_same_rows(cells.groupBy("feature_id").count(), [(1, 17_999), (2, 5000)])


def _decode_png(png: bytes) -> np.ndarray:
    chunks, offset = {}, 8
    while offset < len(png):
        size, chunk_type = struct.unpack_from(">I4s", png, offset)
        chunks[chunk_type] = png[offset + 8 : offset + 8 + size]
        assert struct.unpack_from(">I", png, offset + 8 + size) == (
            zlib.crc32(chunk_type + chunks[chunk_type]),
        )
        offset += size + 12
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, 4)


def test_tiles_are_north_up_and_render_nulls_as_grey(spark):
    rows = [(0, 0, 0.0), (255, 255, 1.0), (1, 0, None), (-1, -1, 0.5)]
    tiles = render_tiles(
        table(spark, rows, "cell_x long, cell_y long, fill double"), "fill"
    ).collect()
    images = {(tile.tile_x, tile.tile_y): _decode_png(tile.png) for tile in tiles}
    assert images.keys() == {(0, 0), (-1, -1)}
    origin_tile = images[0, 0]
    pixels = [
        origin_tile[255, 0],
        origin_tile[0, 255],
        origin_tile[255, 1],
        images[-1, -1][0, 255],
        origin_tile[9, 9],
    ]
    assert [bytes(pixel).hex() for pixel in pixels] == [
        "3288bdff",
        "d53e4fff",
        "7f7f7fff",
        "ffffbfff",
        "00000000",
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_tiles_render_every_raster_cell(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    opaque_cells = [
        (tile.tile_x * 256 + int(column), tile.tile_y * 256 + 255 - int(row))
        for tile in maps.choropleth_tiles(spark, data_dir).collect()
        for row, column in np.argwhere(_decode_png(tile.png)[:, :, 3])
    ]
    assert_same_rows(
        maps.choropleth_raster(spark, data_dir).select("cell_x", "cell_y"), opaque_cells
    )
