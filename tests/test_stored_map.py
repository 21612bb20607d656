"""Tests that editions built on a cached map match uncached output without parsing or shuffling geometry."""

import re

import pytest
from pyspark.sql import functions as F

from islario.domain import analyses
from islario.operators import ordering
from islario.plans import editions, report
from islario.runtime.location import Location
from islario.runtime.scratch import materialize
from islario.runtime.session import TASK_ROWS_SETTING
from islario.sinks.map_store import stored_map
from islario.sources.tables import read_boundaries, read_observations
from islario.spatial.shapes import numbered_parts, with_polygons
from tests import awkward
from tests.builders import box, feature_collection, features, polygon
from tests.support import (
    assert_same_rows,
    get_query_plan,
    session_with_conf,
    count_geometry_shuffles,
)


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled, to simulate tables too large to broadcast."""
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": "false",
        "maxMetadataStringLength": 10_000,
    }
    return session_with_conf(spark, settings | {"shuffle.partitions": 23})


def test_second_edition_does_not_parse_or_shuffle_geometry(
    unaided, awkward_dir, tmp_path, monkeypatch
):
    editions.load_cached_boundaries(awkward_dir, Location(unaided, tmp_path))
    ordering_plans = []
    monkeypatch.setattr(editions, "read_table", None)
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: ordering_plans.append(get_query_plan(df)) or materialize(df),
    )
    cached_map = editions.load_cached_boundaries(
        awkward_dir, Location(unaided, tmp_path)
    )
    vertices = analyses.choropleth(
        read_observations(unaided, awkward_dir), cached_map, 2022
    )
    plan = get_query_plan(vertices)
    assert (
        count_geometry_shuffles(vertices) == 0
        and "Bucketed: true" in plan
        and "from_json" not in plan
    )
    assert re.findall("ReadSchema: (.*)", *ordering_plans) == [
        "struct<feature_id:bigint,codigo:bigint,piece_count:int>"
    ]


def test_cached_map_matches_source_parts_and_polygons(spark, awkward_dir, tmp_path):
    maps = editions.load_cached_boundaries(
        awkward_dir, Location(spark, tmp_path)
    ), read_boundaries(spark, awkward_dir)
    assert_same_rows(*map(numbered_parts, maps))
    assert_same_rows(*(with_polygons(df).filter("size(polygons) > 0") for df in maps))


def test_only_outlines_with_skewed_join_keys_are_shuffled(unaided, tmp_path):
    squares = features(unaided, *(polygon(box(x, 0)) for x in range(5)))
    cached_map = stored_map(Location(unaided, tmp_path), "squares", lambda: squares)
    unaided.conf.set(TASK_ROWS_SETTING, "7")
    values = unaided.range(3001).selectExpr(
        "id DIV 3000 + 1 AS codigo", "'a' AS categoria", "double(id) AS valor"
    )
    joined_df = analyses.join_outlines_with_values(cached_map, values, ["a"])
    counts = joined_df.groupBy("poly_id").agg(F.count("valor"))
    assert_same_rows(counts, [("0", 3000), ("1", 1), ("2", 0), ("3", 0), ("4", 0)])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 900
    )
    unsalted_plan = (
        get_query_plan(joined_df).partition("Union")[2].partition("_salt")[0]
    )
    assert count_geometry_shuffles(joined_df) == 1 and "Bucketed: true" in unsalted_plan


def test_report_reparses_boundary_files_only_when_changed(spark, tmp_path):
    raw_dir = awkward.write_raw_files(tmp_path / "raw")
    output = Location(spark, tmp_path / "out")
    published_df = report.report_full_run(spark, raw_dir, output, keep_map=True)
    assert ("income_choropleth", 65, 15, 287.5) in published_df.collect()
    files = Location(spark, raw_dir / "boundary_files")
    versions = output / "stored_delivered_map" / "versions"
    assert editions.load_cached_geojson(
        files, output
    ).count() == 3 and versions.numbered_children() == [1]
    (raw_dir / "boundary_files/file_id=4/año 2024+1.dat").write_text(
        feature_collection(({}, None))
    )
    assert editions.load_cached_geojson(
        files, output
    ).count() == 4 and versions.numbered_children() == [1, 2]
