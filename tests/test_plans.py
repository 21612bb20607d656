"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from islario.domain import analyses
from islario.domain.records import boundary_records, income_records
from islario.operators.aggregates import with_group_total
from islario.operators.joins import join_lookup
from islario.plans import audits, boundaries, education, income, layouts, maps
from islario.runtime.session import TASK_ROWS_SETTING
from islario.sources.deliveries import read_delivery
from islario.sources.tables import read_boundaries, read_education, read_observations
from tests.builders import box, features, polygon, write_table
from tests.support import get_query_plan, session_with_conf, count_geometry_shuffles

_NO_BROADCAST_OR_AQE_CONF = {
    "autoBroadcastJoinThreshold": -1,
    "adaptive.enabled": "false",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "job",
    [
        layouts.choropleth_paths,
        layouts.choropleth_fill_scale,
        audits.territory_name_matches,
        audits.income_delivery_changes,
        income.income_series_gap_fill,
        education.income_education_correlation,
        boundaries.municipality_neighbours,
        maps.choropleth_year_frames,
        maps.choropleth_raster,
    ],
)
def test_no_python_workers_and_no_cross_joins(spark, tiny_dir, job):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_query_plan(job(spark, tiny_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    trend_plan = get_query_plan(
        analyses.measure_trend(read_observations(spark, tiny_dir))
    )
    assert (
        "EqualTo(territorio_es,Canarias)" in trend_plan
        and "nota" not in trend_plan
        and "Exchange" not in trend_plan
    )
    census_plan = get_query_plan(
        analyses.prepare_category_rows(read_education(spark, tiny_dir))
    )
    assert (
        "StringStartsWith(periodo,2023)" in census_plan
        and "StringStartsWith(codigo_provincia,35)" in census_plan
    )


def test_choropleth_explodes_vertices_after_last_shuffle(spark, tiny_dir):
    plan = get_query_plan(
        analyses.choropleth(
            read_observations(spark, tiny_dir), read_boundaries(spark, tiny_dir)
        )
    )
    assert plan.index("posexplode(outline") < plan.index("Exchange")


def test_geometry_is_shuffled_once_and_never_for_fill_scale(spark, tiny_dir):
    session = session_with_conf(
        spark,
        _NO_BROADCAST_OR_AQE_CONF
        | {"shuffle.partitions": spark.sparkContext.defaultParallelism},
    )
    vertices_df = analyses.choropleth(
        read_observations(session, tiny_dir), read_boundaries(session, tiny_dir)
    )
    assert count_geometry_shuffles(vertices_df) == 1
    assert count_geometry_shuffles(layouts.choropleth_paths(session, tiny_dir)) == 1
    assert (
        count_geometry_shuffles(layouts.choropleth_fill_scale(session, tiny_dir)) == 0
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_outline_join_spreads_hot_key_across_partitions(spark):
    session = session_with_conf(spark, _NO_BROADCAST_OR_AQE_CONF)
    session.conf.set(TASK_ROWS_SETTING, "7")
    values_df = session.range(3000).selectExpr(
        "1L AS codigo", "'a' AS categoria", "double(id) AS valor"
    )
    joined_df = analyses.join_outlines_with_values(
        features(session, polygon(box(0, 0)), polygon(box(1, 0))), values_df, ["a"]
    )
    assert joined_df.count() == 3001 and largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize(("how", "count"), [("inner", 2000), ("left", 3000)])
def test_lookup_join_spreads_hot_key_across_partitions(spark, how, count):
    session = session_with_conf(spark, _NO_BROADCAST_OR_AQE_CONF)
    features_df = session.range(3000).selectExpr(
        "id AS feature_id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS codigo"
    )
    joined_df = join_lookup(
        features_df,
        session.range(3000).selectExpr("id AS codigo", "id AS v"),
        "codigo",
        "feature_id",
        how,
    )
    assert (
        joined_df.where("v <=> codigo").count() == joined_df.count() == count
        and largest_task_share(joined_df) < 0.25
    )


def test_filters_do_not_duplicate_parse_expressions(spark, tiny_dir):
    for parse, delivery, sql_function, predicate in (
        (
            income_records,
            "income_files",
            "regexp_extract_all",
            "obs_value > 0 AND medidas_es = 'Pensiones'",
        ),
        (boundary_records, "boundary_files", "from_json", "codigo > 0"),
    ):
        records_df = parse(read_delivery(spark, tiny_dir, delivery))
        assert (
            get_query_plan(records_df.where(f"reason IS NULL AND {predicate}")).count(
                sql_function
            )
            == get_query_plan(records_df).count(sql_function)
            > 0
        )


def test_geometries_are_decoded_once(spark, tiny_dir):
    assert (
        get_query_plan(boundaries.boundary_area_centroid(spark, tiny_dir)).count(
            "from_json"
        )
        == 1
    )
    assert (
        get_query_plan(boundaries.boundary_ring_check(spark, tiny_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_group_total_uses_aqe_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS k", "id AS v"
    )
    totals_df = with_group_total(skewed_df, ["k"], "v", "total").selectExpr(
        "sum(total - v)"
    )
    totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df)


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(income.island_top_municipalities(spark, tiny_dir)),
    )


def test_collisions_are_counted_in_tasks_of_bounded_size(spark, tmp_path, small_tasks):
    # Synthetic observations, two per join key.
    rows = [
        ("Alta", str(index // 2), 2023, "Pensiones", float(index), None, 1, None)
        for index in range(5600)
    ]
    write_table(tmp_path / "income_observations.parquet", "income_observations", rows)
    collisions_df = audits.income_join_key_collisions(spark, tmp_path)
    assert re.findall(
        r"hashpartitioning\(.*, (\d+)\)", plan := get_query_plan(collisions_df)
    ) == ["100"]
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")
    assert (
        collisions_df.where(
            "row_count = 2 AND code_forms = 1 AND cause = 'values'"
        ).count()
        == 2800
    )
