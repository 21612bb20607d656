"""High-cardinality aggregations scale their partition count with the row count. All data is synthetic."""

import re

from islario.operators.grouping import aggregate_by_key
from islario.operators.reshape import count_differences
from tests.builders import table
from tests.support import get_query_plan, collect_rows


def test_count_differences_scales_partitions_with_row_count(spark, small_tasks):
    for num_rows, num_partitions in ((2800, 100), (5600, 200)):
        counts = count_differences(spark.range(num_rows), spark.range(5, num_rows + 5))
        assert re.findall(
            r"hashpartitioning\(.*, (\d+)\)", plan := get_query_plan(counts)
        ) == [str(num_partitions)]
        assert plan.rindex("Aggregate") < plan.rindex("Exchange")
        assert collect_rows(counts) == [(num_rows, num_rows, 5, 5)]


def test_count_differences_matches_signed_zeros_nans_and_nulls(spark, small_tasks):
    before, after = (
        [(k, v) for k in range(50) for v in (zero, float("nan"), None)]
        for zero in (0.0, -0.0)
    )
    tables = (
        table(spark, rows, "k long, v double")
        for rows in (before + [(None, None)] * 200, after + [(1, 0.0)])
    )
    assert collect_rows(count_differences(*tables)) == [(350, 151, 1, 200)]


def test_skewed_key_is_partially_aggregated_before_shuffle(spark, small_tasks):
    df = spark.range(2000).selectExpr("IF(id % 2 = 0, NULL, id) AS k")
    counts = aggregate_by_key(df, ["k"], lambda input_df: input_df.groupBy("k").count())
    plan = get_query_plan(counts)
    assert plan.rindex("Aggregate") > plan.rindex("Exchange")
    assert sorted(collect_rows(counts), key=str) == sorted(
        [(None, 1000), *((k, 1) for k in range(1, 2000, 2))], key=str
    )
