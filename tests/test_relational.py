"""Tests for filters, joins, aggregates and ordering, using Python reference implementations and invariants."""

import random
import statistics
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from islario.operators import aggregates, filters, joins, ordering, reshape
from islario.operators.history import build_version_history
from islario.operators.windows import OrderedWindow, is_evenly_distributed
from islario.runtime.scratch import materialize
from tests.builders import table
from tests.support import assert_same_rows, collect_rows

NAN = float("nan")
keyed_counts = st.lists(
    st.tuples(st.sampled_from(["a", "b", "Á", None]), st.none() | st.integers(-5, 50)),
    max_size=30,
)


def test_rename_columns_is_simultaneous_and_ignores_missing_columns(spark):
    df = table(spark, [(1, 2, 3)], "a int, b int, `MEDIDAS#es` int")
    assert reshape.rename_columns(
        df, {"a": "b", "b": "a", "MEDIDAS#es": "año", "x": "y"}
    ).columns == ["b", "a", "año"]


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = table(spark, [(1, "x")], "a int, b string")
    second_df = table(spark, [(2.5, 2)], "c double, a int")
    assert_same_rows(
        reshape.union_all([first_df, second_df, first_df]),
        [(1, "x", None), (2, None, 2.5), (1, "x", None)],
    )


@given(before=keyed_counts, after=keyed_counts)
def test_count_differences_includes_duplicate_rows(spark, before, after):
    counts_df = reshape.count_differences(
        *(table(spark, rows, "k string, v long") for rows in (before, after))
    )
    added = Counter(after) - Counter(before)
    removed = Counter(before) - Counter(after)
    assert collect_rows(counts_df) == [
        (len(before), len(after), added.total(), removed.total())
    ]


def test_negated_filters_keep_nulls(spark):
    df = table(spark, [("ES70",), ("35001",), (None,)], "code string")
    assert_same_rows(filters.filter_not_in(df, "code", ["ES70"]), [("35001",), (None,)])
    assert_same_rows(filters.drop_prefix(df, "code", "ES"), [("35001",), (None,)])


def test_prefix_filter_applies_only_if_the_column_exists(spark):
    df = table(spark, [(35.0,), (38.0,), (None,)], "province double")
    assert collect_rows(filters.filter_prefix_if_present(df, "province", "35")) == [
        (35.0,)
    ]
    assert filters.filter_prefix_if_present(df, "other", "35").count() == 3


def test_filter_year_is_half_open(spark):
    timestamps = [
        datetime(2022, 12, 31, 23),
        datetime(2023, 1, 1),
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
    ]
    df = table(
        spark, [(timestamp,) for timestamp in [*timestamps, None]], "at timestamp_ntz"
    )
    assert_same_rows(
        filters.filter_year(df, "at", 2023), [(timestamps[1],), (timestamps[2],)]
    )


def _make_skewed_join_inputs(spark):
    rng = random.Random(0)
    left_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (5, "e"), (None, "f")]
    right_rows = (
        [(1, "x", 1.0)] * 60
        + [(1, "y", float(rng.randint(0, 9))) for _ in range(30)]
        + [(5, "x", 2.0)] * 8
    )
    right_rows += [(2, "y", None), (2, "stray", 3.0), (4, "x", 4.0), (None, "x", 5.0)]
    return table(spark, left_rows, "k long, name string"), table(
        spark, right_rows, "k long, kind string, v double"
    )


def test_left_join_handles_skewed_right_side(spark, either_task_size):
    left_df, right_df = _make_skewed_join_inputs(spark)
    assert_same_rows(
        joins.left_join(left_df, right_df, ["k"]), left_df.join(right_df, "k", "left")
    )


def test_join_per_category_equals_one_left_join_per_category(spark, either_task_size):
    left_df, facts_df = _make_skewed_join_inputs(spark)
    categories = ["x", "y", "without facts"]
    expected_df = reshape.union_all(
        left_df.join(
            facts_df.filter(F.col("kind") == category), "k", "left"
        ).withColumn("kind", F.lit(category))
        for category in categories
    )
    assert_same_rows(
        joins.join_per_category(left_df, facts_df, ["k"], "kind", categories),
        expected_df,
    )


@given(facts=keyed_counts, dimension=keyed_counts)
def test_filter_by_dimension_does_not_duplicate_rows(spark, facts, dimension):
    input_dfs = table(spark, facts, "k string, v long"), table(
        spark, dimension, "k string, v long"
    )
    matching_keys = {key for key, value in dimension if key and (value or 0) > 10}
    filtered_df = joins.filter_by_dimension(*input_dfs, "k", "k", F.col("v") > 10)
    assert_same_rows(filtered_df, [row for row in facts if row[0] in matching_keys])


def test_group_sum_skips_missing_keys_and_values(spark):
    df = table(
        spark, [("a", 1.5), ("a", NAN), ("b", None), (None, 9.0)], "k string, v double"
    )
    assert_same_rows(aggregates.group_sum(df, ["k"], "v"), [("a", 1.5), ("b", 0.0)])


def test_group_sum_keeps_large_integers_exact(spark):
    df = table(spark, [("a", 2**60), ("a", 1)], "k string, v long")
    assert collect_rows(aggregates.group_sum(df, ["k"], "v")) == [("a", 2**60 + 1)]


@pytest.mark.parametrize("small_groups", [False, True])
@given(rows=keyed_counts)
def test_percent_of_group(spark, small_groups, rows):
    rows = [*rows, ("zero", 4), ("zero", -4)]
    totals = {key: sum(v or 0 for k, v in rows if k == key) for key, _ in rows}
    expected = [
        (k, v, totals[k], v / totals[k] * 100 if totals[k] and v is not None else None)
        for k, v in rows
    ]
    df = table(spark, rows, "k string, v long").repartition(3)
    assert_same_rows(
        aggregates.with_group_percent(df, ["k"], "v", "share", "total", small_groups),
        expected,
    )


def test_latest_per_key_and_top_n_per_group(spark):
    df = table(
        spark,
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 3), ("a", None, 99), ("b", 1, 0)],
        "k string, at int, v int",
    )
    assert_same_rows(
        aggregates.latest_per_key(df, ["k"], ["at", "v"]), [("a", 2, 3), ("b", 1, 0)]
    )
    top_df = aggregates.top_n_per_group(df, ["k"], [F.desc("v")], 2, "place").drop("at")
    assert_same_rows(top_df, [("a", 99, 1), ("a", 9, 2), ("b", 0, 1)])


def test_exact_medians_and_quantile_classes(spark, either_task_size):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.randint(0, 60)) for _ in range(200)],
        "odd": [1.0, 5.0, 2.0],
        "even": [4.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = table(spark, [*rows, ("odd", None)], "k string, v double")

    medians_df = (
        aggregates.value_distribution(df, ["k"], "v")
        .groupBy("k")
        .agg(aggregates.distribution_median("v"))
    )
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )

    expected = [
        (k, v, 1 + 5 * sum(other < v for other in groups[k]) // len(groups[k]))
        for k, v in rows
    ]
    assert_same_rows(
        aggregates.assign_quantile_classes(df, ["k"], "v", 5, "class"),
        [*expected, ("odd", None, None)],
    )


def test_sequential_ids_are_contiguous_with_duplicate_rows(spark, either_task_size):
    values = [None] + [5] * 50 + list(range(20))
    ids_df = ordering.sequential_id(
        table(spark, [(value,) for value in values], "v int"), ["v"], "id"
    )
    assert_same_rows(
        ids_df,
        [
            (value, str(index))
            for index, value in enumerate([None, *sorted(values[1:])])
        ],
    )


@pytest.mark.parametrize("stored", [False, True])
def test_labels_rank_by_code_point(spark, either_task_size, stored):
    sorted_labels = [
        "Tinajo",
        "Tías",
        "Z",
        "a",
        "nan",
        "Á",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{VOLCANO}",
    ]
    df = table(
        spark, [(label,) for label in [*sorted_labels, "Z", None]], "label string"
    )
    ranks = {label: rank for rank, label in enumerate(reversed(sorted_labels))}
    ranked_df = ordering.ordered_category(
        materialize(df) if stored else df, "label", "rank"
    )
    assert_same_rows(ranked_df, [*ranks.items(), ("Z", ranks["Z"]), (None, None)])
    assert collect_rows(
        ordering.sort_labels(ordering.distinct_values(df, "label"), "label")
    ) == [(label,) for label in ranks]


def test_blockwise_window_matches_standard_window(spark, small_tasks):
    rng = random.Random(4)
    keys = ["hot"] * 90 + [None] * 25 + list("abcdefgh")
    rows = [
        (key, index, *(rng.choice([None, 1, 2, -3]) for _ in range(3)))
        for index, key in enumerate(keys)
    ]
    df = table(spark, rows, "k string, at int, total long, before int, after int")
    window = OrderedWindow(
        ["k"],
        [F.desc("at")],
        totals=["total"],
        previous=["before"],
        following=["after"],
    )
    assert not is_evenly_distributed(df, ["k"]) and is_evenly_distributed(df, ["at"])
    assert_same_rows(window.apply_in_blocks(materialize(df)), window.apply(df))


def test_builds_version_history_from_skewed_change_log(spark, either_task_size):
    change_log = [
        ("hot", timestamp, float(timestamp // 3 % 2)) for timestamp in range(90)
    ] + [("calm", 1, 5.0), ("calm", 1, 7.0), ("calm", 2, 7.0)]
    expected = [
        ("hot", n + 1, float(n % 2), 3 * n, 3 * n + 3 if n < 29 else None)
        for n in range(30)
    ]
    versions_df = build_version_history(
        table(spark, change_log, "k string, at int, v double"), ["k"], "at", "v"
    )
    assert_same_rows(versions_df, [*expected, ("calm", 1, 7.0, 1, None)])


def test_row_numbers_follow_write_order_when_scan_reads_largest_files_first(spark):
    source_df = spark.range(0, 400, 1, 20).selectExpr(
        "id", "sequence(0, id) AS `a.b`", "7 AS _metadata", "7 AS at"
    )
    scan_df = materialize(source_df).frame
    assert [row.id for row in scan_df.collect()] != list(range(400))
    for df, step in ((scan_df, 1), (source_df, 1), (scan_df.filter("id % 3 = 0"), 3)):
        numbered_df = ordering.number_rows_in_file_order(df, "at")
        assert numbered_df.columns == source_df.columns
        assert_same_rows(
            numbered_df.select("at", "id"), list(enumerate(range(0, 400, step)))
        )
