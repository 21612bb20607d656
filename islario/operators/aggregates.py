"""Sums, percentages and order statistics per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from islario.functions.columns import ColumnOrName
from islario.functions.numbers import nan_to_null, percent, sum_or_zero
from islario.operators.joins import join_aggregate
from islario.operators.ordering import running_totals
from islario.runtime.scratch import materialize


def _to_summable(df: DataFrame, value: str) -> Column:
    """Replace NaN with null so it does not propagate to sums. Skip integers, which would lose precision as doubles."""
    return (
        nan_to_null(value)
        if isinstance(df.schema[value].dataType, FloatType | DoubleType)
        else F.col(value)
    )


def group_sum(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum ``value`` per key. Rows with a missing key are dropped, and a group without values sums to 0."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(sum_or_zero(_to_summable(df, value)).alias(value))
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value: str, out: str, small_groups: bool = False
) -> DataFrame:
    """Add the sum of ``value`` over each row's group as column ``out``.

    Totals are aggregated and joined back, so groups can be of any size. Pass ``small_groups`` when ``df``
    is already aggregated to one row per group and category, to use a window that needs only one shuffle.
    """
    if small_groups:
        total = F.sum(_to_summable(df, value)).over(Window.partitionBy(*keys))
        return df.withColumn(out, F.coalesce(total, F.lit(0)))
    keyed_df = df.withColumn("_group", F.struct(*keys))
    totals = keyed_df.groupBy("_group").agg(
        sum_or_zero(_to_summable(df, value)).alias(out)
    )
    return join_aggregate(keyed_df, totals, ["_group"]).drop("_group")


def with_group_percent(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    total: str | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add each row's percentage of its group total, null if that is 0. Pass a ``total`` column name to keep the sum."""
    with_totals = with_group_total(df, keys, value, total or "_total", small_groups)
    return with_totals.withColumn(
        out, percent(_to_summable(df, value), total or "_total")
    ).drop("_total")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``precedence``, then by the other columns; nulls rank lowest.

    This uses an aggregate, so rows are reduced map-side before the shuffle, even for skewed keys.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *precedence)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *other_cols)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    out: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(out, row_number).filter(F.col(out) <= count)


def value_distribution(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact distribution of ``value`` per group, from which any order statistic can be aggregated.

    Returns one row per group and distinct value, with its frequency (``copies``), the number of values strictly
    ``below`` it and the ``group_size``. Unlike ``percentile``, this never collects a whole group in one task.
    """
    value_counts = (
        df.dropna(subset=[*keys, value])
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )
    ranked = running_totals(value_counts, [value], {"below": F.col("copies")}, keys)
    return join_aggregate(
        ranked, ranked.groupBy(*keys).agg(F.sum("copies").alias("group_size")), keys
    )


def distribution_median(value: str) -> Column:
    """Aggregate a ``value_distribution`` to its median: the mean of the one or two middle values."""

    def value_at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"below <= {rank}"), F.col(value)))

    return (value_at("(group_size - 1) div 2") + value_at("group_size div 2")) / 2


def assign_quantile_classes(
    df: DataFrame, keys: Sequence[str], value: str, classes: int, out: str
) -> DataFrame:
    """Bin each group's values into equal-frequency classes, numbered from 1; equal values share a class.

    Rows are joined to their group's class boundaries. The boundaries are materialized first, so that Spark knows
    their size and can broadcast them if they are small.
    """
    classified = value_distribution(df, keys, value).withColumn(
        "_class", F.expr(f"{classes} * below div group_size")
    )
    lower_bounds = [
        F.min(F.when(F.col("_class") >= class_idx, F.col(value)))
        for class_idx in range(classes)
    ]
    bounds_df = materialize(
        classified.groupBy(*keys).agg(F.array(*lower_bounds).alias("_limits"))
    ).frame
    class_number = F.size(F.filter("_limits", lambda bound: F.col(value) >= bound))
    return df.join(bounds_df, list(keys), "left").select(
        *df.columns, F.when(class_number > 0, class_number).alias(out)
    )
