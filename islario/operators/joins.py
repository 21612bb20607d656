"""Skew-aware joins between fact tables, the register and map data.

Neither side is assumed to be small: Spark broadcasts a side only after checking its size, and otherwise shuffles.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import with_optimizer_barrier, quoted
from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import get_max_parallelism, task_rows

# Salt buckets are hash-partitioned, so they are sized to let several share a task.
_SALT_BUCKETS_PER_TASK = 8

# A key with at most this many rows is not worth salting, even if the rows are large.
_HEAVY_ROW_WEIGHT = 32


def _materialize_with_row_hash(df: DataFrame, keys: Sequence[str]) -> MaterializedTable:
    materialized = materialize(df.dropna(subset=list(keys)))
    return replace(materialized, frame=materialized.with_row_hash("_row"))


def _find_hot_keys(table: MaterializedTable, keys: list[str]) -> DataFrame | None:
    """Return the keys that exceed one salt bucket, with their bucket count in ``_shards``, or None if none do."""
    spark = table.frame.sparkSession
    rows_per_bucket = max(
        task_rows(spark),
        table.rows // (_SALT_BUCKETS_PER_TASK * get_max_parallelism(spark)),
    )
    if table.rows <= rows_per_bucket:
        return None
    bucket_counts = table.frame.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_shards")
    )
    hot_keys = materialize(bucket_counts.filter("_shards > 1"))
    # Safe to broadcast: each hot key fills a bucket, so there are at most a few per task at any table size.
    return F.broadcast(hot_keys.frame) if hot_keys.rows else None


def _salted_left_join(
    left: DataFrame, right: MaterializedTable, keys: list[str], bucketed: bool = False
) -> DataFrame:
    hot_keys = _find_hot_keys(right, keys)
    if hot_keys is None:
        return left.join(right.frame.drop("_row"), keys, "left")
    if not bucketed:
        return _join_hot_keys(left, right.frame, hot_keys, keys)
    unskewed, skewed = (
        [side.join(hot_keys, keys, how) for side in (left, right.frame)]
        for how in ("left_anti", "left_semi")
    )
    return (
        unskewed[0]
        .join(unskewed[1].drop("_row"), keys, "left")
        .unionByName(_join_hot_keys(*skewed, hot_keys, keys))
    )


def _join_hot_keys(
    left: DataFrame, right: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_row")
        )

    replicated_left = add_salt(left, "explode(sequence(0L, coalesce(_shards, 1) - 1))")
    salted_right = add_salt(right, "pmod(_row, coalesce(_shards, 1))")
    joined = replicated_left.join(
        salted_right.withColumnRenamed("_shards", "_met").hint("merge"),
        [*keys, "_salt"],
        "left",
    )
    # A hot key always has matches, so drop the spurious unmatched rows produced by empty salt buckets.
    return joined.filter("_shards IS NULL OR _met IS NOT NULL").drop(
        "_salt", "_met", "_shards"
    )


def left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], bucketed: bool = False
) -> DataFrame:
    """Left join with skew handling. Duplicate right keys multiply rows, and null keys never match.

    Adaptive query execution (AQE) only splits hot keys on the left side. This join also salts hot right keys across
    several tasks and replicates the matching left rows to each. If ``left`` is ``bucketed`` by the join keys, only
    those left rows are shuffled.
    """
    return _salted_left_join(
        left, _materialize_with_row_hash(right, on), list(on), bucketed
    )


def join_per_category(
    left: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    category_col: str,
    categories: Sequence[str],
) -> DataFrame:
    """Cross join ``left`` with ``categories``, then left join each pair to its facts.

    Equivalent to the union of one left join per category, but the facts are scanned once and left rows are
    expanded per category only after the shuffle.
    """
    all_categories = F.lit(list(categories))
    category = F.col(category_col)
    materialized = _materialize_with_row_hash(
        facts.filter(category.isin(*categories)), on
    )
    missing_categories = materialized.frame.groupBy(*on).agg(
        F.array_except(all_categories, F.collect_set(category)).alias("_absent")
    )
    placeholders = missing_categories.select(
        *on, F.explode("_absent").alias(category_col), F.lit(0).alias("_row")
    )
    padded = replace(
        materialized,
        frame=materialized.frame.unionByName(placeholders, allowMissingColumns=True),
    )
    joined = _salted_left_join(left, padded, list(on))
    return joined.withColumn(
        category_col,
        F.explode(
            F.when(category.isNull(), all_categories).otherwise(F.array(category))
        ),
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join large rows, such as map features, to a lookup that is unique on ``key``, salting hot keys by ``row_id``.

    AQE detects skew from compressed size, which misses repeated geometries because they compress so well. This
    join uses row counts instead.
    """
    metrics = {"total": F.sum("count"), "most": F.max("count")}
    key_counts = materialize(
        df.filter(F.isnotnull(key)).groupBy(key).count(), **metrics
    )
    rows_per_bucket = max(
        (key_counts.metrics["total"] or 0)
        // (_SALT_BUCKETS_PER_TASK * get_max_parallelism(df.sparkSession)),
        _HEAVY_ROW_WEIGHT,
    )
    if (key_counts.metrics["most"] or 0) > rows_per_bucket:
        # Safe to broadcast: each hot key fills a bucket, so there are at most a few per task.
        hot_keys = F.broadcast(
            key_counts.frame.selectExpr(
                key, f"ceil(count / {rows_per_bucket}) AS _shards"
            ).filter("_shards > 1")
        )
        df, lookup = (
            side.join(hot_keys, key, "left").fillna(1, "_shards")
            for side in (df, lookup)
        )
    else:
        df, lookup = (side.withColumn("_shards", F.lit(1)) for side in (df, lookup))
    salted = df.withColumn(
        "_salt",
        F.expr(f"IF({key} IS NULL, {row_id}, pmod(xxhash64({row_id}), _shards))"),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.expr("explode(sequence(0L, _shards - 1))")
    )
    return (
        salted.drop("_shards")
        .join(replicated_lookup.drop("_shards"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a table that was just aggregated on the join keys.

    AQE only splits a hot key if both sides come directly from a shuffle. Without the optimizer barrier, Spark
    would reuse the aggregation's partitioning for the join.
    """
    with_barrier = aggregated.select(
        with_optimizer_barrier(*on),
        *(name for name in aggregated.columns if name not in on),
    )
    return df.join(with_barrier, list(on), how)


def filter_by_dimension(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, condition: Column
) -> DataFrame:
    """Semi-join the facts to the dimension rows that satisfy ``condition``. Fact rows are never duplicated."""
    matching_keys = (
        dim.filter(condition).select(F.col(dim_key).alias(fact_key)).distinct()
    )
    return join_aggregate(fact, matching_keys, [fact_key], "left_semi").select(
        *map(quoted, fact.columns)
    )
