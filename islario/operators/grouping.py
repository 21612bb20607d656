"""Aggregation on high-cardinality keys, where there are about as many groups as rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.runtime.session import get_max_parallelism, task_rows

# A task's hash table comfortably holds this multiple of ``task_rows``.
_UNITS_PER_TASK = 8
# Above this many partitions, Spark buffers each task's entire shuffle output in memory before writing it.
_BYPASS_MERGE_THRESHOLD = 200
_SAMPLES_PER_TASK = 64


def _choose_partition_keys(
    sample_df: DataFrame, keys: Sequence[str]
) -> tuple[Sequence[str], Column | None]:
    """Return the shortest key prefix with no more skew than the full key, and a predicate for its hot keys, if any.

    With fewer keys, adjacent rows stay together and the shuffle compresses better.
    """
    prefixes = [keys[:length] for length in range(1, len(keys) + 1)]
    hashes = sample_df.select(
        F.posexplode(F.array(*(F.xxhash64(*prefix) for prefix in prefixes))).alias(
            "at", "hashed"
        )
    )
    hot_key_counts = [{} for _ in prefixes]
    # Each hot key fills over half a task, so at most two per task are collected for each prefix.
    for prefix_idx, key_hash, count in (
        hashes.groupBy("at", "hashed")
        .count()
        .filter(f"2 * count > {_SAMPLES_PER_TASK}")
        .collect()
    ):
        hot_key_counts[prefix_idx][key_hash] = count
    prefix, hot_hashes = min(
        zip(prefixes, hot_key_counts, strict=True),
        key=lambda candidate: sum(candidate[1].values()),
    )
    return prefix, F.xxhash64(*prefix).isin(*hot_hashes) if hot_hashes else None


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``agg_func(df)`` for an aggregation that never combines rows with different ``keys``.

    By default, Spark partially aggregates each input split in a hash table that is many times the split's size if
    few rows share a key. To avoid this, the rows are counted and repartitioned by key first. Only hot keys, which would
    fill much of a task, are aggregated map-side. They are detected by sampling, which does not affect the result.
    """
    spark, row_count = df.sparkSession, df.count()
    required_partitions = math.ceil(row_count / (_UNITS_PER_TASK * task_rows(spark)))
    if required_partitions < 2 or not keys:
        return agg_func(df)
    num_partitions = min(
        max(required_partitions, spark.sparkContext.defaultParallelism),
        max(get_max_parallelism(spark), _BYPASS_MERGE_THRESHOLD),
    )
    partition_keys, is_hot = _choose_partition_keys(
        df.sample(min(_SAMPLES_PER_TASK * num_partitions / row_count, 1.0), seed=0),
        keys,
    )
    if is_hot is None:
        return agg_func(df.repartition(num_partitions, *partition_keys))
    return agg_func(
        df.filter(~is_hot).repartition(num_partitions, *partition_keys)
    ).union(agg_func(df.filter(is_hot)))
