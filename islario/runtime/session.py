"""Spark session defaults and task sizing helpers shared by the operators."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.islario.task.rows"
DEFAULT_TASK_ROWS = 50_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_thread_counts: Counter[SparkSession] = Counter()
_cleanup_lock = Lock()

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and caller settings take precedence over these defaults.
_DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deliveries consist of many small files, and 1 MB of table data already holds enough rows for one task.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state is as large as the result, so keep it off-heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also run in any other session and in any time zone."""
    builder = SparkSession.builder.appName("islario").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        set_default_conf(spark, key, value)
    return spark


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config unless the user has already set it. Intended for settings with no per-call option."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in this block finishes, instead of waiting for garbage collection.

    Blocks in different threads may overlap. A value set by the user is preserved.
    """
    with _cleanup_lock:
        owns_setting = (
            _cleanup_thread_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        _cleanup_thread_counts[spark] += owns_setting
        set_default_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_thread_counts[spark] -= owns_setting
            if owns_setting and not _cleanup_thread_counts[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows an operator assigns to one task as a unit. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the maximum useful number of tasks for one stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition rows that are expensive to decode across all cores if the scan has fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # The Python inputFiles() makes one JVM call per file name, and only the count is needed here.
    return (
        df.repartition(num_cores, unique_key)
        if len(df._jdf.inputFiles()) < num_cores
        else df
    )


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    struct_type = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising the first error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
