"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from islario.runtime.location import Location, UniqueFolder
from islario.runtime.session import shuffles_released, task_rows

_active_workspace: ContextVar[Location | None] = ContextVar("workspace", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return Location(spark, configured_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="islario-"))
    return Location(spark, sc.getCheckpointDir())


@cache
def _get_session_scratch_dir(spark: SparkSession) -> Location:
    folder = get_checkpoint_dir(spark) / f"islario-scratch-{uuid.uuid4().hex}"
    folder.create_folder(temporary=True)
    return folder


def new_scratch_folder(spark: SparkSession) -> UniqueFolder:
    """Return a unique scratch path, scoped to the active ``workspace`` or, if there is none, to the application."""
    return UniqueFolder(_active_workspace.get() or _get_session_scratch_dir(spark))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate tables on exit, even on failure. Unrelated threads are not affected.

    A job's result reads from these tables, so it must be written to durable storage inside the block.
    """
    folder = new_scratch_folder(spark)
    token = _active_workspace.set(folder)
    try:
        yield
    finally:
        _active_workspace.reset(token)
        folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    folder: UniqueFolder

    def release(self) -> None:
        """Delete the table's files before the application exits. No plan that reads it may run afterwards."""
        self.folder.remove()

    @property
    def fits_one_task(self) -> bool:
        """Whether the row count is within the session's ``task_rows`` limit."""
        return self.rows <= task_rows(self.frame.sparkSession)

    def as_one_block(self) -> DataFrame:
        """Coalesce a table that ``fits_one_task`` into one ``_block``, which a window can sort without a shuffle."""
        if not self.fits_one_task:
            raise ValueError(f"{self.rows} rows are too many for one task")
        return self.frame.coalesce(1).withColumn("_block", F.spark_partition_id())

    def with_row_hash(self, output_col: str) -> DataFrame:
        """Add a hash that distinguishes duplicate rows and, unlike a random value, is stable across task retries."""
        return self.frame.withColumn(
            output_col, F.expr("xxhash64(_metadata.file_name, _metadata.row_index)")
        )


def materialize(
    df: DataFrame, within: Location | None = None, **metrics: Column
) -> MaterializedTable:
    """Write ``df`` to a new Parquet directory under ``within`` (scratch space by default) and read it back.

    This truncates the lineage, frees its shuffle files and gives the planner the table's actual size. The row count
    and any aggregate ``metrics`` are collected during the write, so size checks need no extra pass.
    """
    spark = df.sparkSession
    folder = UniqueFolder(within) if within else new_scratch_folder(spark)
    observation = Observation()
    metric_exprs = [column.alias(name) for name, column in metrics.items()]
    with shuffles_released(spark):
        df.observe(
            observation, F.expr("count(1) AS _rows"), *metric_exprs
        ).write.parquet(str(folder))
    observed = dict(observation.get)
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(str(folder)),
        observed.pop("_rows"),
        observed,
        folder,
    )
