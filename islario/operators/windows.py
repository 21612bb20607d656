"""Ordered window functions that handle heavily skewed groups.

Spark processes each window partition in a single task. ``apply_in_blocks`` instead range-partitions the ordered rows
into equal-sized blocks, evaluates the window within each, and carries a small amount of state across block boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName
from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import get_max_parallelism, task_rows


def is_evenly_distributed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a shuffle on ``keys`` would be free of significant skew. The check only shuffles counts."""
    spark = df.sparkSession
    num_partitions = get_max_parallelism(spark)
    partition_sizes = df.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions))).count()
    max_partition_rows, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    return not total_rows or max_partition_rows <= max(
        task_rows(spark), 2 * total_rows / num_partitions
    )


@dataclass(frozen=True)
class OrderedWindow:
    """A window specification, plus the columns to overwrite with window function results.

    Columns in ``totals`` are replaced by their sum over the preceding rows (0 for the first row). Columns in
    ``previous`` and ``following`` are replaced by their lag and lead respectively (null at the group boundary).
    """

    partition_by: Sequence[str]
    order_by: Sequence[ColumnOrName]
    totals: Sequence[str] = ()
    previous: Sequence[str] = ()
    following: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply Spark's built-in window functions. Each group must fit in a single task."""
        return df.withColumns(self._columns())

    def apply_in_blocks(self, table: MaterializedTable) -> DataFrame:
        """Compute the same result as ``apply`` for groups of any size, including groups of identical rows."""
        spark = table.frame.sparkSession
        num_blocks = min(
            math.ceil(max(table.rows, 1) / task_rows(spark)), get_max_parallelism(spark)
        )
        sort_keys = [*self.partition_by, *self.order_by, "_row"]
        range_partitioned = (
            table.with_row_hash("_row")
            .repartitionByRange(num_blocks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        # Range bounds are sampled, so materialize the row positions before two branches of the plan depend on them.
        position_cols = {
            "_block": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
        blocks = materialize(range_partitioned.withColumns(position_cols)).frame
        blocks = blocks.withColumn("_group", F.struct(F.lit(0), *self.partition_by))

        local_cols = replace(
            self, partition_by=["_block", "_group"], order_by=["_row"]
        )._columns()
        block_window = Window.partitionBy("_block", "_group").orderBy("_row")
        carry = F.col("_carried")
        result_cols = {
            name: local_cols[name] + F.zeroifnull(carry[name]) for name in self.totals
        }
        for names, offset_fn in ((self.previous, F.lag), (self.following, F.lead)):
            at_boundary = offset_fn("_row").over(block_window).isNull()
            result_cols |= {
                name: F.when(at_boundary, carry[name]).otherwise(local_cols[name])
                for name in names
            }
        joined = blocks.join(self._carried(blocks), ["_block", "_group"], "left")
        return (
            joined.repartitionById(num_blocks, "_block")
            .withColumns(result_cols)
            .select(*table.frame.columns)
        )

    def _columns(self) -> dict[str, Column]:
        window = Window.partitionBy(*self.partition_by).orderBy(*self.order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{
                name: F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
                for name in self.totals
            },
            **{name: F.lag(name).over(window) for name in self.previous},
            **{name: F.lead(name).over(window) for name in self.following},
        }

    def _carried(self, blocks: DataFrame) -> DataFrame:
        """Compute each block's carry-over from its group's other blocks by applying the window to block summaries."""
        summaries = blocks.groupBy("_block", "_group").agg(
            *(F.sum(name).alias(name) for name in self.totals),
            *(F.max_by(name, "_row").alias(name) for name in self.previous),
            *(F.min_by(name, "_row").alias(name) for name in self.following),
        )
        windowed_summaries = replace(
            self, partition_by=["_group"], order_by=["_block"]
        ).apply(summaries)
        split_groups = windowed_summaries.withColumn(
            "_blocks", F.count("*").over(Window.partitionBy("_group"))
        ).filter("_blocks > 1")
        carry = F.struct(*self.totals, *self.previous, *self.following).alias(
            "_carried"
        )
        # Safe to broadcast: only a block's first and last groups can span blocks, giving at most two rows per block.
        return F.broadcast(split_groups.select("_block", "_group", carry))
