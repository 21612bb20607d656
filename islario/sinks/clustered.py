"""An append-only table that is periodically compacted into files range-partitioned by a key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from islario.runtime.session import create_local_df
from islario.sinks.catalog import CatalogTable, StorageLayout, TableVersion

# Partition value for rows appended since the last compaction.
UNSORTED = -1
_RANGES_FOLDER = "_index/ranges"


@dataclass(frozen=True)
class ClusteredTable:
    """A table with one file per ``file_range``, numbered from 0 in ascending ``key`` order, nulls first.

    Rows with the same key are sorted by ``then_by``. Ranges overlap only at their bounds, so a hot key can span several
    files. A lookup by key opens only the files whose range contains it and skips row groups using their statistics.
    The ``also_found_by`` columns are unsorted, so lookups on them skip row groups using Bloom filters.
    """

    table: CatalogTable
    key: str
    then_by: Sequence[str] = ()
    also_found_by: Sequence[str] = ()
    row_group_bytes: int = 16 << 20

    def start_empty(self, schema: StructType) -> None:
        """Publish an empty version, replacing any existing data."""
        self.table.replace(
            self._unsorted(create_local_df(self.table.location.spark, [], schema)),
            self._layout(),
        )

    def append(self, batch: DataFrame) -> None:
        """Append a batch without sorting or shuffling. Every lookup scans these rows until the next compaction."""
        version = self._current()
        self._unsorted(batch).select(*version.schema.names).write.insertInto(
            version.table
        )

    def read(self) -> DataFrame:
        """Return all rows, including the ``file_range`` column."""
        return self._current().read()

    def compact(self, rows_per_file: int, **notes: str) -> None:
        """Range-partition all rows into a new version. Readers see the old version until the new one is complete."""
        df = self.read()
        num_files = max(
            math.ceil(df.count() / rows_per_file),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        # Salt by source file and row index: identical rows can span partitions, and task retries stay deterministic.
        metadata = df.metadataColumn("_metadata")
        salted_df = df.withColumn(
            "file_range", F.xxhash64(metadata["file_name"], metadata["row_index"])
        )
        partitioned_df = salted_df.repartitionByRange(
            num_files, self.key, *self.then_by, "file_range"
        )
        numbered_df = partitioned_df.withColumn("file_range", F.spark_partition_id())
        version = self.table.write(
            numbered_df.sortWithinPartitions("file_range", self.key, *self.then_by),
            self._layout(),
        )

        key_stats = [F.min(self.key).alias("first"), F.max(self.key).alias("last")]
        key_stats.append(F.bool_or(F.isnull(self.key)).alias("nulls"))
        version.read().groupBy("file_range").agg(*key_stats).write.parquet(
            str(version.folder / _RANGES_FOLDER)
        )
        self.table.publish(version, ranged=True, **notes)

    def lookup(self, value: str | None) -> DataFrame:
        """Return the rows whose key equals ``value``, which may be null. Other ranges are pruned before file listing."""
        version, key_value = self._current(), F.lit(value)
        partition_filter = F.col("file_range") == UNSORTED
        if version.notes.get("ranged"):
            ranges_df = version.folder.spark.read.parquet(
                str(version.folder / _RANGES_FOLDER)
            )
            matching_df = ranges_df.filter(
                "nulls"
                if value is None
                else key_value.between(F.col("first"), F.col("last"))
            )
            min_range, max_range = matching_df.agg(
                F.min("file_range"), F.max("file_range")
            ).first()
            partition_filter |= F.col("file_range").between(min_range, max_range)
        return (
            version.read()
            .filter(partition_filter & F.col(self.key).eqNullSafe(key_value))
            .drop("file_range")
        )

    def _current(self) -> TableVersion:
        if version := self.table.current():
            return version
        raise FileNotFoundError(f"No table has been started at {self.table.location}")

    def _layout(self) -> StorageLayout:
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in (self.key, *self.also_found_by)
        }
        size_options = {
            "parquet.block.size": self.row_group_bytes,
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        return StorageLayout(
            partition_by=["file_range"], options=bloom_options | size_options
        )

    @staticmethod
    def _unsorted(df: DataFrame) -> DataFrame:
        return df.withColumn("file_range", F.lit(UNSORTED))
