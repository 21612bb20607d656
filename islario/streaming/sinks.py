"""Streaming sinks that write to a table with exactly-once semantics.

A sink's folder holds the output (``table``) and the checkpoint (``progress``). Without an ``interval``, a run processes
the available data and stops, and the next run resumes from the checkpoint. With a trigger interval such as
``'1 minute'``, the query runs until it is stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from islario.runtime.location import Location
from islario.sinks.upsert import UpsertTable


def _run_query(writer: DataStreamWriter, folder: Location, interval: str) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", str(folder / "progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame,
    folder: Location,
    interval: str = "",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. Spark's file sink log hides uncommitted batches."""
    table_path = str(folder / "table")
    _run_query(
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by),
        folder,
        interval,
    )
    return df.sparkSession.read.schema(df.schema).parquet(table_path)


def upsert_stream(
    aggregates: DataFrame, keys: Sequence[str], folder: Location, interval: str = ""
) -> DataFrame:
    """Upsert the changed keys of a streaming aggregate into a table on each micro-batch, and return the table.

    Each update carries the key's full new total, so replaying a batch after a failure is idempotent.
    """

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("long"))

    table = UpsertTable(
        folder / "table", with_batch_id(aggregates, 0).schema, keys, ["batch_id"]
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        lambda *batch: table.merge(with_batch_id(*batch))
    )
    _run_query(writer, folder, interval)
    return table.read().drop("batch_id")
