"""Streaming jobs must produce the same result regardless of input order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from islario.sinks.upsert import UpsertTable
from islario.streaming import jobs, jobs_sql
from islario.streaming.skew import salted_semi_join, deduplicate_within_batches
from tests import awkward
from tests.builders import write_table
from tests.support import assert_matches_sql, assert_same_rows, session_with_conf

SOURCES = {
    "stream_income_files": "income_files",
    "stream_region_trend": "income_observations",
    "stream_island_composition": "income_observations",
    "stream_education_shares": "education_counts",
    "stream_daily_feed_quality": "income_observations",
}


def write_input_batches(folder, table_name, *batch_ids):
    """Shuffle an edge-case table, split it into three batches and write the requested ones."""
    rows = awkward.tables()[table_name]
    random.Random(6).shuffle(rows)
    for batch_id in batch_ids:
        write_table(
            folder / f"{table_name}.parquet" / f"{batch_id}.parquet",
            table_name,
            rows[batch_id::3],
        )


@pytest.mark.parametrize(("job", "source"), SOURCES.items())
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, source
):
    write_table(tmp_path / "territories.parquet", "territories", awkward.TERRITORIES)
    for batch_ids in ([0], [1, 2], []):
        write_input_batches(tmp_path, source, *batch_ids)
        result = getattr(jobs, job)(
            spark, tmp_path, tmp_path / "out", files_per_batch=1
        )
    assert_matches_sql(result, getattr(jobs_sql, job.upper()), awkward_dir)


def test_batch_replayed_after_merge_is_not_double_counted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_merge = UpsertTable.merge

    def fail_after_second_merge(table, batch):
        original_merge(table, batch)
        if table.version() == 2:
            raise OSError("stopped")

    write_input_batches(tmp_path, "income_observations", 0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge", fail_after_second_merge)
        jobs.stream_daily_feed_quality(
            spark, tmp_path, tmp_path / "out", files_per_batch=1
        )
    result = jobs.stream_daily_feed_quality(
        spark, tmp_path, tmp_path / "out", files_per_batch=1
    )
    assert_matches_sql(result, jobs_sql.STREAM_DAILY_FEED_QUALITY, awkward_dir)


def test_redelivered_rows_are_deduplicated_in_state_store(spark, tmp_path):
    write_table(tmp_path / "territories.parquet", "territories", awkward.TERRITORIES)
    for file_index in range(4):
        name = "income_observations"
        write_table(
            tmp_path / f"{name}.parquet" / f"{file_index}.parquet",
            name,
            awkward.tables()[name],
        )
    result = jobs.stream_island_composition(
        spark, tmp_path, tmp_path / "out", files_per_batch=2
    )
    checkpoint_path = str(tmp_path / "out/stream_island_composition/progress")
    assert spark.read.format("state-metadata").load(checkpoint_path).count() == 1
    assert (
        spark.read.format("statestore").load(checkpoint_path).count()
        == result.count()
        > 0
    )


def test_skewed_key_rows_are_deduplicated_and_salted_across_partitions(spark):
    session = session_with_conf(
        spark, {"adaptive.enabled": "false", "autoBroadcastJoinThreshold": -1}
    )
    skewed_df = session.range(0, 80_000, 1, 2).selectExpr(
        "0L AS name", "IF(id % 20 = 0, id, 0) AS valor"
    )
    joined_df = salted_semi_join(
        deduplicate_within_batches(skewed_df), session.range(5).toDF("name")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert 4000 <= sum(partition_sizes) < 4010 and max(partition_sizes) < 1200


def test_streams_raw_files_and_quarantines_invalid_rows(spark, awkward_dir, tmp_path):
    result = jobs.stream_income_files(
        spark, awkward.write_raw_files(tmp_path), tmp_path / "out", files_per_batch=3
    )
    assert_matches_sql(result, jobs_sql.STREAM_INCOME_FILES, awkward_dir)
    output_df = spark.read.parquet(str(tmp_path / "out/stream_income_files/table"))
    quarantined_counts = (
        output_df.filter("status = 'quarantined'").groupBy("file_id").count()
    )
    assert_same_rows(quarantined_counts, [(1, 2), (2, 2), (3, 1), (4, 1)])


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward_dir, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_region_trend, spark, awkward_dir, tmp_path, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            assert not future.done()
            query.stop()
    assert_matches_sql(future.result(), jobs_sql.STREAM_REGION_TREND, awkward_dir)
