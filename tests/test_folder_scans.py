"""Tests that folders with many files are listed and read in a bounded number of tasks. The files are synthetic."""

from islario.plans import ingest
from islario.runtime.session import get_max_parallelism
from islario.sources import deliveries
from tests.builders import INCOME_HEADER, feature_collection
from tests.support import assert_same_rows


def write_delivery_files(directory, *contents: str):
    for file_id, content in enumerate(contents, start=1):
        (directory / f"file_id={file_id}").mkdir(parents=True)
        (directory / f"file_id={file_id}" / "delivered").write_text(content)


def test_task_count_is_bounded_for_many_files(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    parallelism = get_max_parallelism(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    write_delivery_files(tmp_path, *["text"] * 20 * parallelism, "")
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        assert (
            len(deliveries.read_files(session, tmp_path).collect())
            == 20 * parallelism + 1
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(str(tmp_path))
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 5 * parallelism
    )


def test_audit_lists_each_folder_once_per_read_mode(spark, tmp_path, monkeypatch):
    contents = {
        "income_files": f"{INCOME_HEADER}\nAlta,1,2023,Pensiones,1\n",
        "boundary_files": feature_collection(),
    }
    for name in ingest.DELIVERIES:
        write_delivery_files(tmp_path / name, *[contents.get(name, "")] * 2)
    listed_paths = []
    load_input = deliveries.load_input
    monkeypatch.setattr(
        deliveries,
        "load_input",
        lambda *args: listed_paths.append(args[1]) or load_input(*args),
    )
    duplicates_df = ingest.source_file_audit(spark, tmp_path, split_files=True).filter(
        "same_as = 1"
    )
    assert_same_rows(
        duplicates_df.select("status", "records"),
        [("ok", 1), ("no_records", 0), *[("unreadable", None)] * 2],
    )
    assert sorted(str(path).rpartition("/")[2] for path in listed_paths) == sorted(
        [*ingest.DELIVERIES, *contents]
    )
