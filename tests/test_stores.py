"""Tests for result storage: overwrites, quarantine, upserts and exports."""

import json
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from islario.domain.income import current_values, select_published_values
from islario.plans import stores
from islario.runtime.location import Location
from islario.runtime.scratch import (
    materialize,
    new_scratch_folder,
    get_checkpoint_dir,
    workspace,
)
from islario.runtime.session import run_concurrently
from islario.sinks import upsert
from islario.sinks.geojson import write_geojson
from islario.sinks.results import write_result
from islario.sinks.upsert import UpsertTable
from islario.sources.tables import read_education, read_observations
from tests.builders import box, features, polygon, table
from tests.support import assert_same_rows


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(5), highest=F.max("id"))
    assert (materialized.rows, materialized.metrics) == (5, {"highest": 4})
    assert all(
        get_checkpoint_dir(spark).path.removeprefix("file:") in path
        for path in materialized.frame.inputFiles()
    )
    materialized.release()
    assert not materialized.folder.exists()


def test_workspace_cleans_up_only_its_own_intermediate_tables(spark):
    def make_table(**options):
        return materialize(spark.range(3), **options)

    preexisting = make_table()
    persistent_dir = new_scratch_folder(spark)
    with pytest.raises(InterruptedError), workspace(spark):
        with workspace(spark):
            inner = make_table()
        assert not inner.folder.exists()
        scoped = [make_table(), *run_concurrently(spark, make_table)]
        persistent = make_table(within=persistent_dir)
        with ThreadPoolExecutor() as pool:
            unrelated = pool.submit(make_table).result()
        assert all(stored.folder.exists() for stored in scoped)
        raise InterruptedError
    assert not any(stored.folder.exists() for stored in scoped)
    assert [
        stored.frame.count()
        for stored in (preexisting, persistent, unrelated, make_table())
    ] == [3] * 4


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_write_result_overwrites_and_preserves_types(spark, tmp_path, fmt):
    schema = "province string, `año` long, note string"
    rows = [("07", 2023, ' a "b",\nc '), ("35", None, None)]
    write_result(
        table(spark, [("99", 1, "old")], schema), tmp_path / "result", fmt, ["province"]
    )
    assert_same_rows(
        write_result(
            table(spark, rows, schema), tmp_path / "result", fmt, ["province"]
        ),
        rows,
    )


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "result")
    write_result(spark.range(3), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_result(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('lost')) AS id"),
            path,
        )
    assert_same_rows(spark.read.parquet(path), spark.range(3))
    assert_same_rows(write_result(spark.range(5), path), spark.range(5))


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_table_is_recovered_after_crash_between_renames(
    spark, tmp_path, monkeypatch, renames
):
    path = str(tmp_path / "result")
    original_move = Location.move_to
    allowed_renames = iter(range(renames))
    write_result(spark.range(3), path)

    def move_or_fail(source, target):
        if next(allowed_renames, None) is None:
            raise OSError("stopped")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_or_fail)
        write_result(spark.range(4), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_result(
            spark.range(1).selectExpr("bigint(raise_error('lost')) AS id"), path
        )
    assert spark.read.parquet(path).count() == (4 if renames == 2 else 3)


def test_write_result_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_result(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_clean_and_quarantined_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    def count_quarantined(name):
        return spark.read.parquet(str(tmp_path / name / "status=quarantined")).count()

    observations = read_observations(spark, awkward_dir)
    municipal_count = stores.municipal_income_table(
        spark, awkward_dir, tmp_path
    ).count()
    aggregate_count = observations.filter("territorio_code LIKE 'ES%'").count()
    assert (
        municipal_count + aggregate_count + count_quarantined("municipal_income")
        == observations.count()
    )
    clean_count = stores.clean_education_table(spark, awkward_dir, tmp_path).count()
    assert (
        clean_count + count_quarantined("clean_education")
        == read_education(spark, awkward_dir).count()
    )


def test_overwriting_year_leaves_other_partitions_unchanged(
    spark, awkward_dir, tmp_path
):
    def get_other_year_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*.parquet")
            if "anio=2023" not in str(path)
        }

    observations = read_observations(spark, awkward_dir)
    store = Location(spark, tmp_path / "store")
    stores.store_by_year(observations, store)
    mtimes_before = get_other_year_mtimes()
    for _ in range(2):
        stores.overwrite_year_partition(
            observations.filter("territorio_code = '07006'"), store, 2023
        )
    province_counts = (
        stores.read_year_store(store).filter("anio = 2023").groupBy("provincia").count()
    )
    expected = observations.filter(
        "territorio_code = '07006' AND time_period_code = 2023"
    ).count()
    assert_same_rows(province_counts, [("07", expected)])
    assert mtimes_before and get_other_year_mtimes() == mtimes_before


def test_upserts_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    observations = read_observations(spark, awkward_dir)
    batches = list(stores.iter_extract_batches(observations, 3))
    target = stores.current_values_table(Location(spark, tmp_path))
    for batch in [*reversed(batches), batches[1]]:
        target.merge(select_published_values(batch))
    assert len(batches) == 3
    assert_same_rows(target.read(), current_values(observations))


@pytest.fixture
def yearly(spark, tmp_path):
    df = table(spark, [(2022, 1, 1), (2023, 1, 1)], "year long, k long, revision long")
    target = UpsertTable(
        Location(spark, tmp_path), df.schema, ["year", "k"], ["revision"], max_layers=3
    )
    target.merge(df)
    return target


def test_merges_write_incrementally_and_expire_superseded_layers(
    spark, yearly, watch_writes
):
    yearly.merge(
        spark.range(2, 5000).selectExpr("2023 AS year", "id AS k", "1 AS revision")
    )
    written_layers = watch_writes(upsert)
    for revision in range(2, 9):
        yearly.merge(
            table(spark, [(2023, 1, revision)], "year int, k int, revision int")
        )
    yearly.merge(table(spark, [(2022, 1, 0)], yearly.schema.toDDL()))
    assert max(layer.rows for layer in written_layers) <= 2
    assert_same_rows(yearly.read().filter("k = 1"), [(2022, 1, 1), (2023, 1, 8)])
    assert yearly.read().count() == 5000
    assert (
        len((yearly.location / "data").children()) - len(yearly.unused_folders()) <= 3
    )
    assert len(yearly.unused_folders()) == 1


def test_failed_merge_preserves_last_committed_state(spark, yearly, monkeypatch):
    batch = table(spark, [(2023, 1, 2)], yearly.schema.toDDL())
    with pytest.raises((PySparkException, Py4JJavaError)):
        yearly.merge(
            batch.withColumn("revision", F.raise_error(F.lit("lost")).cast("long"))
        )

    def fail_move(*_):
        raise OSError("stopped after writing the data")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_move)
        yearly.merge(batch)
    assert_same_rows(yearly.read(), [(2022, 1, 1), (2023, 1, 1)])
    yearly.merge(batch)
    assert_same_rows(yearly.read(), [(2022, 1, 1), (2023, 1, 2)])


def test_register_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = stores.register_merge(spark, awkward_dir, tmp_path).collect()
    assert_same_rows(
        stores.register_merge(spark, awkward_dir, tmp_path), first_run_rows
    )
    assert stores.register_table(Location(spark, tmp_path / "register")).version() == 1
    assert_same_rows(
        spark.read.parquet(
            str(tmp_path / "register_updates/status=quarantined")
        ).select("file_id", "reason"),
        [
            (1, "missing field"),
            (2, "wrong number of fields"),
            (3, "required header missing or repeated"),
        ],
    )


def test_each_exported_file_is_a_valid_feature_collection(spark, tmp_path):
    def read_exports():
        return [
            json.loads(path.read_bytes(), parse_constant=pytest.fail)
            for path in tmp_path.glob("map/*/*.json")
        ]

    rings = [box(0, 0, 4), box(1, 1)]
    shapes = features(spark, *[polygon(*rings)] * 5).coalesce(1)
    map_df = shapes.withColumns(
        {"nombre": F.lit('Tías "%s"'), "valor": F.lit(float("nan"))}
    ).drop("feature_id")
    write_geojson(map_df, tmp_path / "map", file_bytes=300)
    assert len(read_exports()) == 3 and all(
        document["type"] == "FeatureCollection" for document in read_exports()
    )
    exported_features = sorted(
        (feature for document in read_exports() for feature in document["features"]),
        key=str,
    )
    assert exported_features == [
        {
            "type": "Feature",
            "properties": {"codigo": code, "nombre": 'Tías "%s"', "valor": None},
            "geometry": {"type": "Polygon", "coordinates": rings},
        }
        for code in range(1, 6)
    ]
    write_geojson(map_df.filter("codigo < 0"), tmp_path / "map")
    assert read_exports() == []
