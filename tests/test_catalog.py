"""Tests for catalog table replacement and the range-clustered store. Failures are simulated."""

import pytest
from pyspark.sql import functions as F

from islario import cli
from islario.plans import analyses, stores, stores_sql
from islario.runtime.location import Location
from islario.sinks.catalog import CatalogTable, StorageLayout
from islario.sinks.clustered import ClusteredTable
from islario.sinks.results import write_result
from islario.sources.tables import read_observations
from tests.builders import table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    session_with_conf,
)


@pytest.fixture
def figures(spark, tmp_path):
    return CatalogTable.named_after(
        Location(spark, tmp_path / "año's figures"), "figures"
    )


def stop(*arguments, **options):
    raise KeyboardInterrupt


def snapshot_data_files(directory):
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob("part-*")
    }


def get_scan_metrics(df) -> dict[str, int]:
    """Execute a shuffle-free query and return the number of files and rows read by its scan."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return {name: metrics.apply(name).value() for name in ("numFiles", "numOutputRows")}


def test_replace_changes_schema_and_partitioning_without_moving_files(
    spark, tmp_path, figures
):
    first_result = write_result(spark.range(3), figures.location, table=figures.name)
    files_before = snapshot_data_files(tmp_path)
    rows = [("07", 'a "b",\n c'), (None, "d")]
    replacement_df = table(spark, rows, "code string, `x.y` string")
    second_result = write_result(
        replacement_df, figures.location, "csv", ["code"], figures.name
    )
    assert files_before.items() < snapshot_data_files(tmp_path).items()
    assert_same_rows(spark.table(figures.name), rows)
    assert (
        second_result.columns == ["code", "x.y"]
        and first_result.count() == 3
        and len(figures.unused_folders()) == 1
    )
    assert "PartitionFilters: [isnotnull(code" in get_query_plan(
        spark.table(figures.name).filter("code = '07'")
    )


@pytest.mark.parametrize("step", ["data", "record", "switch"])
def test_replace_is_atomic_when_interrupted_at_any_step(
    spark, figures, monkeypatch, step
):
    figures.replace(spark.range(3))
    replacement_df = spark.range(0, 10, 1, 2).select(
        F.when(F.expr(f"id < 9 OR '{step}' != 'data'"), 1).otherwise(
            F.raise_error("lost")
        )
    )
    with monkeypatch.context() as patch, pytest.raises(BaseException, match="lost|^$"):
        patch.setattr(
            *(
                (CatalogTable, "_point_at")
                if step == "switch"
                else (Location, "move_to")
            ),
            stop,
        )
        figures.replace(replacement_df.toDF("id"))
    assert spark.table(figures.name).count() == 3
    assert (
        figures.current().read().count()
        == spark.table(figures.name).count()
        == (10 if step == "switch" else 3)
    )
    assert (
        figures.replace(spark.range(5)).count()
        == spark.table(figures.name).count()
        == 5
    )


def test_reregisters_table_missing_from_catalog(spark, figures):
    df = spark.range(20).selectExpr(
        "lpad(id % 2, 2, '0') AS code", "id", "'a;b' AS `a text`"
    )
    figures.replace(
        df,
        StorageLayout(
            "csv", ["code"], {"sep": ";", "quote": "'", "escape": "\\"}, ["id"], 3
        ),
    )
    version = figures.current()
    spark.sql(f"DROP VIEW {figures.name}")
    spark.sql(f"DROP TABLE {version.table}")
    assert_same_rows(figures.current().read(), df)
    assert "Exchange" not in get_query_plan(
        spark.table(figures.name).groupBy("id").count()
    )


def test_replace_does_not_overwrite_unrelated_views_or_files(spark, tmp_path, figures):
    spark.sql(f"CREATE VIEW {figures.name} AS SELECT 1 AS mine")
    (tmp_path / "notes.txt").write_text("mine")
    for target in (figures, CatalogTable(Location(spark, tmp_path), "unused_name")):
        with pytest.raises(FileExistsError):
            target.replace(spark.range(1))
    assert spark.table(figures.name).columns == ["mine"] and not snapshot_data_files(
        tmp_path
    )


def test_jobs_and_cli_publish_catalog_tables(spark, awkward_dir, tmp_path, monkeypatch):
    spark.sql("CREATE DATABASE charts")
    trend = analyses.income_trend(spark, awkward_dir, tmp_path, database="charts")
    assert_same_rows(
        spark.table("charts.income_trend"),
        analyses.income_trend(spark, awkward_dir, tmp_path / "plain"),
    )
    assert trend.count() > 0 and spark.table("charts.income_trend_undated").count() > 0
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for _ in range(2):
        options = ["--result", str(tmp_path / "all"), "--result-table", "charts.all"]
        cli.main(["published_aggregates", str(awkward_dir), *options])
    assert (
        spark.table("charts.all").count() > 0 and (tmp_path / "all/versions/2").exists()
    )


def test_lookup_prunes_files_and_row_groups(spark, tmp_path):
    session = session_with_conf(spark, {"adaptive.enabled": "false"})
    # Disable dictionary filtering so data skipping relies only on statistics and Bloom filters.
    session.conf.set("parquet.filter.dictionary.enabled", "false")
    catalog_table = CatalogTable.named_after(
        Location(session, tmp_path / "store"), "store"
    )
    store = ClusteredTable(
        catalog_table, "name", also_found_by=["code"], row_group_bytes=32 << 10
    )
    columns = (
        "IF(id % 3 = 0, '500', string(id % 1000)) AS name",
        "md5(string(id)) AS code",
    )
    df = session.range(0, 90_000, 1, 2).selectExpr(*columns)
    store.start_empty(df.schema)
    store.append(df)
    assert get_scan_metrics(store.lookup("77"))["numOutputRows"] > 45_000
    store.compact(rows_per_file=9000)

    name_metrics = get_scan_metrics(store.lookup("77"))
    assert (
        store.lookup("77").count() == 60
        and name_metrics["numFiles"] <= 2
        and name_metrics["numOutputRows"] < 3000
    )
    assert (
        3 <= get_scan_metrics(store.lookup("500"))["numFiles"] <= 5
        and store.lookup("500").count() == 30_060
    )
    code_filter = "code = md5('4321')"
    assert (
        0 < get_scan_metrics(store.read().filter(code_filter))["numOutputRows"] < 9000
    )
    session.conf.set("parquet.filter.bloom.enabled", "false")
    assert get_scan_metrics(store.read().filter(code_filter))["numOutputRows"] > 80_000


def test_compaction_preserves_rows_even_if_interrupted(
    spark, awkward_dir, tmp_path, monkeypatch
):
    summary = stores.income_store_compaction(
        spark, awkward_dir, tmp_path, rows_per_file=10
    )
    assert_matches_sql(
        summary.drop("first_file", "last_file"),
        stores_sql.TERRITORY_TOTALS,
        awkward_dir,
    )
    file_ids = [
        file_id
        for row in summary.orderBy("territorio_es").collect()
        for file_id in range(row[-2], row[-1] + 1)
    ]
    assert (
        file_ids == sorted(file_ids)
        and set(file_ids) == set(range(file_ids[-1] + 1))
        and file_ids[-1] > 5
    )

    store = stores.territory_store(Location(spark, tmp_path / "income_by_territory"))
    df = read_observations(spark, awkward_dir)
    store.append(df)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogTable, "publish", stop)
        store.compact(10)
    for name in ("Canarias", None, "no such place"):
        assert (
            store.lookup(name).count()
            == 2 * df.filter(F.col("territorio_es").eqNullSafe(name)).count()
        )
    store.compact(1000)
    assert sorted(map(repr, collect_rows(store.read().drop("file_range")))) == sorted(
        map(repr, collect_rows(df) * 2)
    )
