"""Tests for atomic, crash-safe publishing of multiple tables through the catalog without moving data files."""

from pathlib import Path

import pytest

from islario.plans import report
from islario.runtime.location import Location
from islario.sinks.catalog import ManagedView, TableVersion, derive_catalog_name
from islario.sinks.catalog_editions import CatalogPublication, open_publication
from tests.support import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def publication(spark, tmp_path):
    location = Location(spark, tmp_path / "published")
    return open_publication(location, derive_catalog_name(location, "pair"))


def publish(spark, publication, rows, *columns):
    """Publish an edition of two related tables, each with a row count of ``rows``."""
    df = spark.range(0, rows, 1, 1).selectExpr("id", "id * 2 AS `twice.id`", *columns)
    draft = publication.open_draft(f"{rows} rows")
    draft.complete(
        {"left": lambda: df, "right": lambda: df.selectExpr("string(id) AS `año`")}
    )
    return draft.publish(["left", "right"])


def counts(publication):
    return [publication.table(name).count() for name in ("left", "right")]


def inject_failure(monkeypatch, target, method_name, should_fail):
    original = getattr(target, method_name)

    def maybe_fail(*args, **kwargs):
        if should_fail(*args):
            raise OSError("stopped")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, maybe_fail)


FAILURE_POINTS = {
    "recording a table": (
        Location,
        "create_json",
        lambda location, _: location.path.endswith("tables/right"),
    ),
    "completing the draft": (
        Location,
        "create_json",
        lambda location, _: location.name == "edition.json",
    ),
    "logging": (Location, "move_to", lambda _, target: "/log/" in target.path),
    "attaching": (
        TableVersion,
        "attach",
        lambda version: "/right/" in version.folder.path,
    ),
    "switching": (ManagedView, "point_at", lambda *_: True),
}


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_readers_see_previous_edition_after_failure_at_any_step(
    spark, publication, monkeypatch, step
):
    publish(spark, publication, 3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure(patch, *FAILURE_POINTS[step])
        publish(spark, publication, 9)
    assert counts(publication) == [3, 3]
    edition = (
        publish(spark, publication, 9)
        if publication.has_draft()
        else publication.current()
    )
    assert (
        edition.number,
        edition.entry["tables"]["left"]["attempt"],
        counts(publication),
    ) == (2, 1, [9, 9])


def test_single_view_update_switches_data_and_schema_of_all_tables(
    spark, publication, monkeypatch
):
    publish(spark, publication, 3)
    previous_df = publication.table("left")
    updates = []
    inject_failure(
        monkeypatch, ManagedView, "point_at", lambda view, _: updates.append(view.name)
    )
    publish(spark, publication, 5, "array(id) AS listed")
    assert updates == [publication.name] and counts(publication) == [5, 5]
    assert_same_rows(
        spark.sql(f"SELECT * FROM {publication.name}_left"),
        [(i, 2 * i, [i]) for i in range(5)],
    )
    assert previous_df.count() == publication.editions()[0].read("left").count() == 3


def test_query_scans_one_table_with_predicate_pushdown_and_column_pruning(
    spark, publication
):
    publish(spark, publication, 3)
    plan = get_query_plan(
        publication.table("left").filter("id = 2").select("id"), "formatted"
    )
    assert plan.count("ReadSchema") == 1 and "Union" not in plan
    assert "ReadSchema: struct<id:bigint>" in plan and "EqualTo(id,2)" in plan


def test_registers_tables_missing_from_catalog(spark, publication):
    publish(spark, publication, 0)
    reopened = CatalogPublication(publication.location, f"{publication.name}_again")
    assert reopened.current().number == 1 and counts(reopened) == [0, 0]


def test_superseded_and_partially_written_tables_are_listed_for_expiry(
    spark, publication, monkeypatch
):
    publish(spark, publication, 3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure(patch, *FAILURE_POINTS["recording a table"])
        publish(spark, publication, 9)
    assert publication.unused_folders() == []
    edition = publish(spark, publication, 9)
    unused = {
        keep: [Path(location.path) for location in publication.unused_folders(keep)]
        for keep in (1, 2)
    }
    assert [path.parts[-3:-1] for path in unused[1]] == [
        ("1", "left"),
        ("1", "right"),
        ("2", "right"),
    ]
    assert unused[2] == unused[1][-1:] != [Path(edition.folder_of("right").path)]


def test_rejects_conflicting_names_and_locations(spark, publication, tmp_path):
    spark.sql(f"CREATE VIEW {publication.name}_right AS SELECT 7 AS own")
    with pytest.raises(FileExistsError, match="_right"):
        publish(spark, publication, 3)
    assert publication.current() is None and collect_rows(
        publication.table("right")
    ) == [(7,)]

    spark.sql(f"DROP VIEW {publication.name}_right")
    publish(spark, publication, 3)
    folder_publication = open_publication(Location(spark, tmp_path / "by folders"))
    publish(spark, folder_publication, 3)
    other_location = Location(spark, tmp_path / "elsewhere")
    for location, name in (
        (publication.location, ""),
        (folder_publication.location, "unused"),
        (other_location, publication.name),
    ):
        with pytest.raises(FileExistsError):
            open_publication(location, name)


def test_report_resumes_after_failure_without_moving_folders(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail(*_, **__):
        raise OSError("stopped")

    expected = collect_rows(
        report.report_full_run(spark, awkward_dir, tmp_path / "by folders")
    )
    output = tmp_path / "out"
    name = derive_catalog_name(Location(spark, tmp_path), "report")
    moved_is_dir = []
    inject_failure(
        monkeypatch,
        Location,
        "move_to",
        lambda source, _: moved_is_dir.append(Path(source.path).is_dir()),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("islario.domain.analyses.choropleth", fail)
        report.report_full_run(spark, awkward_dir, output, catalog_name=name)
    files_before = set(output.rglob("*.parquet"))
    assert not spark.catalog.tableExists(f"{name}_income_trend")

    assert_same_rows(
        report.report_full_run(spark, awkward_dir, output, catalog_name=name), expected
    )
    assert {
        file.parts[-3] for file in set(output.rglob("*.parquet")) ^ files_before
    } == {"income_choropleth"}
    assert moved_is_dir and not any(moved_is_dir)
    expected_choropleth = spark.read.parquet(
        str(tmp_path / "by folders/report/current/income_choropleth")
    )
    assert_same_rows(spark.table(f"{name}_income_choropleth"), expected_choropleth)

    assert_same_rows(
        report.report_full_run(
            spark, awkward_dir, output, catalog_name=name, keep_map=True
        ),
        expected,
    )
    assert not any(moved_is_dir)
