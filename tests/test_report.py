"""Tests for report publishing: atomicity, resuming interrupted runs and edition retention."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from islario.plans import analyses, report
from islario.runtime.location import Location
from islario.sinks.editions import Publication
from islario.sources.inputs import fingerprint_paths
from tests import awkward
from tests.builders import write_table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def publication(spark, tmp_path):
    return Publication(Location(spark, tmp_path))


def publish(spark, publication, ids, inputs="same"):
    draft = publication.open_draft(inputs)
    draft.complete({"numbers": lambda: spark.range(*ids)})
    return draft.publish(["numbers"], compare=["numbers"])


def simulate_interrupted_run(spark, publication, inputs):
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("lost")))
    )
    draft = publication.open_draft(inputs)
    with pytest.raises((PySparkException, Py4JJavaError)):
        draft.complete(
            {"first": lambda: spark.range(3), "second": lambda: failing_df.toDF("id")}
        )
    return draft


def test_interrupted_run_publishes_nothing_and_can_resume(spark, publication):
    with pytest.raises(RuntimeError, match="second"):
        simulate_interrupted_run(spark, publication, "monday").publish(
            ["first", "second"]
        )
    assert publication.current() is None

    draft = publication.open_draft("monday")
    draft.complete(
        {
            "first": lambda: pytest.fail("was complete"),
            "second": lambda: spark.range(100),
        }
    )
    edition = draft.publish(["first", "second"])
    assert {
        name: table["attempt"] for name, table in edition.entry["tables"].items()
    } == {"first": 1, "second": 2}
    assert (edition.read("first").count(), edition.read("second").count()) == (3, 100)


def test_changed_inputs_invalidate_draft_results(spark, publication):
    simulate_interrupted_run(spark, publication, "monday")
    assert publication.open_draft("tuesday").completed == {}
    assert publication.open_draft("monday").completed == {}


def test_previous_editions_stay_readable_and_changes_are_logged(
    spark, publication, tmp_path
):
    for ids in ((0, 3), (1, 5), (1, 5)):
        publish(spark, publication, ids)
    editions = publication.editions()
    changes = [edition.entry["changes"]["numbers"] for edition in editions]
    assert [edition.number for edition in editions] == [1, 2, 3]
    assert [
        (change["rows_added"], change["rows_removed"], change["changed"])
        for change in changes
    ] == [
        (3, 0, True),
        (2, 1, True),
        (0, 0, False),
    ]
    assert_same_rows(editions[0].read("numbers"), spark.range(3))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "current/numbers")), spark.range(1, 5)
    )


def test_failure_during_edition_swap_loses_no_data(spark, publication, monkeypatch):
    publish(spark, publication, (0, 3))
    original_move_to = Location.move_to

    def fail_move_to_current(source, target):
        if target.path.endswith("/current"):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_move_to_current)
        publish(spark, publication, (0, 9))
    assert publication.current().read("numbers").count() == 3
    edition = publish(spark, publication, (0, 9))
    assert (
        edition.number,
        edition.entry["tables"]["numbers"]["attempt"],
        edition.read("numbers").count(),
    ) == (2, 1, 9)


def test_fingerprint_changes_when_file_is_overwritten(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    before = fingerprint_paths(spark, [tmp_path])
    assert fingerprint_paths(spark, [tmp_path]) == before
    (tmp_path / "a.csv").write_text("2")
    os.utime(tmp_path / "a.csv", (1, 1))
    assert fingerprint_paths(spark, [tmp_path]) != before


def test_full_run_from_raw_files_is_repeatable(spark, tmp_path):
    raw_dir = awkward.write_raw_files(tmp_path / "raw")
    expected = [
        ("income_trend", 2, 2, 41.0),
        ("income_by_year_label", 4, 4, 43.0),
        ("income_choropleth", 5 * (3 + 2 + 3) + 5 * 5, 15, 5 * 57.5),
        ("island_income_composition", 4, 4, 56.0),
        ("workbook_education_shares", 2, 2, 30.0),
    ]
    for _ in range(2):
        assert_same_rows(
            report.report_full_run(spark, raw_dir, tmp_path / "out"), expected
        )
    published_df = spark.read.parquet(
        str(tmp_path / "out/report/current/island_income_composition")
    )
    assert published_df.columns == [
        "municipio",
        "territorio_code",
        "anio",
        "tipo_renta",
        "valor",
        "nota",
    ]


def test_resumed_full_run_does_not_reparse_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def list_parsed_files():
        return set((tmp_path / "report/loaded").rglob("*.parquet"))

    def raise_os_error(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("islario.domain.analyses.choropleth", raise_os_error)
        report.report_full_run(spark, awkward_dir, tmp_path)
    before = list_parsed_files()
    assert before and not (tmp_path / "report/current").exists()
    counts = dict(
        collect_rows(
            report.report_full_run(spark, awkward_dir, tmp_path).select(
                "analysis", "row_count"
            )
        )
    )
    assert (
        counts["income_trend"],
        counts["income_choropleth"],
        list_parsed_files(),
    ) == (2, 65, before)


def test_refresh_retains_previous_edition_and_logs_changes(
    spark, awkward_dir, tmp_path
):
    changes = {
        row.analysis: row
        for row in report.report_refresh_changes(spark, awkward_dir, tmp_path).collect()
    }
    previous, current = Publication(
        Location(spark, tmp_path / "refreshed_report")
    ).editions()
    assert [
        name
        for name, counts in current.entry["changes"].items()
        if not counts["changed"]
    ] == ["education_level_shares"]
    assert previous.read("income_trend").count() == changes["income_trend"].rows_before
    assert current.read("income_trend").count() == changes["income_trend"].rows_after


def test_full_run_writes_nothing_if_an_input_is_missing(spark, tmp_path):
    for name in ("income_files", "territory_files", "education_workbooks"):
        write_table(tmp_path / f"{name}.parquet", name, [])
    with pytest.raises(FileNotFoundError, match="boundary_files"):
        report.report_full_run(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_workbooks_are_filtered_by_province_only_when_present(
    spark, awkward_dir, tmp_path
):
    assert_same_rows(
        analyses.workbook_education_shares(spark, awkward_dir, tmp_path),
        [
            ("Tías", "Educación superior", 20, 20, 100.0, 0),
            ("Adeje", "Educación superior", 10, 10, 100.0, 1),
        ],
    )


def test_standalone_analyses_report_undated_and_unmappable_rows(
    spark, awkward_dir, tmp_path
):
    analyses.income_trend(spark, awkward_dir, tmp_path)
    analyses.income_choropleth(spark, awkward_dir, tmp_path)
    undated = spark.read.parquet(str(tmp_path / "income_trend_undated")).select(
        "territorio", "anio"
    )
    codes = spark.read.parquet(str(tmp_path / "income_choropleth_unmappable")).select(
        "territorio_code"
    )
    assert set(collect_rows(undated)) == {("Canarias", None)}
    assert {("es70",), (None,)} <= set(collect_rows(codes)) and not {
        ("ES70",),
        ("35001",),
    } & set(collect_rows(codes))
