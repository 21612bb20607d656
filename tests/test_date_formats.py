"""Tests for date format inference, using handwritten cases and a pure-Python reference implementation."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from islario import cli
from islario.operators.date_formats import (
    CANDIDATE_FORMATS,
    AmbiguousDates,
    infer_date_formats,
)
from islario.plans.analyses import education_level_shares
from islario.plans.periods import period_format_detection
from islario.plans.periods_sql import CENSUS_TABLE_PERIODS
from tests.builders import SHEET_HEADER, table, workbook, write_table
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def reference_parse_date(text: str, fmt: str) -> date | None:
    pattern = "".join(
        symbol if char in "0123456789" and symbol.isalpha() else char
        for char, symbol in zip(text, fmt)
    )
    try:
        fields = [
            int(text[fmt.index(field) :][: len(field)])
            for field in ("yyyy", "MM", "dd")
        ]
        return date(*fields) if pattern == fmt and len(text) == len(fmt) else None
    except ValueError:
        return None


def reference_infer_format(texts: list[str]) -> tuple[str | None, bool]:
    match_counts = Counter(
        fmt
        for fmt in CANDIDATE_FORMATS
        for text in texts
        if reference_parse_date(text, fmt)
    )
    best_formats = [
        fmt for fmt in match_counts if match_counts[fmt] == max(match_counts.values())
    ]
    pairs = [
        (reference_parse_date(text, best_formats[0]), reference_parse_date(text, fmt))
        for text in texts
        for fmt in best_formats
    ]
    return next(iter(best_formats), None), any(a and b and a != b for a, b in pairs)


def census(data_dir, *periods):
    rows = [
        ("35001 Agaete", "Total", "Total", f"level {i}", period, 1, "35", i)
        for i, period in enumerate(periods)
    ]
    write_table(data_dir / "education_counts.parquet", "education_counts", rows)
    return data_dir


def test_inferred_formats_match_reference_implementation(spark):
    rng = random.Random(0)
    fields = ["01", "02", "02", "10", "12", "13", "29", "31", "00", "1", "+1", "０１"]

    def generate_date_string():
        template = rng.choice(CANDIDATE_FORMATS[: rng.choice([2, 4, 8])]) + rng.choice(
            ["", "", "", "", " ", "\n"]
        )
        year = rng.choice(["2023", "2024", "1582", "0001", "0000"])
        return (
            template.replace("yyyy", year)
            .replace("MM", rng.choice(fields))
            .replace("dd", rng.choice(fields))
        )

    sources = {
        i
        or None: [generate_date_string() for _ in range(rng.randint(1, 6))]
        * rng.randint(1, 2)
        for i in range(600)
    }
    df = table(
        spark,
        [(source, text) for source, texts in sources.items() for text in texts],
        "id long, text string",
    )
    expected = [
        (source, *reference_infer_format(texts)) for source, texts in sources.items()
    ]
    assert {row[1] for row in expected} == {None, *CANDIDATE_FORMATS} and any(
        row[2] for row in expected
    )
    assert_same_rows(infer_date_formats(df, "text", ["id"]), expected)


def test_each_source_is_parsed_with_its_own_format(spark, tmp_path):
    census(
        tmp_path,
        "01/02/2023",
        "31/01/2023",
        "31/01/2023",
        "01/31/2023",
        "2023",
        "2023-05-06 23:59:59",
        None,
    )
    sheets = [["01/02/2023", 44927], ["05.05.2023"], ["soon"]]
    workbooks = [
        *(
            workbook(
                [SHEET_HEADER, *(["a", None, None, None, period] for period in periods)]
            )
            for periods in sheets
        ),
        b"damaged",
    ]
    workbook_rows = [
        (file_id, "book", datetime(2024, 1, 1), content)
        for file_id, content in enumerate(workbooks, start=1)
    ]
    write_table(
        tmp_path / "education_workbooks.parquet", "education_workbooks", workbook_rows
    )
    day_first = ("dd/MM/yyyy", False)
    month_first = ("MM/dd/yyyy", True)
    assert_same_rows(
        period_format_detection(spark, tmp_path, tmp_path / "out"),
        [
            (None, "01/02/2023", 1, date(2023, 2, 1), *day_first),
            (None, "31/01/2023", 2, date(2023, 1, 31), *day_first),
            (None, "01/31/2023", 1, None, *day_first),
            (None, "2023", 1, date(2023, 1, 1), *day_first),
            (None, "2023-05-06 23:59:59", 1, date(2023, 5, 6), *day_first),
            (None, None, 1, None, *day_first),
            (1, "01/02/2023", 1, date(2023, 1, 2), *month_first),
            (1, "2023-01-01", 1, date(2023, 1, 1), *month_first),
            (2, "05.05.2023", 1, date(2023, 5, 5), "MM.dd.yyyy", False),
            (3, "soon", 1, None, None, False),
        ],
    )
    outputs = [
        "rows/status=accepted",
        "rows/status=quarantined",
        "elections",
        "workbooks/status=quarantined",
    ]
    assert [
        spark.read.parquet(f"{tmp_path}/out/period_formats/{name}").count()
        for name in outputs
    ] == [8, 3, 4, 1]


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_census_periods_match_reference_sql(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    result = (
        period_format_detection(spark, data_dir, tmp_path)
        .filter("file_id IS NULL")
        .drop("file_id")
    )
    assert_matches_sql(result, CENSUS_TABLE_PERIODS, data_dir)


def test_analysis_infers_format_only_when_enabled(spark, tmp_path):
    census(tmp_path, "31/01/2023", "2023-02-01", "31/01/2022")
    shares = [
        education_level_shares(
            spark, tmp_path, tmp_path / str(enabled), detect_periods=enabled
        )
        for enabled in (False, True)
    ]
    assert [collect_rows(df.select("porcentaje")) for df in shares] == [
        [(100.0,)],
        [(50.0,), (50.0,)],
    ]


def test_ambiguous_column_requires_explicit_format(
    spark, tmp_path, monkeypatch, capsys
):
    census(tmp_path, "01/02/2023", "03/03/2023")
    with pytest.raises(AmbiguousDates, match="MM/dd/yyyy"):
        education_level_shares(spark, tmp_path, tmp_path / "out", detect_periods=True)
    assert not (tmp_path / "out").exists()
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = [
        "education_level_shares",
        str(tmp_path),
        "--output-dir",
        str(tmp_path / "out"),
        "--detect-periods",
    ]
    with pytest.raises(SystemExit):
        cli.main(command)
    cli.main([*command, "--period-formats", "dd/MM/yyyy"])
    captured = capsys.readouterr()
    assert "cannot be told apart" in captured.err and "level 1" in captured.out
