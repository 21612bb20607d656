"""Tests for the file readers. All file contents written here are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from islario.domain.records import boundary_records, education_records, income_records
from islario.functions import geometry
from islario.functions.text import NULL_MARKERS
from islario.plans import ingest
from islario.sources.delimited import (
    DelimitedLayout,
    parse_delimited,
    read_csv,
    read_delimited,
)
from islario.sources.deliveries import read_delivery, read_files
from islario.sources.geojson import read_geojson
from islario.sources.tables import read_observations
from islario.sources.workbook import read_xlsx
from tests import awkward
from tests.builders import (
    INCOME_HEADER,
    SHEET_HEADER,
    RawCell,
    feature_collection,
    files,
    workbook,
)
from tests.support import assert_same_rows, collect_rows

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize(
    "read",
    [
        read_csv,
        read_files,
        read_observations,
        lambda spark, path: read_geojson(spark, path, "codigo long"),
        lambda spark, path: read_xlsx(spark, path, "Total long"),
        ingest.ingest_income_csv,
        ingest.ingest_territory_csv,
        ingest.ingest_boundary_geojson,
        ingest.ingest_education_xlsx,
    ],
)
def test_missing_input_fails_fast(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, tmp_path / "nowhere")


def test_read_delimited_matches_columns_by_name_and_preserves_leading_zeros(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('n.º;CMUN;año;name\n1.5;003;2023;"Tías ""x"";y"\n')
    (tmp_path / "b.csv").write_text("n.º;CMUN;año;name\n2;010;NA;null\n")
    assert_same_rows(
        read_delimited(spark, tmp_path, ";"),
        [(1.5, "003", 2023, 'Tías "x";y'), (2.0, "010", None, None)],
    )
    typed_df = read_delimited(spark, tmp_path, ";", "`año` int, CMUN long").drop("name")
    assert_same_rows(typed_df, [("1.5", 3, 2023), ("2", 10, None)])
    with pytest.raises(ValueError, match="absent"):
        read_delimited(spark, tmp_path, ";", "absent int")


def test_read_csv_rejects_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n3,4\n")
    with pytest.raises(JOB_FAILURE_ERRORS):
        read_csv(spark, tmp_path, "x int").collect()


def _reference_parse_records(content: str) -> list[tuple]:
    try:
        records = [
            record
            for record in csv.reader(
                io.StringIO(content, newline=""), delimiter="|", strict=True
            )
            if record
        ]
    except csv.Error:
        return [(None, None, "broken quotes")]
    return [
        (
            (*(None if field in NULL_MARKERS else field for field in record), None)
            if len(record) == 2
            else (None, None, "wrong number of fields")
        )
        for record in records[1:]
    ]


def test_parse_delimited_matches_csv_module(spark):
    rng = random.Random(5)
    tokens = [
        "x",
        "ñ",
        " ",
        "NA",
        "|",
        "|",
        "|",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"a|\nb"',
        "\\",
        "\x85",
    ]
    contents = [
        '"a"|b\n' + "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(1500)
    ]
    parsed_df = parse_delimited(
        files(spark, *contents), DelimitedLayout("|", {"a": "a", "b": "b"})
    )
    actual_df = parsed_df.selectExpr(
        "file_id",
        "IF(reason IS NULL, a, NULL)",
        "IF(reason IS NULL, b, NULL)",
        "reason",
    )
    expected = [
        (file_id, *record)
        for file_id, content in enumerate(contents, 1)
        for record in _reference_parse_records(content)
    ]
    assert_same_rows(actual_df, expected)


def test_long_fields_and_files_are_not_truncated(spark):
    note = 'a "quoted", line\n' * 50_000
    escaped = note.replace('"', '""')
    content = (
        f'{INCOME_HEADER},NOTA\nx,1,2023,t,1,"{escaped}"\n' + "x,1,2023,t,1,\n" * 50_000
    )
    note_counts_df = (
        income_records(files(spark, content)).groupBy("nota", "reason").count()
    )
    assert_same_rows(note_counts_df, [(note, None, 1), (None, None, 50_000)])


def test_malformed_income_files_and_records_are_quarantined(
    spark, awkward_dir, tmp_path
):
    result = ingest.load_delivery(
        read_delivery(spark, awkward_dir, "income_files"), "income_files", tmp_path
    )
    shared_errors = [
        ("malformed value", 'Agaete,35001,2023,Pensiones,"12,5"'),
        ("wrong number of fields", "too,few"),
    ]
    assert_same_rows(
        result.quarantined.select("file_id", "reason", "record"),
        [
            *((file_id, *error) for file_id in (1, 2) for error in shared_errors),
            (3, "malformed year", ",1,Pensiones,2024(p),35001,Agaete"),
            (4, "broken quotes", None),
            (6, "empty file", None),
        ],
    )
    assert (
        spark.read.parquet(str(tmp_path / "status=accepted")).count()
        == result.accepted.count()
        == 13
    )


def test_invalid_headers_and_encodings_are_rejected(spark):
    latin1_content = f"{INCOME_HEADER}\nTías,1,1,1,1".encode("latin-1")
    contents = [f"{INCOME_HEADER},OBS_VALUE\n", INCOME_HEADER.lower(), latin1_content]
    assert_same_rows(
        income_records(files(spark, *contents)).select("file_id", "reason"),
        [
            (1, "required header missing or repeated"),
            (2, "required header missing or repeated"),
            (3, "not UTF-8"),
        ],
    )


@pytest.mark.parametrize("name", ingest.DELIVERIES)
def test_raw_directory_and_archive_load_same_rows(spark, awkward_dir, tmp_path, name):
    raw_dir = awkward.write_raw_files(tmp_path / "raw data")
    raw_result = ingest.load_delivery(
        read_delivery(spark, raw_dir, name), name, tmp_path / "loose"
    )
    archive_result = ingest.load_delivery(
        read_delivery(spark, awkward_dir, name), name, tmp_path / "packed"
    )
    assert {row.file_name for row in raw_result.accepted.collect()} == {
        "año 2024+1.dat"
    }
    for status in ("accepted", "quarantined"):
        assert_same_rows(
            *(
                getattr(result, status).drop("file_name", "published_at")
                for result in (raw_result, archive_result)
            )
        )


def test_raw_file_ids_are_stable_when_files_are_added(spark, tmp_path):
    (tmp_path / "b.csv").write_text("x")
    before = set(
        collect_rows(read_files(spark, tmp_path).select("file_id", "file_name"))
    )
    (tmp_path / "a.csv").write_text("x")
    after = set(
        collect_rows(read_files(spark, tmp_path).select("file_id", "file_name"))
    )
    assert before < after and len({file_id for file_id, _ in after}) == 2


def test_only_well_formed_feature_collections_are_accepted(spark):
    document = feature_collection(({"codigo": 1}, None))
    valid_documents = [
        document,
        f" \n{document}\n",
        document.replace('"codigo": 1', '"codigo": 2, "codigo": 1'),
    ]
    invalid_documents = [
        document[:-1],
        document + "]",
        document + document,
        f"{document},{document}",
        f"[{document}]",
        document.replace('"', "'"),
        document.replace("1", "NaN"),
        document.replace("1", "01"),
        document.replace("FeatureCollection", "Feature"),
        '{"type": "FeatureCollection", "features": {"a": 1}}',
        "",
    ]
    actual_df = boundary_records(
        files(spark, *valid_documents, *invalid_documents)
    ).selectExpr("file_id", "codigo", "reason IS NULL")
    expected = [(1, True)] * len(valid_documents) + [(None, False)] * len(
        invalid_documents
    )
    assert_same_rows(
        actual_df, [(file_id, *row) for file_id, row in enumerate(expected, start=1)]
    )


def test_properties_with_wrong_json_type_become_null(spark):
    values = [35001, "035001", 35001.0, -1, "s/c", True, [1], 10**18, None]
    document = json.loads(
        feature_collection(
            *(({"codigo": value, "nombre": value}, None) for value in values)
        )
    )
    document["features"] += [None, 7, {"properties": "odd", "geometry": "odd"}]
    parsed_df = boundary_records(files(spark, json.dumps(document)))
    valid_properties = {0: (35001, None), 1: (35001, "035001"), 4: (None, "s/c")}
    expected = [
        (index, *valid_properties.get(index, (None, None))) for index in range(12)
    ]
    assert_same_rows(parsed_df.select("feature_idx", "codigo", "nombre"), expected)


def test_negative_zero_is_null_as_code_but_preserved_in_strings(spark):
    names = [":-0,", 'a": -0}']
    document = feature_collection(
        *(({"codigo": 0, "nombre": name}, None) for name in names)
    )
    parsed_df = boundary_records(
        files(spark, document.replace('"codigo": 0', '"codigo" : -0 ', 1))
    )
    assert_same_rows(
        parsed_df.select("codigo", "nombre"), [(None, names[0]), (0, names[1])]
    )


def test_parsing_preserves_all_geometry_coordinates(spark):
    line = {
        "coordinates": [[0.1234567890123456, -1e-7, 5], [1e3, 2]],
        "type": "LineString",
        "bbox": [0, 0, 9, 9],
    }
    inner = {"type": "GeometryCollection", "geometries": [line]}
    nested = {"type": "GeometryCollection", "geometries": [line, None, inner]}
    shapes = [
        line,
        nested,
        {"type": "Circle", "coordinates": [1, 2]},
        {"type": "Polygon", "coordinates": []},
        None,
    ]
    parsed_df = boundary_records(
        files(spark, feature_collection(*(({}, shape) for shape in shapes)))
    ).orderBy("feature_idx")
    positions = [
        row[0]
        for row in parsed_df.select(geometry.extract_positions("geometry")).collect()
    ]
    assert positions == [line["coordinates"], line["coordinates"] * 2, [[1, 2]], [], []]


def test_strict_readers_fail_on_corrupt_file(spark, tmp_path):
    (tmp_path / "cut.dat").write_text('{"type": "FeatureCollection", "features": [')
    for read in (read_geojson, read_xlsx):
        with pytest.raises(JOB_FAILURE_ERRORS, match="Cannot read cut.dat"):
            read(spark, tmp_path, "codigo long").collect()


def test_parses_workbook_cell_types(spark):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>Educ</t></r><r><t>ación </t></r><rPh><t>ignored</t></rPh></is>'
    )
    formula = RawCell("><f>1+2</f><v>3</v>")
    text_formula = RawCell(' t="str"><f>A1</f><v>Hombres</v>')
    sheet = [
        [*SHEET_HEADER[::-1], *[None] * 22, "codigo_provincia"],
        [formula, 44927.75, rich_text, "NA", text_formula, 35028, *[None] * 22, 35.0],
        [],
        [RawCell(' s="1">')],
        [2.5, "2023", None, RawCell(' t="e"><v>#N/A</v>'), None, " Tías "],
        ["7", None, None, None, None, None, "stray"],
        [RawCell("><v>1.2E+3</v>")],
    ]
    workbook_1904 = workbook(
        [SHEET_HEADER, [None, None, None, None, 43465, 2**53 + 1]], from_1904=True
    )
    parsed_df = education_records(
        files(spark, workbook(sheet, [["Notas"]]), workbook_1904)
    )
    assert_same_rows(
        parsed_df.drop("file_name", "published_at", "reason"),
        [
            (1, 2, "35028", "Hombres", None, "Educación ", "2023-01-01", 3, "35", True),
            (1, 5, " Tías ", None, None, None, "2023", None, None, True),
            (1, 6, None, None, None, None, None, None, None, True),
            (1, 7, None, None, None, None, None, 1200, None, True),
            (2, 2, None, None, None, None, "2023-01-01", 2**53 + 1, None, False),
        ],
    )


def test_invalid_workbooks_are_rejected_without_partial_rows(spark):
    sheet = [SHEET_HEADER, ["a"], ["b"]]
    corrupt_workbooks = [
        workbook(sheet)[:-30],
        workbook(sheet, cut_sheet=20),
        workbook(),
        b"",
    ]
    bad_header_workbooks = [
        workbook([["Notas"]], sheet),
        workbook([[], *sheet]),
        workbook([[*SHEET_HEADER, "Total"], ["a"]]),
    ]
    reasons_df = (
        education_records(files(spark, *corrupt_workbooks, *bad_header_workbooks))
        .orderBy("file_id")
        .select("reason")
    )
    assert (
        collect_rows(reasons_df)
        == [("not a readable workbook",)] * 4
        + [("required header missing or repeated",)] * 3
    )


def test_read_xlsx_applies_schema_to_named_sheet(spark, tmp_path):
    sheet = [
        ["when", "n.º", "name", "share", "day"],
        [44927.5, 3, 35, 0.25, "2023-02-03"],
    ]
    (tmp_path / "book.xlsx").write_bytes(workbook([["other"]], sheet))
    schema = "name string, `n.º` int, share double, `when` timestamp_ntz, day date"
    expected = ("35", 3, 0.25, datetime(2023, 1, 1, 12), date(2023, 2, 3))
    assert collect_rows(read_xlsx(spark, tmp_path, schema, sheet="S1")) == [expected]


def test_census_rows_round_trip_through_workbooks(spark, tiny_dir):
    columns = [
        "municipio",
        "sexo",
        "nacionalidad",
        "nivel_estudios",
        "periodo",
        "total",
        "codigo_provincia",
    ]
    census = pq.read_table(tiny_dir / "education_counts.parquet", columns=columns)
    rows = [tuple(row.values()) for row in census.to_pylist()]
    workbooks = [
        workbook([[*SHEET_HEADER, "codigo_provincia"], *rows[start::3]])
        for start in range(3)
    ]
    expected = [
        [None if value in NULL_MARKERS else value for value in row] for row in rows
    ]
    assert_same_rows(
        education_records(files(spark, *workbooks)).select(columns), expected
    )


def test_file_audit_reports_status_record_counts_and_duplicates(spark, awkward_dir):
    record_counts = {
        "income_files": [8, 8, 2, None, 0, None],
        "territory_files": [3, 4, None],
        "boundary_files": [2, 1, None, 0, None],
        "education_workbooks": [2, 3, 0, None],
    }
    status_by_count = {None: "unreadable", 0: "no_records"}
    duplicate_of = {("income_files", 2): 1}
    expected = [
        (
            source,
            file_id,
            status_by_count.get(count, "ok"),
            count,
            duplicate_of.get((source, file_id)),
        )
        for source, counts in record_counts.items()
        for file_id, count in enumerate(counts, start=1)
    ]
    assert_same_rows(ingest.source_file_audit(spark, awkward_dir), expected)
