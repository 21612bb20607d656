"""Tests for streaming large sheets in batches or splitting them across tasks. The corrupt workbooks are synthetic."""

import io
import random
import re
import subprocess
import sys
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import islario
from islario.domain.records import EDUCATION_LAYOUT
from islario.plans import ingest
from islario.sources import split_workbook
from islario.sources.split_workbook import split_xml, split_workbooks
from islario.sources.workbook import parse_workbooks, read_xlsx, sheet_columns
from tests.builders import SHEET_HEADER, RawCell, files, workbook
from tests.support import assert_same_rows, collect_rows

SHEET = "xl/worksheets/sheet1.xml"
TEXTS = "xl/text.xml"

_MEASUREMENT_SCRIPT = """
import sys
from pathlib import Path
from islario.domain.records import EDUCATION_LAYOUT
from islario.sources.workbook import sheet_columns
rows = sum(len(batch["sheet_row"]) for batch in sheet_columns(Path(sys.argv[1]).read_bytes(), EDUCATION_LAYOUT))
print(rows, Path("/proc/self/status").read_text().partition("VmHWM:")[2].split()[0])
"""


def edit_workbook(content: bytes, *edits: tuple[str, str, str]) -> bytes:
    """Return a copy of the workbook with each (part name, old text, new text) replacement applied."""
    buffer = io.BytesIO()
    source_zip = zipfile.ZipFile(io.BytesIO(content))
    with source_zip, zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as target_zip:
        parts = {name: source_zip.read(name).decode() for name in source_zip.namelist()}
        for name, old_text, new_text in edits:
            parts[name] = parts[name].replace(old_text, new_text)
        for name, xml in parts.items():
            target_zip.writestr(name, xml)
    return buffer.getvalue()


def make_large_workbook(num_rows: int) -> bytes:
    """Build a workbook with ``num_rows`` data rows, each with a unique name and its index as the total."""
    rows = "".join(
        f'<row><c t="s"><v>{6 + i}</v></c><c r="F{i + 2}"><v>{i}</v></c></row>'
        for i in range(num_rows)
    )
    names = "".join(f"<si><t>Municipio {i}</t></si>" for i in range(num_rows))
    return edit_workbook(
        workbook([SHEET_HEADER]),
        (SHEET, "</sheetData>", rows + "</sheetData>"),
        (TEXTS, "</sst>", names + "</sst>"),
    )


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_max_size_sheet_is_parsed_in_bounded_memory(tmp_path):
    (tmp_path / "full.xlsx").write_bytes(make_large_workbook(1_048_575))
    command = [sys.executable, "-c", _MEASUREMENT_SCRIPT, tmp_path / "full.xlsx"]
    num_rows, peak_kb = map(
        int,
        subprocess.check_output(command, cwd=Path(islario.__file__).parents[1]).split(),
    )
    assert num_rows == 1_048_575 and peak_kb < 250_000


def test_long_strings_reduce_rows_per_batch():
    batches = list(
        sheet_columns(
            workbook([SHEET_HEADER, *[["x" * 32_000] * 5] * 100]), EDUCATION_LAYOUT
        )
    )
    assert [len(batch["sheet_row"]) for batch in batches] == [27, 27, 27, 19]


def test_error_in_late_batch_quarantines_entire_workbook(spark, tmp_path):
    valid_workbook = make_large_workbook(50_000)
    workbooks = {
        "good": valid_workbook,
        "cut off": edit_workbook(valid_workbook, (SHEET, "</worksheet>", "")),
        "dangling": edit_workbook(
            valid_workbook, (SHEET, "<v>50005</v>", "<v>50006</v>")
        ),
        "negative": edit_workbook(valid_workbook, (SHEET, "<v>50005</v>", "<v>-2</v>")),
        "endless": edit_workbook(
            valid_workbook,
            (
                SHEET,
                "</sheetData>",
                f'<row r="{2**40}"><c><v>1</v></c></row></sheetData>',
            ),
        ),
    }
    (tmp_path / "books").mkdir()
    for name, content in workbooks.items():
        (tmp_path / "books" / name).write_bytes(content)
    assert len(list(sheet_columns(valid_workbook, EDUCATION_LAYOUT))) > 2
    loaded_df = ingest.large_education_xlsx_load(
        spark, tmp_path, tmp_path / "out", files="books"
    )
    assert sorted(collect_rows(loaded_df.select("total", "municipio"))) == [
        (i, f"Municipio {i}") for i in range(50_000)
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/large_education_xlsx/status=quarantined")
    )
    expected = [(name, "not a readable workbook") for name in list(workbooks)[1:]]
    assert_same_rows(quarantined_df.select("file_name", "reason"), expected)


def test_split_and_unsplit_parsing_return_same_rows_and_errors(spark):
    cdata_cell = RawCell(' t="inlineStr"><is><t><![CDATA[</row><row r="9">]]></t></is>')
    rows = [[f"Tías {i}", "", cdata_cell, None, 45000.5, i] for i in range(12)]
    sheet = [
        [*SHEET_HEADER, "codigo_provincia"],
        *rows[:6],
        [],
        ["", ""],
        ["", "only"],
        *rows[6:],
    ]
    valid_workbook = workbook(sheet, from_1904=True)
    with zipfile.ZipFile(io.BytesIO(valid_workbook)) as package:
        parts = {name: package.read(name).decode() for name in (SHEET, TEXTS)}

    def rewrite_part(part, pattern, replacement):
        return edit_workbook(
            valid_workbook,
            (part, parts[part], re.sub(pattern, replacement, parts[part])),
        )

    def mutate_part(part):
        offset = rng.randrange(len(parts[part]))
        return rewrite_part(
            part,
            f"^(.{{{offset}}}).",
            r"\g<1>" + rng.choice(["", " ", "<", ">", '"', "/", "7"]),
        )

    rng = random.Random(0)
    prefixed = edit_workbook(
        rewrite_part(SHEET, r"<(/?)(?=\w)", r"<\1x:"), (SHEET, "xmlns=", "xmlns:x=")
    )
    readable = [
        valid_workbook,
        prefixed,
        workbook([SHEET_HEADER[::-1], *rows]),
        rewrite_part(SHEET, r'<row r="\d*[^5]">', "<row>"),
    ]
    readable.append(rewrite_part(SHEET, "</row>", "</row><!-- </row> --><?a </row>?>"))
    readable.append(rewrite_part(TEXTS, "<si><t></t></si>", "<si/>"))
    edge_cases = [
        b"",
        *map(workbook, ([], [SHEET_HEADER], [SHEET_HEADER[1:], *rows])),
        workbook(rows, cut_sheet=3),
    ]
    files_df = files(
        spark, *readable, *edge_cases, *map(mutate_part, [SHEET, TEXTS] * 60)
    )
    unsplit_df = parse_workbooks(files_df, EDUCATION_LAYOUT)
    split_df = split_workbooks(files_df, EDUCATION_LAYOUT, stretch_bytes=150)
    split_rows = split_df.collect()
    assert (
        split_df.dtypes == unsplit_df.dtypes
        and min(row.file_id for row in split_rows if row.reason) == len(readable) + 1
    )
    assert_same_rows(split_rows, unsplit_df)


def test_split_xml_bounds_chunk_size_and_rejects_oversized_rows(monkeypatch):
    def split_into_chunks(rows_xml):
        return list(
            split_xml(
                io.BytesIO(b"<a><sheetData>%s</sheetData></a>" % rows_xml),
                b"sheetData",
                b"row",
                100,
            )
        )

    chunks = split_into_chunks(b'<row r="7"></row>' + b"<row></row>" * 1000)
    assert max(len(xml) for _, xml in chunks) < 150 and chunks[-1] == (
        1007,
        b"<a><sheetData></sheetData></a>",
    )
    monkeypatch.setattr(split_workbook, "MAX_STRETCH_BYTES", 1000)
    with pytest.raises(ValueError, match="over 500 bytes"):
        split_into_chunks(b"<row>" + b"<c/>" * 1000)


def test_ingest_returns_same_rows_with_and_without_splitting(
    spark, sample_dir, tmp_path
):
    results = [ingest.ingest_education_xlsx(spark, sample_dir, tmp_path / "whole")]
    results.append(
        ingest.ingest_education_xlsx(
            spark, sample_dir, tmp_path / "split", split_files=True
        )
    )
    assert_same_rows(*results)


def test_decodes_ooxml_character_escapes(spark, tmp_path):
    inline = RawCell(' t="inlineStr"><is><t>_xD83D__xDE42_</t></is>')
    formula = RawCell(' t="str"><v>a_x000D_</v>')
    rows = [["a"], ["_x001c_Tías"], ["_x005F_x0041_ _x41_"], [inline], [formula]]
    (tmp_path / "book.xlsx").write_bytes(workbook(rows))
    assert collect_rows(read_xlsx(spark, tmp_path, "a string")) == [
        ("\x1cTías",),
        ("_x0041_ _x41_",),
        ("🙂",),
        ("a\r",),
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="education_workbooks"):
        ingest.large_education_xlsx_load(spark, tmp_path, tmp_path / "out")


def test_workbooks_balanced_across_cores_are_parsed_in_place(spark):
    cores = spark.sparkContext.defaultParallelism
    content = workbook([SHEET_HEADER, *[["Tías", 1]] * 40])
    balanced_df = files(spark, *[content] * cores).repartitionById(
        cores, F.expr("int(file_id)")
    )
    assert split_workbook._is_load_balanced(balanced_df)
    assert split_workbook._is_load_balanced(files(spark, content)) == (cores == 1)
    split_df = split_workbooks(balanced_df, EDUCATION_LAYOUT, stretch_bytes=500)
    assert_same_rows(split_df, parse_workbooks(balanced_df, EDUCATION_LAYOUT))
