"""Test that the vectorized XLSX reader matches the cell-by-cell parser on synthetic and fuzzed sheets."""

import io
import random

from islario.sources import split_workbook, xlsx_cells
from islario.sources.xlsx_cells import read_rows
from islario.sources.xlsx_table import read_rows_vectorized

NAMESPACE = "{urn:sheet}"
CELL_TEMPLATES = {
    "A": ' t="inlineStr"><is><t xml:space="preserve"> Tías %d</t></is></c>',
    "B": ' s="2" t="s"><v>%d</v></c>',
    "C": "><v>%d.5</v></c>",
    "E": ' t="str"><f>A1&amp;"x"</f><v>a_x000D_</v></c>',
    "F": ' s="1"/>',
    "AA": ' t="b"><v>1</v></c>',
    "ABC": ' t="inlineStr"><is><r><t>a&lt;</t></r><r><t>b</t></r></is></c>',
}


def sheet(row_count: int) -> bytes:
    def build_row(number: int) -> str:
        cells = (
            f'<c r="{column}{number}"{template.replace("%d", str(number))}'
            for column, template in CELL_TEMPLATES.items()
        )
        return f'<row r="{number}" spans="1:7">{"".join(cells)}</row>'

    rows = "".join(map(build_row, range(9, 9 + row_count)))
    return f'<?xml version="1.0"?><worksheet xmlns="urn:sheet"><sheetData>{rows}</sheetData></worksheet>'.encode()


def shared(number: str) -> tuple:
    return f"text {int(number)}", False


def test_read_cells_avoids_per_cell_parsing(monkeypatch):
    calls = []
    original_joined_text = xlsx_cells._joined_text
    monkeypatch.setattr(
        xlsx_cells,
        "_joined_text",
        lambda *args: calls.append(1) or original_joined_text(*args),
    )
    table, references = split_workbook._read_cells(sheet(500), NAMESPACE, 0)
    assert (len(table.numbers), len(table.row), len(references), len(calls)) == (
        500,
        3000,
        500,
        1,
    )


def test_vectorized_reader_matches_parser_on_accepted_sheets():
    rng, valid_xml = random.Random(1), sheet(3)
    fragments = [
        b"",
        b" ",
        b"<",
        b">",
        b'"',
        b"/",
        b"7",
        b"B",
        b"&",
        b"\xff",
        b"\x01",
        b"\r",
        b"]]>",
        "￿".encode(),
    ]
    fragments += [
        b"</row>",
        b'<row r="4"/>',
        b'<c r="A9"><v>1</v></c>',
        b"<c><v>2</v></c>",
        b' xmlns="urn:other"',
    ]
    fragments += [
        b'<!-- <c r="Z9"><v>3</v></c> -->',
        b'<?a <c r="Z9"><v>3</v></c>?>',
        b' r="5"',
        b"_x0041_",
    ]
    sheets = [
        valid_xml,
        valid_xml.replace(b"?>", b' encoding="latin-1"?>'),
        valid_xml.replace(b"urn:sheet", b"urn:other"),
    ]
    for offset in rng.choices(range(len(valid_xml)), k=6000):
        sheets.append(
            valid_xml[:offset]
            + rng.choice(fragments)
            + valid_xml[offset + rng.randint(0, 1) :]
        )
    accepted = [
        (xml, table)
        for xml in sheets
        if (table := read_rows_vectorized(xml, NAMESPACE, shared))
    ]
    assert accepted[0][0] == valid_xml and len(accepted) > 300
    for xml, table in accepted:
        actual = zip(
            table.numbers[table.row],
            table.column,
            (table.cells[i] for i in table.index),
            strict=True,
        )
        expected_rows = read_rows(io.BytesIO(xml), NAMESPACE, shared)
        assert list(actual) == [
            (number, *cell) for number, cells in expected_rows for cell in cells.items()
        ]
