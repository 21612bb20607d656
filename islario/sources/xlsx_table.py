"""Vectorized parsing of a range of sheet rows into columns, with no per-cell Python loop. Runs in Python workers.

Spreadsheet programs begin every row and cell with its address. Arrow splits such rows and normalizes the row numbers,
leaving each cell's *template*. Each distinct template is parsed once: by a regex if it is a simple value or a string
without markup or escapes, otherwise by the XML parser, which also validates the XML surrounding the cells.
"""

import io
import re
from collections.abc import Callable, Iterable
from string import ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from islario.sources.xlsx_cells import DAMAGE, Cell, ColumnNumberCache, Row, read_rows

_ROW_START_PATTERN = r'^[ \t\r\n]*<row r="(?P<number>[1-9][0-9]{0,8})(?P<rest>"[^<]*)$'
_TEXT_PATTERN = r"([^<>&_\x00-\x1f\ufffe\uffff]++)"
_SIMPLE_CELL_PATTERN = re.compile(
    rf'([A-Z]++)1"(?: s="[0-9]++")?+(?:(?: t="(n|s|str)")?+><v>{_TEXT_PATTERN}</v>'
    rf'| t="inlineStr"><is><t(?: xml:space="preserve")?+>{_TEXT_PATTERN}</t></is>)</c>'
)
# This probe row parses as expected only if the encoding is UTF-8 and the default namespace is the worksheet's.
_PROBE = '"><c r="A1"><v>é</v></c>'.encode()
_PROBE_READ = (1, {1: ("é", True)})


class CellTable(NamedTuple):
    """A sparse table: the row ``numbers``, plus each non-empty cell's ``row``, ``column`` and ``index`` in ``cells``."""

    numbers: np.ndarray
    row: np.ndarray
    column: np.ndarray
    index: np.ndarray
    cells: list[Cell | None]

    @classmethod
    def of_rows(cls, rows: Iterable[Row]) -> "CellTable":
        """Build a table from the output of ``read_rows``."""
        rows = list(rows)
        row = np.repeat(np.arange(len(rows)), [len(cells) for _, cells in rows])
        column = np.array([column for _, cells in rows for column in cells], int)
        flat_cells = [cell for _, cells in rows for cell in cells.values()]
        return cls(
            np.array([number for number, _ in rows], int),
            row,
            column,
            np.arange(len(row)),
            flat_cells,
        )


def _encode_cell_templates(cells: pa.Array) -> pa.DictionaryArray | None:
    """Dictionary-encode cell fragments, each starting at its address, with the row number normalized to 1.

    Return None unless all addresses are in plain A1 notation.
    """
    # These kernels operate on bytes. Validating the text encoding is left to the XML parser.
    after_letters = pc.ascii_ltrim(cells.view(pa.string()), ascii_uppercase)
    letters = pc.ascii_rtrim(
        pc.binary_slice(cells, 0, 3).view(pa.string()), digits + '"'
    )
    after_address = pc.ascii_ltrim(after_letters, digits)
    lengths_match = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(after_letters)),
        pc.binary_length(cells),
    )
    if not pc.all(pc.and_(lengths_match, pc.starts_with(after_address, '"'))).as_py():
        return None
    return (
        pc.binary_join_element_wise(letters, after_address, "1")
        .view(pa.binary())
        .dictionary_encode()
    )


def _build_sheet_xml(head: bytes, rows: list[bytes], tail: bytes) -> bytes:
    """Build sheet XML from row fragments that start after the row number. Raise if a delimiter may not be a real tag."""
    body = b"".join(
        [b'<row r="%d%s</row>' % numbered_row for numbered_row in enumerate(rows, 1)]
    )
    xml = b"%s<sheetData>%s%s" % (head, body, tail)
    has_unsupported_markup = (
        b"<!" in xml or b"<?" in body or head.count(b"<?") != head.count(b"?>")
    )
    tag_counts_match = xml.count(b"sheetData") == 2 and body.count(
        b"<row"
    ) == body.count(b"</row") == len(rows)
    if has_unsupported_markup or not tag_counts_match:
        raise ValueError("The rows cannot be told apart by their tags")
    return xml


def _parse_cell_templates(
    templates: pa.Array,
    row_starts: list[bytes],
    head: bytes,
    tail: bytes,
    namespace: str,
    string_lookup: Callable[[str], Cell],
) -> tuple[list[int], list[Cell | None]]:
    """Return each template's column and cell (-1 and None if empty). Raise a ``DAMAGE`` error unless each is one cell."""
    columns = [-1] * len(templates)
    cells = [None] * len(templates)
    column_numbers = ColumnNumberCache()
    fallback_rows = {}
    for index, template in enumerate(
        templates.cast(pa.string()).to_numpy(zero_copy_only=False)
    ):
        if not (match := _SIMPLE_CELL_PATTERN.fullmatch(template)):
            fallback_rows[index] = f'"><c r="{template}'.encode()
            continue
        letters, cell_type, value, inline_text = match.groups()
        columns[index] = column_numbers[letters]
        cells[index] = (
            (inline_text, False)
            if inline_text
            else (
                string_lookup(value)
                if cell_type == "s"
                else (value, cell_type != "str")
            )
        )

    # Parse each unmatched template, and each distinct row start tag, as a separate row.
    rows = read_rows(
        io.BytesIO(
            _build_sheet_xml(head, [_PROBE, *fallback_rows.values(), *row_starts], tail)
        ),
        namespace,
        string_lookup,
    )
    if next(rows, None) != _PROBE_READ or any(
        b"xmlns" in start for start in row_starts
    ):
        raise ValueError("The sheet has another encoding or namespace")
    index_by_row = dict(enumerate(fallback_rows, 2))
    for row_number, row_cells in rows:
        ((columns[index_by_row[row_number]], cells[index_by_row[row_number]]),) = (
            row_cells.items()
        )
    return columns, cells


def read_rows_vectorized(
    xml: bytes, namespace: str, string_lookup: Callable[[str], Cell]
) -> CellTable | None:
    """Return the same cells as ``read_rows``, or None if the XML is invalid or has an unsupported layout."""
    head, _, rest = xml.partition(b"<sheetData>")
    body, _, tail = rest.rpartition(b"</row>")
    if not body or not tail.lstrip().startswith(b"</sheetData>"):
        return None
    rows = pc.split_pattern(
        pc.split_pattern(pa.array([body], pa.binary()), b"</row>").flatten(), b'<c r="'
    )
    fragments = rows.flatten()
    offsets = rows.offsets.to_numpy()
    row_starts = pc.extract_regex(fragments.take(offsets[:-1]), _ROW_START_PATTERN)
    if (
        row_starts.null_count
        or (
            templates := _encode_cell_templates(
                fragments.take(np.delete(np.arange(len(fragments)), offsets[:-1]))
            )
        )
        is None
    ):
        return None
    try:
        distinct_starts = row_starts.field("rest").unique().to_pylist()
        columns, cells = _parse_cell_templates(
            templates.dictionary, distinct_starts, head, tail, namespace, string_lookup
        )
    except DAMAGE:
        return None

    index = templates.indices.to_numpy()
    row, column = (
        np.repeat(np.arange(len(rows)), np.diff(offsets) - 1),
        np.array(columns)[index],
    )
    row, column, index = (values[column >= 0] for values in (row, column, index))
    if np.any((np.diff(row) == 0) & (np.diff(column) <= 0)):
        return None
    return CellTable(
        row_starts.field("number").view(pa.string()).cast(pa.int64()).to_numpy(),
        row,
        column,
        index,
        cells,
    )
