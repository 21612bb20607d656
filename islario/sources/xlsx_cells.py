"""Streaming reader for the cells of one .xlsx worksheet. Runs in Python workers; type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from xml.etree import ElementTree

# A cell's stored text, and whether that text is a number.
Cell = tuple[str, bool | None]
Row = tuple[int, dict[int, Cell]]

# Exceptions the standard library raises for a corrupt archive, malformed XML or a dangling relationship.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)

_CHUNK_BYTES = 8192
_DECODED_STRINGS = 4096
# OOXML escapes for UTF-16 code units that are invalid in XML, and for an underscore that would start such an escape.
_ESCAPES = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both id and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = target
    return targets


def _unescape(text: str) -> str:
    def decode_match(match: re.Match) -> str:
        return bytes.fromhex(match[0].replace("_x", "").replace("_", "")).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPES.sub(decode_match, text) if "_x" in text else text


def _joined_text(item: ElementTree.Element, namespace: str) -> str:
    """Return an item's plain text or concatenated rich text runs, excluding phonetic annotations."""
    text_tag = namespace + "t"
    if plain_text := item.findtext(text_tag):
        return _unescape(plain_text)
    return "".join(
        _unescape(run.findtext(text_tag, "")) for run in item.findall(namespace + "r")
    )


class ColumnNumberCache(dict):
    """Memoized mapping from column letters to 1-based column numbers."""

    def __missing__(self, letters: str) -> int:
        if len(letters) > 3:
            raise ValueError(f"No sheet has a column {letters}")
        self[letters] = (
            self[letters[:-1]] * 26 + ord(letters[-1]) - ord("A") + 1 if letters else 0
        )
        return self[letters]


class _SharedStrings:
    """A shared string table stored in one buffer, as a Python object per string would use several times the memory."""

    def __init__(self, texts: Iterable[str]):
        self._encoded = bytearray()
        self._bounds = array("Q", [0])
        for text in texts:
            self._encoded += text.encode()
            self._bounds.append(len(self._encoded))

    def cell(self, raw_index: str) -> Cell:
        if (index := int(raw_index)) < 0:
            raise IndexError(index)
        return (
            self._encoded[self._bounds[index] : self._bounds[index + 1]].decode(),
            False,
        )


def _iter_children(stream: io.IOBase, parent_tag: str) -> Iterator[ElementTree.Element]:
    """Yield the children of ``parent_tag`` (the root or a top-level section), freeing parsed elements in all sections.

    The XML is fed to the parser in chunks. Unlike ``iterparse``, this avoids a Python iteration per cell.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def drain_children(stop: int | None) -> Iterator[ElementTree.Element]:
        for root in document:
            for section in [root] if root.tag == parent_tag else root:
                yield from section[:stop] if section.tag == parent_tag else ()
                del section[:stop]

    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        # The last child may continue in the next chunk.
        yield from drain_children(-1)
    parser.close()
    yield from drain_children(None)


def read_shared_strings(stream: io.IOBase, namespace: str) -> Iterator[str]:
    """Yield the strings in a workbook's shared strings XML."""
    return (
        _joined_text(item, namespace)
        for item in _iter_children(stream, namespace + "sst")
    )


def read_rows(
    stream: io.IOBase,
    namespace: str,
    string_lookup: Callable[[str], Cell],
    row_number: int = 0,
) -> Iterator[Row]:
    """Yield each non-empty row in a sheet's XML as its row number and its non-empty cells keyed by column.

    Formulas return their cached result, and ``string_lookup`` resolves a shared string index to a cell. Rows without
    an explicit number are numbered sequentially after ``row_number``.
    """
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    column_numbers = ColumnNumberCache()
    for row in _iter_children(stream, namespace + "sheetData"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 1 << 31:
            raise ValueError(f"No sheet has a row {row_number}")
        cells, column = {}, 0
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            column = (
                column_numbers[address.rstrip("0123456789")] if address else column + 1
            )
            text = cell.findtext(value_tag)
            is_numeric = cell_type == "n"
            if cell_type == "s" and text:
                text, is_numeric = string_lookup(text)
            elif (
                cell_type == "inlineStr" and (item := cell.find(inline_tag)) is not None
            ):
                text = _joined_text(item, namespace)
            elif cell_type == "str" and text:
                text = _unescape(text)
            elif cell_type == "b" and text:
                text = str(text == "1")
            if text:
                cells[column] = (text, is_numeric)
        if cells:
            yield row_number, cells


class Sheet:
    """A worksheet selected by name or by index in workbook order. ``from_1904`` indicates the 1904 date system.

    Holds only the compressed file and, once ``rows`` needs them, the shared strings. Any method may raise ``DAMAGE``.
    """

    def __init__(self, content: bytes, sheet: int | str):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = _read_relationships(self._package, "")["officeDocument"]
        workbook = ElementTree.fromstring(self._package.read(workbook_part))
        self.namespace = namespace = workbook.tag.removesuffix("workbook")
        self._parts = _read_relationships(self._package, workbook_part)

        entries = workbook.findall(f"{namespace}sheets/{namespace}sheet")
        entry = (
            entries[sheet]
            if isinstance(sheet, int)
            else {el.get("name"): el for el in entries}[sheet]
        )
        self._link = {name.rpartition("}")[2]: value for name, value in entry.items()}[
            "id"
        ]
        self.from_1904 = any(
            el.get("date1904") in ("1", "true")
            for el in workbook.findall(f"{namespace}workbookPr")
        )

    def open_rows(self) -> io.IOBase:
        """Open the sheet's XML as a stream that decompresses on read."""
        return self._package.open(self._parts[self._link])

    def open_texts(self) -> io.IOBase:
        """Open the shared strings XML, or an empty table if the workbook has none."""
        part = self._parts.get("sharedStrings")
        return io.BytesIO(b"<sst/>") if part is None else self._package.open(part)

    def texts(self) -> Iterator[str]:
        """Yield the shared strings in order."""
        return read_shared_strings(self.open_texts(), self.namespace)

    def rows(self, string_lookup: Callable[[str], Cell] | None = None) -> Iterator[Row]:
        """Read the sheet with ``read_rows``, using the workbook's own shared strings by default."""
        return read_rows(
            self.open_rows(), self.namespace, string_lookup or self._shared
        )

    @cached_property
    def _shared(self) -> Callable[[str], Cell]:
        return lru_cache(_DECODED_STRINGS)(_SharedStrings(self.texts()).cell)
