"""Parse workbooks with each sheet distributed across many tasks.

A zipped sheet can only be decompressed sequentially, but that is a small part of the work. One task decompresses it and
splits it at row boundaries into *chunks* (numbered by the ``stretch`` column). Each chunk is a small XML document, and
Spark distributes them across all cores to be parsed once. The workbook's shared strings are chunked the same way into a
lookup table, from which each chunk resolves its references. No task holds a whole sheet or all its shared strings. If
there are enough workbooks to keep all cores busy, the shuffle is skipped and chunks are parsed as they are produced.
"""

import io
import re
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import get_max_parallelism
from islario.sources.workbook import (
    BAD_HEADER,
    CELL_TYPE,
    DAMAGED,
    SheetLayout,
    parse_header,
    sheet_schema,
)
from islario.sources.xlsx_cells import (
    DAMAGE,
    Cell,
    Sheet,
    read_rows,
    read_shared_strings,
)
from islario.sources.xlsx_table import CellTable, read_rows_vectorized

STRETCH_BYTES = 256 << 10
MAX_STRETCH_BYTES = 64 << 20

# Comments, CDATA sections and processing instructions, whose content is not markup. The last match may be unterminated.
_OPAQUE = re.compile(
    rb"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|\?.*?(?:\?>|\Z))", re.DOTALL
)
_FIRST_TAG = re.compile(rb"<([^\s!/>]+)")
_ATTRIBUTE = rb"""\s+[^\s=]+\s*=\s*(?:"[^"]*"|'[^']*')"""
_STATED_NUMBER = rb"""(?=[\s/>])(?:(?:%s)*?\s+r\s*=\s*["'](\d{1,10}))?""" % _ATTRIBUTE

_STRETCH_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "stretch": pa.int32(),
        "of_texts": pa.bool_(),
        "before": pa.int64(),
        "xml": pa.binary(),
        "namespace": pa.string(),
        "places": pa.list_(pa.int64()),
        "from_1904": pa.bool_(),
        "reason": pa.string(),
    }
)
# A parsed chunk yields sheet rows, indexed shared strings, the string indices it references, or a rejection reason.
_PARSED_FIELDS = {
    "file": pa.int64(),
    "stretch": pa.int32(),
    "only_shared": pa.list_(pa.string()),
    "wanted": pa.list_(pa.int64()),
    "number": pa.int64(),
    "shared_text": pa.string(),
}


class _OversizedChunkError(ValueError):
    """No chunk boundary was found within the maximum chunk size."""


class _SharedStringRefs(dict):
    """Map each referenced shared string index to its position in order of first reference."""

    def cell(self, raw_index: str) -> Cell:
        """Return a placeholder cell holding the reference's position, marked by a null ``numeric`` flag."""
        if not 0 <= (index := int(raw_index)) < 1 << 31:
            raise IndexError(index)
        return self.setdefault(index, str(len(self))), None


def split_xml(
    stream: io.IOBase, section: bytes, child: bytes, size: int
) -> Iterator[tuple[int, bytes]]:
    """Split a section's children into documents of about ``size`` bytes, each with the preceding child's number.

    The documents are all well-formed if and only if the input is. Children are numbered from 1, or onward from their
    ``r`` attribute.
    """
    section_pattern = re.compile(
        rb"<(([\w.-]+:|)%s)(?:%s)*\s*>" % (section, _ATTRIBUTE)
    )
    pending, child_number = b"", 0
    while data := stream.read(max(size, len(pending))):
        if len(pending := pending + data) > MAX_STRETCH_BYTES:
            raise _OversizedChunkError(
                f"has a row or header of over {MAX_STRETCH_BYTES // 2} bytes"
            )
        masked = _OPAQUE.sub(lambda match: bytes(len(match[0])), pending)
        if not (section_match := section_pattern.search(masked)):
            continue
        tag = section_match[2] + child
        head, closing_tag, _ = masked.partition(b"</" + section_match[1])[0].rpartition(
            b"</%s>" % tag
        )
        if (boundary := len(head) + len(closing_tag)) > section_match.end():
            unclosed_tags = dict.fromkeys(
                [section_match[1], _FIRST_TAG.search(masked)[1]]
            )
            yield child_number, pending[:boundary] + b"".join(
                b"</%s>" % name for name in unclosed_tags
            )
            child_pattern = re.compile(b"<" + re.escape(tag) + _STATED_NUMBER)
            for explicit_number in child_pattern.findall(
                masked, section_match.end(), boundary
            ):
                child_number = int(explicit_number or child_number + 1)
            pending = pending[: section_match.end()] + pending[boundary:]
    yield child_number, pending


def _read_header(sheet: Sheet, layout: SheetLayout) -> dict[str, int] | None:
    """Apply ``parse_header`` to the first row, reading the shared strings only as far as that row requires."""
    references = _SharedStringRefs()
    row_number, cells = next(sheet.rows(references.cell), (1, {}))
    leading_strings = enumerate(islice(sheet.texts(), max(references, default=-1) + 1))
    resolved = {
        (references[index], None): (text, False)
        for index, text in leading_strings
        if index in references
    }
    return parse_header(
        iter(
            [
                (
                    row_number,
                    {
                        column: resolved.get(cell, cell)
                        for column, cell in cells.items()
                    },
                )
            ]
        ),
        layout,
    )


def _split_workbook(
    content: bytes, layout: SheetLayout, size: int
) -> Iterator[dict[str, Any]]:
    try:
        sheet = Sheet(content, layout.sheet)
        if (header := _read_header(sheet, layout)) is None:
            yield {"reason": BAD_HEADER}
        positions = [(header or {}).get(name) for name in layout.columns.values()]
        metadata = {
            "namespace": sheet.namespace,
            "places": positions,
            "from_1904": sheet.from_1904,
        }
        sources = (False, sheet.open_rows(), b"sheetData", b"row"), (
            True,
            sheet.open_texts(),
            b"sst",
            b"si",
        )
        for is_shared_strings, stream, section, child in sources:
            for chunk_id, (offset, xml) in enumerate(
                split_xml(stream, section, child, size)
            ):
                yield {
                    **metadata,
                    "stretch": chunk_id,
                    "of_texts": is_shared_strings,
                    "before": offset,
                    "xml": xml,
                }
    except DAMAGE as error:
        yield {
            "reason": str(error) if isinstance(error, _OversizedChunkError) else DAMAGED
        }


def _read_cells(
    xml: bytes, namespace: str, before: int
) -> tuple[CellTable, _SharedStringRefs]:
    references = _SharedStringRefs()
    if (table := read_rows_vectorized(xml, namespace, references.cell)) is None:
        references.clear()
        table = CellTable.of_rows(
            read_rows(io.BytesIO(xml), namespace, references.cell, before)
        )
    return table, references


def _parse_chunk(
    stretch: Mapping[str, Any], layout: SheetLayout
) -> Iterator[dict[str, list | pa.Array]]:
    if stretch["reason"]:
        yield {"reason": [stretch["reason"]]}
        return
    xml = stretch["xml"]
    namespace = stretch["namespace"]
    offset = stretch["before"]
    try:
        parsed = (
            [*read_shared_strings(io.BytesIO(xml), namespace)]
            if stretch["of_texts"]
            else _read_cells(xml, namespace, offset)
        )
    except DAMAGE:
        yield {"reason": [DAMAGED]}
        return
    if stretch["of_texts"]:
        yield {"number": range(offset, offset + len(parsed)), "shared_text": parsed}
        return
    (table, references), positions = parsed, dict(
        zip(layout.columns.values(), stretch["places"], strict=True)
    )
    rows = np.flatnonzero(
        (np.bincount(table.row, minlength=len(table.numbers)) > 0) & (table.numbers > 1)
    )
    cells = pa.array([*table.cells, None], CELL_TYPE)

    def extract_column(position: int | None) -> pa.Array:
        index = np.full(len(table.numbers), len(table.cells))
        in_column = table.column == (-1 if position is None else position)
        index[table.row[in_column]] = table.index[in_column]
        return cells.take(index[rows])

    yield {"wanted": [list(references)]}
    yield {
        "sheet_row": pa.array(table.numbers[rows], pa.int32()),
        **{name: extract_column(position) for name, position in positions.items()},
        **{
            f"has_{name}": [positions[name] is not None] * len(rows)
            for name in layout.optional.values()
        },
        "from_1904": [stretch["from_1904"]] * len(rows),
        "only_shared": _shared_only_row_refs(table, cells).take(rows),
    }


def _shared_only_row_refs(table: CellTable, cells: pa.StructArray) -> pa.Array:
    """Return each row's placeholders if all its cells are shared strings (which may resolve to empty), else null."""
    is_inline = (
        cells.field("numeric").is_valid().to_numpy(zero_copy_only=False)[table.index]
    )
    has_inline = np.bincount(table.row[is_inline], minlength=len(table.numbers)) > 0
    in_shared_only_row = ~has_inline[table.row]
    offsets = np.searchsorted(
        table.row[in_shared_only_row], np.arange(len(has_inline) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        cells.field("text").take(table.index[in_shared_only_row]),
        mask=pa.array(has_inline),
    )


def _is_load_balanced(files: DataFrame) -> bool:
    """Return whether no partition holds more than one core's share of the total workbook bytes."""
    partition_sizes = files.groupBy(F.spark_partition_id()).agg(
        F.expr("sum(length(content)) AS bytes")
    )
    cores = files.sparkSession.sparkContext.defaultParallelism
    return bool(
        partition_sizes.selectExpr(f"max(bytes) * {cores} <= sum(bytes)").first()[0]
    )


def _parse_chunks(
    files: DataFrame, layout: SheetLayout, size: int
) -> MaterializedTable:
    schema = pa.schema([*_PARSED_FIELDS.items(), *sheet_schema(layout)])

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, content in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            for chunk in _split_workbook(content.as_py(), layout, size):
                yield pa.RecordBatch.from_pylist(
                    [{"file": file.as_py(), **chunk}], _STRETCH_SCHEMA
                )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chunk,) in (
            batch.slice(i, 1).to_pylist()
            for batch in batches
            for i in range(len(batch))
        ):
            for columns in _parse_chunk(chunk, layout):
                count = len(next(iter(columns.values())))
                columns |= {name: [chunk[name]] * count for name in ("file", "stretch")}
                yield pa.record_batch(
                    [
                        columns.get(field.name) or pa.nulls(count, field.type)
                        for field in schema
                    ],
                    schema,
                )

    workbooks = files.select("file", "content")
    if _is_load_balanced(workbooks):
        parsed = workbooks.mapInArrow(
            lambda batches: parse(split_into_chunks(batches)), from_arrow_schema(schema)
        )
    else:
        chunks = workbooks.mapInArrow(
            split_into_chunks, from_arrow_schema(_STRETCH_SCHEMA)
        )
        shuffled = chunks.repartition(
            get_max_parallelism(files.sparkSession), "file", "of_texts", "stretch"
        )
        parsed = shuffled.mapInArrow(parse, from_arrow_schema(schema))
    return materialize(parsed, has_shared=F.expr("bool_or(size(wanted) > 0)"))


def _resolve_shared_strings(
    rows: DataFrame, shared_strings: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Replace each chunk's placeholders with its ``shared_strings``, and drop rows that end up empty."""
    ordered_strings = F.expr(
        "sort_array(collect_list((place, shared_text))).shared_text AS texts"
    )
    non_empty_rows = rows.join(
        shared_strings.groupBy("file", "stretch").agg(ordered_strings),
        ["file", "stretch"],
        "left",
    ).where(
        "only_shared IS NULL OR exists(only_shared, place -> get(texts, int(place)) != '')"
    )

    def resolve_cell_sql(cell: str) -> str:
        text = f"get(texts, try_cast({cell}.text AS int))"
        return f"IF({cell}.numeric IS NOT NULL, {cell}, IF({text} != '', ({text} AS text, false AS numeric), NULL))"

    return non_empty_rows.withColumns(
        {name: F.expr(resolve_cell_sql(name)) for name in layout.columns.values()}
    )


def split_workbooks(
    files: DataFrame, layout: SheetLayout, stretch_bytes: int = STRETCH_BYTES
) -> DataFrame:
    """Return the same rows as ``parse_workbooks``, independent of chunk boundaries. Suits a few very large workbooks.

    An error in any chunk, or a reference to a missing shared string, rejects all rows of that workbook.
    """
    passthrough_columns = files.drop("content").columns
    files = files.withColumn("file", F.xxhash64(*passthrough_columns))
    materialized = _parse_chunks(files, layout, stretch_bytes)
    parsed = materialized.frame
    shared_strings = parsed.select("file", "number", "shared_text").dropna()
    references = parsed.select(
        "file", "stretch", F.posexplode("wanted").alias("place", "number")
    )

    dangling_refs = references.join(
        shared_strings, ["file", "number"], "left_anti"
    ).select("file", F.lit(DAMAGED))
    errors = parsed.select("file", "reason").dropna().union(dangling_refs)
    errors = errors.groupBy("file").agg(F.min("reason").alias("reason"))
    validated = materialize(files.drop("content").join(errors, "file", "left")).frame

    rows = (
        parsed.where("sheet_row IS NOT NULL")
        .drop("reason")
        .join(validated.where("reason IS NULL"), "file")
    )
    if materialized.metrics["has_shared"]:
        rows = _resolve_shared_strings(
            rows, references.join(shared_strings, ["file", "number"]), layout
        )
    combined = rows.unionByName(
        validated.where("reason IS NOT NULL"), allowMissingColumns=True
    )
    return combined.select(*passthrough_columns, *sheet_schema(layout).names)
