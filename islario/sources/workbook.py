"""Excel workbook reader. Executors parse the files; native expressions handle null markers, numbers and dates.

Sheets are streamed in bounded batches, so a task holds little more than the compressed file regardless of row count.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from islario.functions.dates import parse_timestamp, serial_to_date
from islario.functions.text import null_if_missing_marker
from islario.runtime.location import PathLike
from islario.runtime.session import as_schema
from islario.sources.deliveries import read_files, fail_on_parse_errors
from islario.sources.xlsx_cells import DAMAGE, Row, Sheet

DAMAGED = "not a readable workbook"
BAD_HEADER = "required header missing or repeated"

CELL_TYPE = pa.struct([("text", pa.string()), ("numeric", pa.bool_())])
# Approximate batch size limit and the fixed overhead added per row, both in characters.
_BATCH_SIZE, _ROW_SIZE = 4 << 20, 200


@dataclass(frozen=True)
class SheetLayout:
    """The sheet to read and the mapping from its first-row headers to output column names."""

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    sheet: int | str = 0

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}


def sheet_schema(layout: SheetLayout) -> pa.Schema:
    """Return the schema of the columns that parsing appends to the input columns."""
    cell_fields = dict.fromkeys(layout.columns.values(), CELL_TYPE)
    presence_fields = {f"has_{name}": pa.bool_() for name in layout.optional.values()}
    return pa.schema(
        {
            "sheet_row": pa.int32(),
            **cell_fields,
            **presence_fields,
            "from_1904": pa.bool_(),
            "reason": pa.string(),
        }
    )


def parse_header(rows: Iterator[Row], layout: SheetLayout) -> dict[str, int] | None:
    """Consume the header row and map output columns to sheet column numbers. Return None if the header is invalid."""
    row_number, cells = next(rows, (1, {}))
    header = [
        (text, column) for column, (text, _) in cells.items() if text in layout.columns
    ]
    is_valid = sorted(text for text, _ in header if text in layout.required) == sorted(
        layout.required
    )
    return (
        {layout.columns[text]: column for text, column in reversed(header)}
        if is_valid and row_number == 1
        else None
    )


def _batch_rows(rows: Iterable[Row], columns: Iterable[int]) -> Iterator[list[tuple]]:
    """Yield size-bounded batches of tuples, each holding a row number and that row's cells in the given columns."""
    batch, size = [], 0
    for row_number, cells in rows:
        selected_cells = [*map(cells.get, columns)]
        batch.append((row_number, *selected_cells))
        size += _ROW_SIZE + sum([len(cell[0]) for cell in selected_cells if cell])
        if size >= _BATCH_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def sheet_columns(
    content: bytes, layout: SheetLayout, keep_empty: bool = False
) -> Iterator[dict[str, list]]:
    """Yield the ``parse_workbooks`` columns for one workbook in batches.

    A corrupt file must yield only its error reason, so the first pass validates the whole sheet while buffering only
    the first batch. A second pass yields any remaining batches.
    """
    try:
        sheet = Sheet(content, layout.sheet)
        column_map = parse_header(rows := sheet.rows(), layout)
        first_batch = next(_batch_rows(rows, (column_map or {}).values()), [])
        remaining_count = sum(1 for _ in rows)
    except DAMAGE:
        yield {"reason": [DAMAGED]}
        return
    if column_map is None:
        yield {"reason": [BAD_HEADER]}
    elif not first_batch:
        yield from [{"reason": [None]}] * keep_empty
    else:
        remaining_rows = (
            islice(sheet.rows(), 1 + len(first_batch), None) if remaining_count else ()
        )
        for batch in chain(
            [first_batch], _batch_rows(remaining_rows, column_map.values())
        ):
            yield {
                **dict(
                    zip(
                        ["sheet_row", *column_map],
                        zip(*batch, strict=True),
                        strict=True,
                    )
                ),
                **{
                    f"has_{name}": [name in column_map] * len(batch)
                    for name in layout.optional.values()
                },
                "from_1904": [sheet.from_1904] * len(batch),
                "reason": [None] * len(batch),
            }


def parse_workbooks(
    files: DataFrame, layout: SheetLayout, keep_empty: bool = False
) -> DataFrame:
    """Return one row per non-empty sheet row below the header, numbered by ``sheet_row``.

    The layout's columns hold raw cells, to be read with the ``cell_*`` functions, and ``has_<column>`` indicates
    whether an optional column is present. An unreadable workbook produces one row with a ``reason`` instead. With
    ``keep_empty``, a sheet without data rows produces one row of nulls. The other input columns pass through.
    """
    passthrough_schema = files.drop("content").schema
    parsed_schema = sheet_schema(layout)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                for columns in sheet_columns(content.as_py(), layout, keep_empty):
                    num_rows = len(columns["reason"])
                    arrays = [
                        pa.repeat(batch[name][index], num_rows)
                        for name in passthrough_schema.names
                    ]
                    arrays += [
                        pa.array(columns.get(f.name, [None] * num_rows), f.type)
                        for f in parsed_schema
                    ]
                    yield pa.record_batch(
                        arrays, names=passthrough_schema.names + parsed_schema.names
                    )

    return files.mapInArrow(
        parse_partition,
        StructType(
            [*passthrough_schema, *from_arrow_schema(parsed_schema)]
        ).toNullable(),
    )


def cell_number(cell_col: str) -> Column:
    """Return a numeric cell's value, or null for a text cell, even if the text looks like a number."""
    return F.expr(f"IF({cell_col}.numeric, try_cast({cell_col}.text AS double), NULL)")


def cell_integer(cell_col: str) -> Column:
    """Return a numeric cell's value if it is an integer, otherwise null."""
    return F.when(
        cell_number(cell_col) % 1 == 0,
        F.expr(f"try_cast(try_cast({cell_col}.text AS decimal(38, 0)) AS long)"),
    )


def cell_text(cell_col: str) -> Column:
    """Return a cell as untrimmed text, with integers as plain digits and missing-value markers as null."""
    return F.coalesce(
        cell_integer(cell_col).cast("string"),
        null_if_missing_marker(f"{cell_col}.text"),
    )


def cell_date_text(cell_col: str) -> Column:
    """Format a numeric cell as ``yyyy-MM-dd`` using its workbook's date system. Non-missing text is left unchanged."""
    date = serial_to_date(cell_number(cell_col), "from_1904").cast("string")
    return F.when(F.col(f"{cell_col}.numeric"), date).otherwise(
        null_if_missing_marker(f"{cell_col}.text")
    )


def _cast_cell(cell_col: str, data_type: DataType) -> Column:
    if isinstance(data_type, DateType | TimestampNTZType):
        seconds = F.zeroifnull(F.round(cell_number(cell_col) % 1 * 86_400)).cast("long")
        return F.timestamp_add(
            "SECOND", seconds, parse_timestamp(cell_date_text(cell_col))
        ).cast(data_type)
    if isinstance(data_type, IntegralType):
        return cell_integer(cell_col).try_cast(data_type)
    return (
        cell_number(cell_col)
        if isinstance(data_type, NumericType)
        else cell_text(cell_col)
    ).try_cast(data_type)


def read_xlsx(
    spark: SparkSession, path: PathLike, schema: StructType | str, sheet: int | str = 0
) -> DataFrame:
    """Read one sheet of every workbook at ``path``, matching the field names in ``schema`` to the headers.

    An unreadable workbook fails the job; a cell that cannot be cast to its type becomes null.
    """
    fields = {
        f"_cell_{index}": column for index, column in enumerate(as_schema(schema))
    }
    layout = SheetLayout(
        {column.name: cell_col for cell_col, column in fields.items()}, sheet=sheet
    )
    parsed_df = fail_on_parse_errors(parse_workbooks(read_files(spark, path), layout))
    return parsed_df.select(
        *(
            _cast_cell(cell_col, column.dataType).alias(column.name)
            for cell_col, column in fields.items()
        )
    )
