"""Builders for small test DataFrames, geometries and workbooks."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from islario.runtime.session import create_local_df
from islario.sources.deliveries import ARCHIVE_SCHEMA
from islario.sources.tables import TABLE_SCHEMAS

INCOME_HEADER = "TERRITORIO#es,TERRITORIO_CODE,TIME_PERIOD_CODE,MEDIDAS#es,OBS_VALUE"
REGISTER_HEADER = "CPRO;CISLA;ISLA;CMUN;DC;NOMBRE"
SHEET_HEADER = [
    "Municipios de 500 habitantes o más",
    "Sexo",
    "Nacionalidad",
    "Nivel de estudios en curso",
    "Periodo",
    "Total",
]

_GEOMETRY_FIELDS = [("type", pa.string()), ("coordinates", pa.string())]
_GEOMETRY_TYPE = pa.struct(
    [*_GEOMETRY_FIELDS, ("geometries", pa.list_(pa.struct(_GEOMETRY_FIELDS)))]
)
_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def files(spark: SparkSession, *contents: str | bytes) -> DataFrame:
    """Build a delivery DataFrame with sequential file IDs starting at 1."""
    rows = [
        (
            file_id,
            f"file {file_id}",
            datetime(2024, 1, 1),
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, content in enumerate(contents, start=1)
    ]
    return table(spark, rows, ARCHIVE_SCHEMA)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file with the schema of the named table or delivery."""
    arrow_types = {
        **_ARROW_TYPES,
        "binary": pa.binary() if name == "education_workbooks" else pa.string(),
    }
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(name, ARCHIVE_SCHEMA).split(", ")
    ]
    schema = pa.schema(
        [(column, arrow_types.get(dtype, _GEOMETRY_TYPE)) for column, dtype in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def box(
    x: float, y: float, width: float = 1, height: float | None = None
) -> list[list[float]]:
    """Return a closed, counterclockwise rectangular ring."""
    right = x + width
    top = y + (width if height is None else height)
    return [[x, y], [right, y], [right, top], [x, top], [x, y]]


def shape(geometry_type: str | None, coordinates: list | str | None) -> dict:
    return {
        "type": geometry_type,
        "coordinates": (
            json.dumps(coordinates) if isinstance(coordinates, list) else coordinates
        ),
    }


def polygon(*rings: list) -> dict:
    return shape("Polygon", list(rings))


def collection(*geometries: dict | None) -> dict:
    return {"type": "GeometryCollection", "geometries": list(geometries)}


def features(spark: SparkSession, *geometries: dict | None) -> DataFrame:
    """Build a boundaries DataFrame with sequential feature IDs and codes starting at 1."""
    rows = [
        (feature_id, feature_id, f"place {feature_id}", geometry)
        for feature_id, geometry in enumerate(geometries, start=1)
    ]
    return table(spark, rows, TABLE_SCHEMAS["boundaries"])


def feature_collection(*entries: tuple[dict | None, dict | None]) -> str:
    """Serialize (properties, geometry) pairs as a GeoJSON FeatureCollection."""
    feature_dicts = [
        {"type": "Feature", "properties": properties, "geometry": geometry}
        for properties, geometry in entries
    ]
    return json.dumps({"type": "FeatureCollection", "features": feature_dicts})


class RawCell(str):
    """Raw cell XML: the attributes and content between the cell reference and the closing tag."""


def _sheet_xml(rows: Sequence[Sequence], shared_strings: list[str]) -> str:
    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}"{value}</c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def get_column_letter(index: int) -> str:
        return (get_column_letter(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    body = "".join(
        f'<row r="{row_num}">{"".join(render_cell(f"{get_column_letter(i)}{row_num}", value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, start=1)
        if row
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'


def workbook(
    *sheets: Sequence[Sequence], from_1904: bool = False, cut_sheet: int = 0
) -> bytes:
    """Build an .xlsx file with sheets named S0, S1, etc. and worksheet parts numbered in reverse order."""
    shared_strings: list[str] = []
    parts = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="text" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/text.xml"/>'
    for index, rows in enumerate(sheets):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        xml = _sheet_xml(rows, shared_strings)
        parts[f"xl/{target}"] = xml[: len(xml) - cut_sheet]
        sheets_xml += f'<sheet name="S{index}" sheetId="{len(sheets) - index}" r:id="link{index}"/>'
        rels_xml += f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
    parts["xl/text.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)}</sst>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    workbook_rel = f'<Relationship Id="book" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    parts["_rels/.rels"] = f"<Relationships>{workbook_rel}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
