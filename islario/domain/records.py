"""Parsers that convert the four source file types into records with the schemas of the loaded tables.

Each parser takes a batch or streaming DataFrame of files. No records are dropped: an invalid record or an
unreadable file is returned as a row with a ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.sources.delimited import DelimitedLayout, parse_delimited
from islario.sources.geojson import code_property, parse_geojson, text_property
from islario.sources.split_workbook import split_workbooks
from islario.sources.workbook import (
    SheetLayout,
    cell_date_text,
    cell_integer,
    cell_text,
    parse_workbooks,
)

# Each layout maps source file headers to output column names.
INCOME_LAYOUT = DelimitedLayout(
    sep=",",
    required={
        "TERRITORIO#es": "territorio_es",
        "TERRITORIO_CODE": "territorio_code",
        "TIME_PERIOD_CODE": "time_period_code",
        "MEDIDAS#es": "medidas_es",
        "OBS_VALUE": "obs_value",
    },
    optional={"NOTA": "nota"},
)
REGISTER_LAYOUT = DelimitedLayout(
    sep=";",
    required={
        "CPRO": "cpro",
        "CISLA": "cisla",
        "ISLA": "isla",
        "CMUN": "cmun",
        "DC": "dc",
        "NOMBRE": "nombre",
    },
)
EDUCATION_LAYOUT = SheetLayout(
    required={
        "Municipios de 500 habitantes o más": "municipio",
        "Sexo": "sexo",
        "Nacionalidad": "nacionalidad",
        "Nivel de estudios en curso": "nivel_estudios",
        "Periodo": "periodo",
        "Total": "total",
    },
    optional={"codigo_provincia": "codigo_provincia"},
)


def cast_income_records(records: DataFrame) -> DataFrame:
    """Cast year and value to numeric types. Nulls are allowed; ``'2024(p)'`` or ``'12,5'`` is flagged as malformed."""
    year = F.col("time_period_code")
    value = F.col("obs_value")
    is_year = year.rlike(r"\A[0-9]{1,4}\z")
    is_decimal = value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")
    error_reason = F.when(~is_year, "malformed year").when(
        ~is_decimal, "malformed value"
    )
    return records.withColumns(
        {
            "time_period_code": F.when(is_year, year.try_cast("long")),
            "obs_value": F.when(is_decimal, value.try_cast("double")),
            "reason": F.coalesce("reason", error_reason),
        }
    )


def income_records(files: DataFrame) -> DataFrame:
    """Parse income files and cast the records with ``cast_income_records``."""
    return cast_income_records(parse_delimited(files, INCOME_LAYOUT))


def register_records(files: DataFrame) -> DataFrame:
    """Parse register files, keeping zero-padded codes as strings."""
    return parse_delimited(files, REGISTER_LAYOUT)


def boundary_properties() -> dict[str, Column]:
    """Return the expressions that extract a GeoJSON feature's code and name properties."""
    return {"codigo": code_property("codigo"), "nombre": text_property("nombre")}


def boundary_records(files: DataFrame) -> DataFrame:
    """Parse GeoJSON files into features with their code, name and full geometry."""
    return parse_geojson(files, boundary_properties())


def education_records(files: DataFrame, split_files: bool = False) -> DataFrame:
    """Parse census workbooks. ``has_province`` indicates whether a row's workbook has a province column."""
    return (split_workbooks if split_files else parse_workbooks)(
        files, EDUCATION_LAYOUT
    ).select(
        *files.drop("content").columns,
        "sheet_row",
        *(
            cell_text(name).alias(name)
            for name in ("municipio", "sexo", "nacionalidad", "nivel_estudios")
        ),
        cell_date_text("periodo").alias("periodo"),
        cell_integer("total").alias("total"),
        cell_text("codigo_provincia").alias("codigo_provincia"),
        F.col("has_codigo_provincia").alias("has_province"),
        "reason",
    )
