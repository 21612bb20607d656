"""Schemas and readers for the four loaded tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from islario.functions.geometry import GEOMETRY_TYPE
from islario.runtime.location import PathLike
from islario.runtime.session import spread
from islario.sources.inputs import load_input

TABLE_SCHEMAS = {
    "territories": "cpro string, cisla string, isla string, cmun string, dc string, nombre string",
    "income_observations": (
        "territorio_es string, territorio_code string, time_period_code long, medidas_es string, "
        "obs_value double, nota string, extract_id long, published_at timestamp_ntz"
    ),
    "education_counts": (
        "municipio string, sexo string, nacionalidad string, nivel_estudios string, periodo string, "
        "total long, codigo_provincia string, seccion_id long"
    ),
    "boundaries": f"feature_id long, codigo long, nombre string, geometry {GEOMETRY_TYPE}",
}


def table_path(data_dir: PathLike, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read a loaded table with its declared schema."""
    return load_input(
        spark.read.format("parquet").schema(TABLE_SCHEMAS[name]),
        table_path(data_dir, name),
    )


def read_territories(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the municipal register: one row per municipality, with its province and island."""
    return read_table(spark, data_dir, "territories")


def read_observations(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the raw income observations: the percentage for each income type, territory and year."""
    return read_table(spark, data_dir, "income_observations")


def read_education(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read census counts of people by section, sex, nationality, current studies and period."""
    return read_table(spark, data_dir, "education_counts")


def read_boundaries(
    spark: SparkSession, data_dir: PathLike, table: str = "boundaries"
) -> DataFrame:
    """Read the boundary features, or another ``table`` with the same schema. ``feature_id`` is their unique sort key."""
    reader = spark.read.format("parquet").schema(TABLE_SCHEMAS["boundaries"])
    return spread(load_input(reader, table_path(data_dir, table)), "feature_id")
