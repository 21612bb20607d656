"""Views of the income observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.domain.vocabulary import INCOME_COLUMNS, INCOME_TYPES
from islario.functions.codes import extract_municipal_code
from islario.functions.numbers import is_present, nan_to_null
from islario.operators.aggregates import latest_per_key
from islario.operators.reshape import rename_columns

OBSERVATION_KEY = ["codigo", "anio", "tipo_renta"]

# Deduplication order within a key: keep the latest published value, breaking ties by the largest value.
PRECEDENCE_COLUMNS = ["published_at", "valor"]

_REPORT_COLUMN_NAMES = {
    "territorio_es": "territorio",
    "time_period_code": "anio",
    "medidas_es": "tipo_renta",
    "obs_value": "valor",
}


def select_observations(
    observations: DataFrame, year: int | None = None, types: Sequence[str] | None = None
) -> DataFrame:
    """Return observations with the report's column names, optionally filtered by year and income type."""
    df = rename_columns(observations, _REPORT_COLUMN_NAMES)
    if year is not None:
        df = df.filter(F.col("anio") == year)
    if types is not None:
        df = df.filter(F.col("tipo_renta").isin(*types))
    return df


def select_territory_values(observations: DataFrame, territory: str) -> DataFrame:
    """Return all non-missing values with this exact territory name, regardless of territory code."""
    return select_observations(observations).filter(
        (F.col("territorio") == territory) & is_present("valor")
    )


def select_municipal_observations(
    observations: DataFrame, year: int | None = None, types: Sequence[str] | None = None
) -> DataFrame:
    """Return observations with a complete key (``codigo``, year and income type). NaN values become null."""
    df = select_observations(observations, year, types)
    df = df.withColumns(
        {
            "codigo": extract_municipal_code("territorio_code"),
            "valor": nan_to_null("valor"),
        }
    )
    return df.filter(
        "anio IS NOT NULL AND tipo_renta IS NOT NULL AND codigo IS NOT NULL"
    )


def select_published_values(
    observations: DataFrame, year: int | None = None, types: Sequence[str] | None = None
) -> DataFrame:
    """Return the full history of published municipal values, including revisions and duplicates."""
    df = select_municipal_observations(
        observations.filter(is_present("obs_value")), year, types
    )
    return df.select(*OBSERVATION_KEY, "valor", "published_at")


def current_values(
    observations: DataFrame, year: int | None = None, types: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest value and its publication time for each municipality, year and income type."""
    return latest_per_key(
        select_published_values(observations, year, types),
        OBSERVATION_KEY,
        PRECEDENCE_COLUMNS,
    )


def wide_values(observations: DataFrame, year: int | None = None) -> DataFrame:
    """Pivot current values to one row per municipality and year, with one column per standard income type."""
    pivot_exprs = [
        F.max(F.when(F.col("tipo_renta") == label, F.col("valor"))).alias(name)
        for label, name in INCOME_COLUMNS.items()
    ]
    return (
        current_values(observations, year, INCOME_TYPES)
        .groupBy("codigo", "anio")
        .agg(*pivot_exprs)
    )


def build_income_profiles(observations: DataFrame, year: int) -> DataFrame:
    """Return the income breakdown of each municipality whose five percentages are non-null and between 0 and 100."""
    range_filter = " AND ".join(
        f"{name} BETWEEN 0 AND 100" for name in INCOME_COLUMNS.values()
    )
    return wide_values(observations, year).filter(range_filter).drop("anio")
