"""Views of the municipal register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.functions.codes import build_register_code
from islario.operators.joins import filter_by_dimension


def select_valid_register_entries(territories: DataFrame) -> DataFrame:
    """Return the register entries with a valid ``codigo``, which is assumed to be unique."""
    return territories.withColumn("codigo", build_register_code("cpro", "cmun")).filter(
        "codigo IS NOT NULL"
    )


def filter_by_island_municipality_names(
    df: DataFrame, name_col: str, territories: DataFrame, island: str
) -> DataFrame:
    """Keep rows whose name exactly matches a municipality on ``island``, including same-named places elsewhere."""
    return filter_by_dimension(
        df, territories, name_col, "nombre", F.col("isla") == island
    )
