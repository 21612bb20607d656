"""Row filters whose naive Spark equivalents mishandle nulls or prevent predicate pushdown.

Equality, membership, conjunction and ``dropna`` need no helper; use the DataFrame API directly.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.functions.text import has_prefix, to_text


def filter_not_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows where ``col`` is in ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(list(values)))


def drop_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop rows where ``col`` starts with ``prefix``, keeping nulls."""
    return df.filter(~has_prefix(col, prefix))


def filter_prefix_if_present(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows where ``col``, as a string, starts with ``prefix``; keep all rows if the column does not exist."""
    return df.filter(to_text(col).startswith(prefix)) if col in df.columns else df


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Keep rows whose date or timestamp falls in ``year``, using a range predicate that is pushed down to Parquet."""
    start, end = (
        F.expr(f"make_date({y}, 1, 1)").cast(df.schema[col].dataType)
        for y in (year, year + 1)
    )
    return df.filter((F.col(col) >= start) & (F.col(col) < end))
