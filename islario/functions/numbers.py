"""Numeric column expressions. Missing values are always returned as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName, as_column
from islario.functions.text import to_text


def is_present(col: ColumnOrName) -> Column:
    """Check whether a floating-point value is neither null nor NaN."""
    return as_column(col).isNotNull() & ~F.isnan(col)


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(col, F.lit(None))


def to_int(col: ColumnOrName, strict: bool = True) -> Column:
    """Cast to a 64-bit integer. Missing or malformed input raises an error if ``strict``, and yields null otherwise.

    Spark may evaluate an expression before a preceding filter, so use ``strict=False`` when relying on
    a filter to remove invalid values.
    """
    number = as_column(col).try_cast("long")
    if not strict:
        return number
    return F.coalesce(
        number, F.raise_error(F.concat(F.lit("Not an integer: "), to_text(col, "null")))
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))
