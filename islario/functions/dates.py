"""Date and period parsing expressions, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName, as_column
from islario.functions.text import to_text

# Matches a year, date or datetime. Stricter than Spark's cast, which also accepts signs, time zones and short fields.
_ISO_PERIOD_PATTERN = (
    r"\A(?!0000)\d{4}(?:-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)?\z"
)

# The spreadsheet serial number of 9999-12-31 in the 1900 date system, and the offset to the 1904 date system.
_MAX_DATE_SERIAL = 2_958_465
_DAYS_FROM_1900_TO_1904 = 1462


def _format_to_regex(fmt: str) -> str:
    """Build a regex requiring fixed-width ASCII digits in a format's numeric fields, as Spark also accepts signs."""

    def token_to_regex(token: re.Match) -> str:
        if token[0] == "yyyy":
            return r"(?!0000)\d{4}"
        if token[0] in ("MM", "dd", "HH", "mm", "ss"):
            return r"\d\d"
        return (
            ".*" if token[0][0] in "'[" or token[0].isalpha() else re.escape(token[0])
        )

    return (
        r"\A" + re.sub(r"'[^']*'|\[.*\]|([A-Za-z])\1*|.", token_to_regex, fmt) + r"\z"
    )


def parse_timestamp(col: ColumnOrName, fmt: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null for invalid dates.

    Formats are never inferred: without ``fmt`` the string must be ``yyyy``, ``yyyy-MM-dd`` or that date
    followed by a space or ``T`` and ``HH:mm:ss``.
    """
    text = to_text(col)
    if fmt is None:
        return F.when(text.rlike(_ISO_PERIOD_PATTERN), text.try_cast("timestamp_ntz"))
    # Use the time-zone-aware parser for validation only; its result would shift inside a daylight-saving gap.
    is_valid = (
        text.rlike(_format_to_regex(fmt))
        & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    )
    return F.to_timestamp_ntz(F.when(is_valid, text), F.lit(fmt))


def parse_period(col: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a period as an ISO timestamp, falling back to the first matching format in ``formats``."""
    return F.coalesce(*(parse_timestamp(col, fmt) for fmt in (None, *formats)))


def extract_year(col: ColumnOrName) -> Column:
    """Extract the calendar year of a date or timestamp as a long, matching the year type in the income data."""
    return F.year(col).cast("long")


def extract_period_year(col: ColumnOrName) -> Column:
    """Compute ``extract_year(parse_timestamp(col))`` without the cost of building the timestamp."""
    text = to_text(col)
    return extract_year(F.when(text.rlike(_ISO_PERIOD_PATTERN), text.try_cast("date")))


def serial_to_date(serial: ColumnOrName, uses_1904_system: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date, returning null if it is out of range.

    The 1900 date system includes the nonexistent 29 February 1900, so earlier serials are shifted forward one day.
    """
    day = F.floor(serial)
    day = (
        F.when(as_column(uses_1904_system), day + _DAYS_FROM_1900_TO_1904)
        .when(day < 60, day + 1)
        .otherwise(day)
    )
    in_range = as_column(serial).between(0, _MAX_DATE_SERIAL + 1) & (
        day <= _MAX_DATE_SERIAL
    )
    return F.when(
        in_range, F.date_add(F.expr("DATE '1899-12-30'"), day.try_cast("int"))
    )
