"""Normalize each source's municipality code format to the integer join key used by all joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName, as_column
from islario.functions.numbers import to_int
from islario.functions.text import first_token, has_prefix

# Island, province and region codes start with the country code.
AGGREGATE_PREFIX = "ES"


def digits_to_code(col: ColumnOrName) -> Column:
    """Cast a string of 1-18 ASCII digits to an integer; null for anything else, including signs and spaces."""
    text = as_column(col)
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), to_int(text, strict=False))


def extract_municipal_code(territory_code: ColumnOrName) -> Column:
    """Extract the municipality code from a territory code such as ``'35002_2007'``; null if aggregate or malformed."""
    return digits_to_code(first_token(territory_code))


def extract_code_suffix(territory_code: ColumnOrName) -> Column:
    """Extract the text after the first underscore of a territory code; null if there is no underscore."""
    return F.get(F.split(territory_code, "_", 2), 1)


def is_aggregate_code(territory_code: ColumnOrName) -> Column:
    """Return whether a territory code identifies an area above the municipality level."""
    return has_prefix(territory_code, AGGREGATE_PREFIX)


def is_malformed_code(territory_code: ColumnOrName) -> Column:
    """Return whether a territory code is neither a municipality code nor an aggregate code. Null is malformed."""
    return extract_municipal_code(territory_code).isNull() & ~is_aggregate_code(
        territory_code
    )


def extract_label_code(label: ColumnOrName) -> Column:
    """Extract the municipality code (first run of ASCII digits) from a census label such as ``'35028 Tías'``."""
    digits = F.regexp_extract(label, r"\A[^0-9]*+([0-9]{1,18}+)(?![0-9])", 1)
    return to_int(F.nullif(digits, F.lit("")), strict=False)


def build_register_code(
    province_code: ColumnOrName, municipality_number: ColumnOrName
) -> Column:
    """Build a register entry's municipality code by concatenating its province code and zero-padded number."""
    return digits_to_code(F.concat(province_code, municipality_number))
