"""String expressions for cleaning and recoding labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName, as_column

# Strings that represent missing values in statistical data files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode White_Space and the separators U+001C-U+001F.
WHITESPACE_CHARS = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def to_text(col: ColumnOrName, null_as: str | None = None) -> Column:
    """Cast to string, optionally replacing null with ``null_as`` so that it can be used as a chart category."""
    text = as_column(col).cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def first_token(col: ColumnOrName, sep: str = "_") -> Column:
    """Return the substring before the first ``sep``, or the whole string if ``sep`` is absent."""
    return F.substring_index(col, sep, 1)


def has_prefix(col: ColumnOrName, prefix: str) -> Column:
    """Check whether the value, cast to string, starts with the literal ``prefix``. False for null, so safe to negate."""
    return F.coalesce(to_text(col).startswith(prefix), F.lit(False))


def remove_digits(col: ColumnOrName) -> Column:
    """Remove all Unicode decimal digits."""
    return F.regexp_replace(col, r"\p{Nd}+", "")


def strip_whitespace(col: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that ``trim`` ignores."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def clean_label(col: ColumnOrName, null_as: str | None = None) -> Column:
    """Extract the name from a label that combines a code and a name, such as ``'35028 Tías'``."""
    return strip_whitespace(remove_digits(to_text(col, null_as)))


def recode(col: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping``, without chaining replacements. Unmapped values are unchanged."""
    value = as_column(col)
    recoded = value
    for old, new in mapping.items():
        recoded = F.when(value == old, new).otherwise(recoded)
    return recoded


def null_if_missing_marker(col: ColumnOrName) -> Column:
    """Replace values in ``NULL_MARKERS`` with null, leaving other values unchanged."""
    text = as_column(col)
    return F.when(~text.isin(*NULL_MARKERS), text)


def normalize_place_name(col: ColumnOrName) -> Column:
    """Lowercase, strip accents from and trim a Spanish place name for case- and accent-insensitive matching."""
    normalized = F.translate(
        col,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZÁÉÍÓÚÜÑáéíóúüñ",
        "abcdefghijklmnopqrstuvwxyzaeiouunaeiouun",
    )
    return F.trim(F.regexp_replace(normalized, r"\p{InCombiningDiacriticalMarks}", ""))
