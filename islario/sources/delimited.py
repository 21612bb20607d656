"""Readers for CSV and other delimited text.

``read_delimited`` uses Spark's splittable reader and suits large files that share one header.
``parse_delimited`` handles deliveries, where each file has its own column order and may be malformed. It loads each
file fully into memory; ``read_delimited_in_splits`` returns the same rows for files of any size.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from islario.functions.columns import with_pushdown_barrier, quoted
from islario.functions.text import null_if_missing_marker
from islario.runtime.location import PathLike
from islario.runtime.session import as_schema
from islario.sources.inputs import load_input

_BYTE_ORDER_MARK = chr(0xFEFF)

# These patterns reject leading zeros, so columns of zero-padded codes remain strings.
_INFERRED_TYPES = {
    "long": r"\A-?(?:0|[1-9][0-9]{0,17})\z",
    "double": r"\A-?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z",
}


def _infer_types(df: DataFrame) -> dict[str, str]:
    def infer_type(column: Column) -> Column:
        candidates = [
            F.when(F.every(column.rlike(pattern)), dtype)
            for dtype, pattern in _INFERRED_TYPES.items()
        ]
        return F.coalesce(*candidates, F.lit("string"))

    return (
        df.agg(*(infer_type(F.col(quoted(name))).alias(name) for name in df.columns))
        .first()
        .asDict()
    )


def read_delimited(
    spark: SparkSession,
    path: PathLike,
    sep: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files that have a header, converting missing-value markers to null.

    ``schema`` is matched by column name and other columns pass through as strings. Without a schema, an extra pass
    infers the numeric columns. A mismatched header, or a value that cannot be cast to its type, fails the job. Set
    ``multiline`` if quoted fields contain line breaks; this makes the files non-splittable.
    """
    options = {
        "header": True,
        "sep": sep,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multiline,
    }
    raw_df = load_input(spark.read.format("csv").options(**options), path)
    text_df = raw_df.select(
        *(null_if_missing_marker(quoted(name)).alias(name) for name in raw_df.columns)
    )
    types = (
        {column.name: column.dataType for column in as_schema(schema)}
        if schema
        else _infer_types(text_df)
    )
    if missing_cols := sorted(types.keys() - set(text_df.columns)):
        raise ValueError(f"The header of {path} lacks {missing_cols}")
    return text_df.select(
        *(
            F.col(quoted(name)).cast(types.get(name, "string")).alias(name)
            for name in text_df.columns
        )
    )


def read_csv(
    spark: SparkSession,
    path: PathLike,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read comma-separated files with ``read_delimited``."""
    return read_delimited(spark, path, ",", schema, multiline)


@dataclass(frozen=True)
class DelimitedLayout:
    """The format of a delimited file: its separator and the mapping from header names to output columns."""

    sep: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}


def _field_pattern(sep: str) -> str:
    """Build a regex for a quoted, unquoted or empty field. A quote is special only at the start of a field."""
    return rf'(?:"(?:[^"]++|"")*+"|[^"{re.escape(sep)}\r\n][^{re.escape(sep)}\r\n]*+)?+'


def _split_record(record: Column, sep: str) -> Column:
    def unquote(text: Column) -> Column:
        inner = text.substr(F.lit(2), F.length(text) - 2)
        return F.when(
            text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(sep)), F.lit(f"({_field_pattern(sep)}){re.escape(sep)}")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, re.escape(sep))
    )


def has_unclosed_quote(line: Column, sep: str) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.rlike(
        rf'\A(?:{_field_pattern(sep)}[{re.escape(sep)}\r])*+"(?:[^"]++|"")*+\z'
    )


def split_records(text: Column, sep: str) -> Column:
    """Split text into records, skipping blank lines. Return null if the quoting is malformed."""
    field_regex = _field_pattern(sep)
    sep = re.escape(sep)
    records = F.regexp_extract_all(
        text, F.lit(rf"(?=[^\r\n]){field_regex}(?:{sep}{field_regex})*+"), 0
    )
    return F.when(
        text.rlike(rf"\A{field_regex}(?:[{sep}\r\n]{field_regex})*+\z"), records
    )


def validate_headers_and_files(
    files_df: DataFrame, layout: DelimitedLayout
) -> DataFrame:
    """Add each file's ``header`` and error ``reason`` from its ``_first`` record and ``_undecoded``/``_broken`` flags."""
    found_headers = F.sort_array(
        F.filter("header", lambda name: name.isin(*layout.required))
    )
    reason = (
        F.when(F.col("_undecoded"), "not UTF-8")
        .when(F.col("_broken"), "broken quotes")
        .when(F.isnull("header"), "empty file")
        .when(
            found_headers != F.lit(sorted(layout.required)),
            "required header missing or repeated",
        )
    )
    return files_df.withColumn(
        "header", _split_record(F.col("_first"), layout.sep)
    ).withColumn("reason", reason)


def header_positions(layout: DelimitedLayout) -> list[Column]:
    """Return the layout columns' positions in ``header`` and the header's field count, for ``bind_fields``."""
    positions = F.transform(
        F.lit(list(layout.columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return [positions.alias("_places"), F.size("header").alias("_width")]


def bind_fields(
    records_df: DataFrame, layout: DelimitedLayout, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Split each ``record`` into the layout's columns, using the ``header_positions`` of its file."""
    fields_df = records_df.withColumn(
        "_fields", with_pushdown_barrier(_split_record(F.col("record"), layout.sep))
    )
    values = F.transform(
        "_places", lambda position: null_if_missing_marker(F.get("_fields", position))
    )
    return fields_df.withColumn("_values", with_pushdown_barrier(values)).selectExpr(
        *passthrough_cols,
        *(
            f"_values[{index}] AS {name}"
            for index, name in enumerate(layout.columns.values())
        ),
        "record",
        "coalesce(reason, IF(size(_fields) != _width, 'wrong number of fields', NULL)) AS reason",
    )


def decode_delimited_files(files_df: DataFrame, layout: DelimitedLayout) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` and ``records``, or the ``reason`` it is unreadable.

    Blank lines are skipped, and a line break inside quotes does not start a new record.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    text = F.try_validate_utf8(F.col("content").cast("string"))
    decoded_df = files_df.select(
        *passthrough_cols,
        F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", "").alias("_text"),
    )
    lines = with_pushdown_barrier(split_records(F.col("_text"), layout.sep))
    lines_df = decoded_df.select(
        *passthrough_cols, F.isnull("_text").alias("_undecoded"), lines.alias("_lines")
    )
    validated_df = validate_headers_and_files(
        lines_df.withColumns(
            {"_broken": F.isnull("_lines"), "_first": F.get("_lines", 0)}
        ),
        layout,
    )
    records = F.expr(
        "IF(reason IS NULL, slice(_lines, 2, size(_lines)), NULL) AS records"
    )
    return validated_df.select(*passthrough_cols, "header", records, "reason")


def parse_delimited(files_df: DataFrame, layout: DelimitedLayout) -> DataFrame:
    """Parse files into one row per record, with the layout's columns as strings and missing-value markers as null.

    ``record`` holds the raw record. ``reason`` is null unless the record has the wrong number of fields or the
    row represents an entire unreadable file. Input columns other than ``content`` pass through.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    decoded_df = decode_delimited_files(files_df, layout).select(
        *passthrough_cols, "reason", "records", *header_positions(layout)
    )
    return bind_fields(
        decoded_df.withColumn(
            "record", F.expr("explode(coalesce(records, array(NULL)))")
        ),
        layout,
        passthrough_cols,
    )
