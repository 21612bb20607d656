"""Date format inference based on all rows of a column.

Inferring from the first value is unreliable when its day and month are interchangeable. Instead, every candidate
format is tried on every distinct string, and the format that parses the most rows is selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.dates import parse_period, parse_timestamp
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize

# In tie-breaking order: month first, as spreadsheet and DataFrame libraries assume.
CANDIDATE_FORMATS = (
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "MM.dd.yyyy",
    "dd.MM.yyyy",
    "yyyy/MM/dd",
    "yyyyMMdd",
)


class AmbiguousDates(ValueError):
    """Raised when two formats parse equally many of a source's rows but produce different dates."""


def _source(by: Sequence[str]) -> Column:
    """Wrap the ``by`` columns in a struct to form a null-safe join key."""
    return F.struct(F.lit(0).alias("_any"), *by).alias("_source")


def infer_date_formats(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    known_formats: Sequence[str] = (),
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Return one row per source, identified by the ``by`` columns, with its ``elected_format`` and ``ambiguous`` flag.

    Strings in ISO format or one of ``known_formats`` are ignored. Ties go to the earlier candidate, and the format is
    null if none matches. A result is ambiguous if a tied candidate parses any string to a different date.
    """
    parsed_dates = F.array(*(parse_timestamp("text", fmt) for fmt in candidates))
    value_counts = df.groupBy(_source(by), F.col(col).alias("text")).count()
    value_counts = materialize(
        value_counts.withColumn(
            "readings",
            F.when(parse_period("text", known_formats).isNull(), parsed_dates),
        )
    ).frame

    match_counts = F.array(
        *(
            F.expr(f"sum(IF(readings[{i}] IS NULL, 0, count))")
            for i in range(len(candidates))
        )
    )
    scores = (
        value_counts.groupBy("_source")
        .agg(match_counts.alias("votes"))
        .withColumn("most", F.expr("nullif(array_max(votes), 0)"))
    )
    scores = scores.withColumn("winner", F.expr("int(array_position(votes, most)) - 1"))
    has_conflict = "array_contains(zip_with(readings, votes, (date, own) -> own = most AND date != readings[winner]), true)"
    grouped = join_aggregate(value_counts, scores, ["_source"]).groupBy(
        "_source", "winner"
    )
    return grouped.agg(F.expr(f"bool_or({has_conflict} IS TRUE) AS ambiguous")).select(
        *(F.col("_source")[name].alias(name) for name in by),
        F.get(F.lit(list(candidates)), F.col("winner")).alias("elected_format"),
        "ambiguous",
    )


def with_parsed_dates(
    df: DataFrame,
    formats: DataFrame,
    col: str,
    out: str,
    known_formats: Sequence[str] = (),
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Add the ``infer_date_formats`` result and parse ``col`` into ``out``: ISO, known, inferred format, else null."""
    by = formats.drop("elected_format", "ambiguous").columns
    source_formats = formats.select(_source(by), "elected_format", "ambiguous")
    parsed_by_format = [
        F.when(F.col("elected_format") == fmt, parse_timestamp(col, fmt))
        for fmt in candidates
    ]
    if by:
        joined = (
            df.select("*", _source(by))
            .join(source_formats, "_source", "left")
            .drop("_source")
        )
    else:
        joined = df.withColumns(
            {name: formats.select(name).scalar() for name in formats.columns}
        )
    return joined.withColumn(
        out, F.coalesce(parse_period(col, known_formats), *parsed_by_format)
    )


def require_unambiguous(formats: DataFrame) -> None:
    """Raise ``AmbiguousDates`` if any result of ``infer_date_formats`` is ambiguous."""
    if (
        ambiguous_row := formats.filter("ambiguous")
        .drop("ambiguous")
        .orderBy(*formats.columns[:-1])
        .first()
    ):
        details = ", ".join(
            f"{name} {value}" for name, value in ambiguous_row.asDict().items()
        )
        raise AmbiguousDates(
            f"Day and month cannot be told apart ({details}); name the format instead"
        )
