"""Views of the census counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.domain.vocabulary import MISSING_LABEL, NON_STUDY_LEVELS, SUBTOTAL_LABEL
from islario.functions.codes import extract_label_code
from islario.functions.columns import with_pushdown_barrier
from islario.functions.dates import extract_period_year
from islario.functions.numbers import sum_or_zero
from islario.functions.text import clean_label
from islario.operators.date_formats import (
    infer_date_formats,
    require_unambiguous,
    with_parsed_dates,
)
from islario.operators.filters import filter_not_in
from islario.runtime.scratch import materialize


def municipality_name() -> Column:
    """Extract the municipality name from a census row's label."""
    return clean_label("municipio", null_as=MISSING_LABEL)


def is_detail_row() -> Column:
    """Return whether a census row is not a sex or nationality subtotal. Summing only these avoids double counting."""
    return ~F.col("sexo").eqNullSafe(SUBTOTAL_LABEL) & ~F.col(
        "nacionalidad"
    ).eqNullSafe(SUBTOTAL_LABEL)


def filter_study_rows(education: DataFrame) -> DataFrame:
    """Keep the rows that count students, dropping null and non-study levels."""
    return filter_not_in(education, "nivel_estudios", NON_STUDY_LEVELS).filter(
        "nivel_estudios IS NOT NULL"
    )


def filter_detail_rows(education: DataFrame) -> DataFrame:
    """Keep the detail rows with a valid municipality code and year, added as ``codigo`` and ``anio``."""
    key_struct = F.struct(
        extract_label_code("municipio").alias("codigo"),
        extract_period_year("periodo").alias("anio"),
    )
    detail_df = education.filter(is_detail_row()).withColumn(
        "_place", with_pushdown_barrier(key_struct)
    )
    return detail_df.select(*education.columns, "_place.*").filter(
        "codigo IS NOT NULL AND anio IS NOT NULL"
    )


def count_students(education: DataFrame) -> DataFrame:
    """Count students (``valor``) by municipality, year and original study level label."""
    grouped = filter_detail_rows(filter_study_rows(education)).groupBy(
        "codigo", "anio", "nivel_estudios"
    )
    return grouped.agg(sum_or_zero("total").alias("valor"))


def count_population(education: DataFrame) -> DataFrame:
    """Count the total population (``people``), including non-students, by municipality and year."""
    population_df = filter_detail_rows(
        education.filter(F.col("nivel_estudios") == SUBTOTAL_LABEL)
    )
    return population_df.groupBy("codigo", "anio").agg(
        sum_or_zero("total").alias("people")
    )


def normalize_periods(
    education: DataFrame, known_formats: Sequence[str] = ()
) -> DataFrame:
    """Convert ``periodo`` to ISO wherever it matches ``known_formats`` or the format inferred for its source.

    Formats are inferred separately for each workbook (``file_id``). Raises ``AmbiguousDates`` if any
    source's format is ambiguous; add the correct format to ``known_formats`` to resolve it.
    """
    group_cols = [name for name in education.columns if name == "file_id"]
    formats_df = materialize(
        infer_date_formats(education, "periodo", group_cols, known_formats)
    ).frame
    require_unambiguous(formats_df)
    parsed_df = with_parsed_dates(
        education, formats_df, "periodo", "_date", known_formats
    )
    return parsed_df.withColumn(
        "periodo", F.expr("coalesce(string(_date), periodo)")
    ).select(*education.columns)
