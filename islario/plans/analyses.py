"""Standalone jobs for the report's analyses. Each overwrites ``<output_dir>/<job name>`` and returns the result.

If ``database`` is set, a job publishes its tables to the Spark catalog as ``<database>.<job name>``, without
renaming any directories.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from islario.domain import analyses
from islario.domain.census import normalize_periods
from islario.domain.vocabulary import (
    INCOME_TYPES,
    ISLAND,
    NON_STUDY_LEVELS,
    PROVINCE,
    REGION,
    REPORT_YEAR,
    SHORT_LEVEL_NAMES,
)
from islario.plans.ingest import load_delivery
from islario.runtime.location import Location, PathLike
from islario.runtime.session import run_concurrently
from islario.sinks.results import resolve_output_folder, write_result
from islario.sources.deliveries import read_delivery
from islario.sources.tables import (
    read_boundaries,
    read_education,
    read_observations,
    read_territories,
)


def _publish(result: DataFrame, path: Location, database: str) -> DataFrame:
    return write_result(
        result, path, table=f"{database}.{path.name}" if database else ""
    )


def _publish_with_rejects(
    result: Callable[[], DataFrame],
    rejected_df: DataFrame,
    path: Location,
    suffix: str,
    database: str,
) -> DataFrame:
    """Concurrently write the result to ``path`` and the rejected rows to ``<path>_<suffix>``."""
    write_rejects = partial(
        _publish, rejected_df, Location(path.spark, f"{path}_{suffix}"), database
    )
    return run_concurrently(
        path.spark, lambda: _publish(result(), path, database), write_rejects
    )[0]


def income_trend(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    territory: str = REGION,
    database: str = "",
) -> DataFrame:
    """Publish the line chart data for a territory's income types by year.

    Values with no year are written to ``income_trend_undated``.
    """
    observations = read_observations(spark, data_dir)
    path = resolve_output_folder(spark, data_dir, output_dir) / "income_trend"
    build_trend = partial(analyses.measure_trend, observations, territory)
    return _publish_with_rejects(
        build_trend,
        analyses.undated_values(observations, territory),
        path,
        "undated",
        database,
    )


def income_by_year_label(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    territory: str = REGION,
    database: str = "",
) -> DataFrame:
    """Publish the grouped bar chart data for a territory's income types, with the year as a string."""
    result = analyses.measure_by_period(read_observations(spark, data_dir), territory)
    return _publish(
        result,
        resolve_output_folder(spark, data_dir, output_dir) / "income_by_year_label",
        database,
    )


def income_choropleth(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
    database: str = "",
) -> DataFrame:
    """Publish the five-panel choropleth data: each boundary vertex joined to its municipality's percentages.

    Observations with a malformed code are written to ``income_choropleth_unmappable``.
    """
    observations = read_observations(spark, data_dir)
    features = read_boundaries(spark, data_dir)
    path = resolve_output_folder(spark, data_dir, output_dir) / "income_choropleth"
    build_choropleth = partial(
        analyses.choropleth, observations, features, year, categories
    )
    unmappable = analyses.unmappable_observations(observations, year, categories)
    return _publish_with_rejects(
        build_choropleth, unmappable, path, "unmappable", database
    )


def island_income_composition(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    island: str = ISLAND,
    year: int = REPORT_YEAR,
    database: str = "",
) -> DataFrame:
    """Publish the stacked bar chart data for the income composition of one island's municipalities."""
    observations = read_observations(spark, data_dir)
    territories = read_territories(spark, data_dir)
    result = analyses.area_composition(observations, territories, island, year)
    return _publish(
        result,
        resolve_output_folder(spark, data_dir, output_dir)
        / "island_income_composition",
        database,
    )


def education_level_shares(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    province: str = PROVINCE,
    year: int = REPORT_YEAR,
    period_formats: Sequence[str] = (),
    detect_periods: bool = False,
    level_names: Mapping[str, str] = SHORT_LEVEL_NAMES,
    excluded_levels: Sequence[str] = NON_STUDY_LEVELS,
    database: str = "",
) -> DataFrame:
    """Publish the share of students at each education level per municipality, for one province and year.

    Periods must be ISO dates or match one of ``period_formats``, such as ``dd/MM/yyyy``; other rows are written to
    ``education_level_shares_undated``. Levels are renamed using ``level_names`` before ``excluded_levels`` are dropped.
    With ``detect_periods``, the format of the remaining periods is inferred, and the job fails if it is ambiguous.
    """
    education = read_education(spark, data_dir)
    path = resolve_output_folder(spark, data_dir, output_dir) / "education_level_shares"
    education = (
        normalize_periods(education, period_formats) if detect_periods else education
    )
    build_shares = partial(
        analyses.category_shares,
        education,
        year,
        province,
        level_names,
        excluded_levels,
        period_formats,
    )
    return _publish_with_rejects(
        build_shares,
        analyses.unreadable_periods(education, period_formats),
        path,
        "undated",
        database,
    )


def workbook_education_shares(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    province: str = PROVINCE,
    year: int = REPORT_YEAR,
    period_formats: Sequence[str] = (),
    detect_periods: bool = False,
    level_names: Mapping[str, str] = SHORT_LEVEL_NAMES,
    excluded_levels: Sequence[str] = NON_STUDY_LEVELS,
    database: str = "",
) -> DataFrame:
    """Publish education level shares directly from raw workbooks, with the same options as ``education_level_shares``.

    The province filter does not apply to workbooks that have no province column. Parsed rows and
    quarantined workbooks are stored in ``workbook_education_rows``.
    """
    output = resolve_output_folder(spark, data_dir, output_dir)
    files = read_delivery(spark, data_dir, "education_workbooks")
    education = load_delivery(
        files, "education_workbooks", output / "workbook_education_rows"
    ).accepted
    education = (
        normalize_periods(education, period_formats) if detect_periods else education
    )
    build_shares = partial(
        analyses.category_shares,
        education,
        year,
        province,
        level_names,
        excluded_levels,
        period_formats,
    )
    undated = analyses.unreadable_periods(education, period_formats)
    return _publish_with_rejects(
        build_shares, undated, output / "workbook_education_shares", "undated", database
    )
