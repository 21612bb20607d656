"""The report's five analyses. Each returns the data for one chart.

Source data is used as published: duplicate rows and revisions are not deduplicated, and values are not rounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.domain.census import municipality_name
from islario.domain.income import (
    select_municipal_observations,
    select_observations,
    select_territory_values,
)
from islario.domain.register import filter_by_island_municipality_names
from islario.domain.vocabulary import (
    INCOME_TYPES,
    ISLAND,
    MISSING_LABEL,
    NON_STUDY_LEVELS,
    PROVINCE,
    REGION,
    REPORT_YEAR,
    SHORT_LEVEL_NAMES,
)
from islario.functions.codes import is_malformed_code
from islario.functions.dates import parse_period
from islario.functions.numbers import is_present
from islario.functions.text import has_prefix, recode, to_text
from islario.operators.aggregates import group_sum, with_group_percent
from islario.operators.filters import (
    filter_not_in,
    filter_prefix_if_present,
    filter_year,
)
from islario.operators.joins import join_per_category, left_join
from islario.operators.ordering import ordered_category
from islario.runtime.scratch import materialize
from islario.spatial.shapes import (
    explode_parts,
    compute_piece_offsets,
    is_decoded,
    filter_polygon_parts,
    explode_vertices,
    with_poly_id,
)


def measure_trend(observations: DataFrame, territory: str = REGION) -> DataFrame:
    """Return line chart data: one territory's values by income type and numeric year."""
    dated_df = select_territory_values(observations, territory).filter(
        "anio IS NOT NULL"
    )
    return dated_df.select("anio", "tipo_renta", "valor", "territorio")


def undated_values(observations: DataFrame, territory: str = REGION) -> DataFrame:
    """Return the rows that ``measure_trend`` excludes because their year is null."""
    return select_territory_values(observations, territory).filter("anio IS NULL")


def measure_by_period(observations: DataFrame, territory: str = REGION) -> DataFrame:
    """Return grouped bar chart data: one territory's values by income type, with the year as a string category."""
    year = to_text("anio", null_as=MISSING_LABEL).alias("anio")
    return select_territory_values(observations, territory).select(
        year, "tipo_renta", "valor", "territorio"
    )


def select_map_values(
    observations: DataFrame, year: int, categories: Sequence[str]
) -> DataFrame:
    """Select ``codigo``, ``categoria`` and ``valor`` for the choropleth, including rows with missing values."""
    municipal_df = select_municipal_observations(observations, year, categories)
    return municipal_df.selectExpr("codigo", "tipo_renta AS categoria", "valor")


def join_outlines_with_values(
    features: DataFrame,
    values_df: DataFrame,
    categories: Sequence[str],
    feature_key: Sequence[str] = ("feature_id",),
) -> DataFrame:
    """Return each polygon part's ``poly_id`` and ``outline`` once per category and value (null if unmatched).

    Part offsets and values are joined without the geometry, so outlines are shuffled at most once, and not at all
    for a stored map.
    """
    offsets_df = compute_piece_offsets(features, feature_key, ["codigo"])
    fill_values_df = join_per_category(
        offsets_df, values_df, ["codigo"], "categoria", categories
    ).drop("codigo")
    outlines_df = filter_polygon_parts(explode_parts(features))
    return with_poly_id(
        left_join(
            outlines_df, fill_values_df, feature_key, bucketed=is_decoded(features)
        )
    )


def choropleth(
    observations: DataFrame,
    features: DataFrame,
    year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
    feature_key: Sequence[str] = ("feature_id",),
) -> DataFrame:
    """Return choropleth data: one row per outline vertex, category and municipality value (null if unmatched).

    Outlines are joined to the values before being exploded into vertices, so vertex rows are never shuffled.
    """
    joined = join_outlines_with_values(
        features,
        select_map_values(observations, year, categories),
        categories,
        feature_key,
    )
    return explode_vertices(joined).select(
        "poly_id", "codigo", "nombre", "vertex_idx", "x", "y", "categoria", "valor"
    )


def unmappable_observations(
    observations: DataFrame,
    year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
) -> DataFrame:
    """Return the observations that ``choropleth`` excludes because their territory code is malformed."""
    return select_observations(observations, year, categories).filter(
        is_malformed_code("territorio_code")
    )


def area_composition(
    observations: DataFrame,
    territories: DataFrame,
    area: str = ISLAND,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return stacked bar chart data: the income breakdown of one island's municipalities.

    Municipalities are matched by name. Other columns pass through.
    """
    non_null_df = select_observations(observations, year).filter(is_present("valor"))
    return filter_by_island_municipality_names(
        non_null_df.withColumnRenamed("territorio", "municipio"),
        "municipio",
        territories,
        area,
    )


def _filter_by_province(education: DataFrame, prefix: str) -> DataFrame:
    """Filter by province prefix, keeping all rows from sources that have no province column.

    For workbook sources, ``has_province`` indicates per row whether the column exists.
    """
    if "has_province" in education.columns:
        return education.filter(
            ~F.col("has_province") | has_prefix("codigo_provincia", prefix)
        )
    return filter_prefix_if_present(education, "codigo_provincia", prefix)


def prepare_category_rows(
    education: DataFrame,
    year: int = REPORT_YEAR,
    province_prefix: str = PROVINCE,
    mapping: Mapping[str, str] = SHORT_LEVEL_NAMES,
    exclude: Sequence[str] = NON_STUDY_LEVELS,
    period_formats: Sequence[str] = (),
) -> DataFrame:
    """Prepare census rows for ``category_shares``, with cleaned names, recoded levels, ``fecha`` and ``valor``."""
    df = _filter_by_province(education, province_prefix)
    if not period_formats:
        # ISO periods start with the year, so a prefix filter lets the scan skip other years before parsing.
        df = df.filter(to_text("periodo").startswith(f"{year:04d}"))
    cleaned = df.withColumnRenamed("total", "valor").withColumns(
        {
            "municipio": municipality_name(),
            "nivel_estudios": recode("nivel_estudios", mapping),
            "fecha": parse_period("periodo", period_formats),
        }
    )
    return filter_not_in(
        filter_year(cleaned, "fecha", year), "nivel_estudios", exclude
    ).dropna(subset="nivel_estudios")


def unreadable_periods(
    education: DataFrame, period_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the census rows that ``category_shares`` excludes because their period cannot be parsed."""
    return education.filter(parse_period("periodo", period_formats).isNull())


def category_shares(
    education: DataFrame,
    year: int = REPORT_YEAR,
    province_prefix: str = PROVINCE,
    mapping: Mapping[str, str] = SHORT_LEVEL_NAMES,
    exclude: Sequence[str] = NON_STUDY_LEVELS,
    period_formats: Sequence[str] = (),
) -> DataFrame:
    """Return 100% stacked bar chart data: each study level's share of its municipality's students.

    Sex and nationality subtotals are summed together with their detail rows; filter by ``is_detail_row`` first to
    avoid double counting. ``municipio_rank`` is the zero-based bar position in reverse alphabetical order. Levels
    are recoded with ``mapping`` before ``exclude`` applies. Periods must be ISO or match one of ``period_formats``.
    """
    prepared_df = prepare_category_rows(
        education, year, province_prefix, mapping, exclude, period_formats
    )
    sums_df = group_sum(prepared_df, ["municipio", "nivel_estudios"], "valor")
    shares_df = with_group_percent(
        sums_df,
        ["municipio"],
        "valor",
        "porcentaje",
        "total_municipio",
        small_groups=True,
    )
    return ordered_category(materialize(shares_df), "municipio", "municipio_rank")
