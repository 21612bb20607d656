"""Jobs that precompute the report's chart layouts, so that a plotting tool only has to render them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain import analyses
from islario.domain.census import municipality_name
from islario.domain.vocabulary import (
    INCOME_TYPES,
    ISLAND,
    PROVINCE,
    REGION,
    REPORT_YEAR,
)
from islario.functions.geometry import extract_ordinates
from islario.operators import charts
from islario.operators.joins import join_aggregate
from islario.operators.ordering import number_rows
from islario.operators.reshape import union_all
from islario.operators.ticks import expand_range, scale_breaks
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.runtime.session import run_concurrently
from islario.sources.tables import (
    read_boundaries,
    read_education,
    read_observations,
    read_table,
    read_territories,
)
from islario.spatial.shapes import explode_parts, filter_polygon_parts

# The ``choropleth_panels`` columns that hold the lower and upper bound of each map scale.
_MAP_SCALES = {
    "x": ("min_x", "max_x"),
    "y": ("min_y", "max_y"),
    "fill": ("min_valor", "max_valor"),
}


def trend_line_series(
    spark: SparkSession, data_dir: PathLike, *, territory: str = REGION
) -> DataFrame:
    """Lay out the trend chart: an ordered path and a colour index for each income type."""
    points_df = analyses.measure_trend(
        read_observations(spark, data_dir), territory
    ).dropna(subset="tipo_renta")
    paths_df = charts.order_line_points(
        points_df.drop("territorio"), "anio", "valor", "tipo_renta"
    )
    coloured_df = charts.scale_discrete(paths_df, "tipo_renta", "color_slot")
    return coloured_df.select("tipo_renta", "point_idx", "anio", "valor", "color_slot")


def year_dodged_bars(
    spark: SparkSession, data_dir: PathLike, *, territory: str = REGION
) -> DataFrame:
    """Lay out the grouped bar chart, dividing each year's width among the income types present in that year."""
    bars_df = analyses.measure_by_period(read_observations(spark, data_dir), territory)
    return charts.dodge_bars(bars_df.drop("territorio"), "anio", "tipo_renta")


def island_stacked_bars(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    island: str = ISLAND,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Lay out an island's income composition as one stacked bar per municipality."""
    composition_df = analyses.area_composition(
        read_observations(spark, data_dir),
        read_territories(spark, data_dir),
        island,
        year,
    )
    values_df = composition_df.select("municipio", "tipo_renta", "valor").dropna(
        subset="tipo_renta"
    )
    segments_df = charts.stack_bars(values_df, "municipio", "valor", "tipo_renta")
    layout_df = charts.scale_discrete(
        charts.assign_axis_positions(segments_df, "municipio", "bar_pos"),
        "tipo_renta",
        "fill_slot",
    )
    return layout_df.select(
        "municipio",
        "segment_idx",
        "tipo_renta",
        "valor",
        "bar_pos",
        "y_start",
        "y_end",
        "fill_slot",
    )


def education_stacked_bars(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    province: str = PROVINCE,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Lay out the education-level shares as 100% stacked bars, one per municipality that has students."""
    shares_df = analyses.category_shares(
        read_education(spark, data_dir), year, province
    )
    percentages_df = shares_df.drop("valor", "total_municipio").dropna(
        subset="porcentaje"
    )
    segments_df = charts.stack_bars(
        percentages_df, "municipio", "porcentaje", "nivel_estudios"
    ).drop("segment_idx")
    return charts.scale_discrete(segments_df, "nivel_estudios", "fill_slot")


def _filled_outlines(features: DataFrame, data_dir: PathLike, year: int) -> DataFrame:
    """Return one row per drawable polygon, panel and distinct value of the polygon's municipality."""
    values_df = analyses.select_map_values(
        read_observations(features.sparkSession, data_dir), year, INCOME_TYPES
    )
    return analyses.join_outlines_with_values(
        features, values_df.distinct(), INCOME_TYPES
    )


def choropleth_paths(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the map's drawable paths: the ordered outline and fill value of each polygon in each panel."""
    outlines_df = _filled_outlines(read_boundaries(spark, data_dir), data_dir, year)
    coordinate_cols = (
        extract_ordinates("outline", axis).alias(name)
        for axis, name in enumerate(("xs", "ys"))
    )
    return outlines_df.select(
        "poly_id", "codigo", "categoria", "valor", *coordinate_cols
    )


def choropleth_fill_scale(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Normalise the map values to a colour scale from 0 to 1 shared by all panels."""
    outlines_df = _filled_outlines(
        read_table(spark, data_dir, "boundaries"), data_dir, year
    )
    return charts.scale_continuous(
        outlines_df.select("poly_id", "categoria", "valor"), "valor", "fill"
    )


def choropleth_panels(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each map panel's position, axis ranges, filled polygon count and value range."""
    outlines_df = filter_polygon_parts(explode_parts(read_boundaries(spark, data_dir)))
    extents_df = outlines_df.groupBy("codigo").agg(
        F.count("*").alias("pieces"),
        F.min(F.array_min(extract_ordinates("outline", 0))).alias("west"),
        F.max(F.array_max(extract_ordinates("outline", 0))).alias("east"),
        F.min(F.array_min(extract_ordinates("outline", 1))).alias("south"),
        F.max(F.array_max(extract_ordinates("outline", 1))).alias("north"),
    )
    values_df = analyses.select_map_values(
        read_observations(spark, data_dir), year, INCOME_TYPES
    )
    ranges_df = values_df.groupBy("codigo", "categoria").agg(
        F.min("valor").alias("low"), F.max("valor").alias("high")
    )
    panel_extents_df = extents_df.withColumn(
        "categoria", F.explode(F.lit(list(INCOME_TYPES)))
    )
    return charts.facet_panels(
        panel_extents_df.join(ranges_df, ["codigo", "categoria"], "left"),
        "categoria",
        ("west", "east"),
        ("south", "north"),
        F.expr("sum(pieces) AS pieces"),
        F.expr("sum(IF(low IS NULL, 0, pieces)) AS filled_pieces"),
        F.expr("min(low) AS min_valor"),
        F.expr("max(high) AS max_valor"),
    )


def _compute_scale_ranges(
    marks_df: DataFrame, group_cols: list[str], **scales: tuple[str, str]
) -> DataFrame:
    """Compute ``lo`` and ``hi`` per group and ``scale`` from each scale's lower and upper bound expressions."""
    range_exprs = [
        f"('{name}' AS scale, double(min({lo})) AS lo, double(max({hi})) AS hi)"
        for name, (lo, hi) in scales.items()
    ]
    return (
        marks_df.groupBy(*group_cols)
        .agg(F.expr(f"array({', '.join(range_exprs)}) AS each"))
        .selectExpr(*group_cols, "inline(each)")
    )


def _compute_breaks(ranges_df: DataFrame, ticks: int) -> DataFrame:
    """Compute scale breaks, padding axis ranges by 5% and leaving colour legend ranges unpadded."""
    return scale_breaks(
        expand_range(ranges_df, F.when(F.col("scale") == "fill", 0.0).otherwise(0.05)),
        ticks,
    )


def chart_scale_breaks(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    territory: str = REGION,
    island: str = ISLAND,
    province: str = PROVINCE,
    year: int = REPORT_YEAR,
    ticks: int = 5,
) -> DataFrame:
    """Compute about ``ticks`` round, labelled breaks for every continuous axis and the legend of the five charts.

    ``chart`` is the name of the chart's layout job. ``lo`` and ``hi`` are the scale limits: the min and max of the
    marks, padded by 5% of the range for axes. A scale without values produces no rows.
    """
    observations_df = read_observations(spark, data_dir)
    panels_df, shares_df = run_concurrently(
        spark,
        partial(choropleth_panels, spark, data_dir, year=year),
        partial(
            analyses.category_shares, read_education(spark, data_dir), year, province
        ),
    )
    valid_df = observations_df.dropna(subset="medidas_es")
    composition_df = analyses.area_composition(
        valid_df, read_territories(spark, data_dir), island, year
    )
    bar_bounds = ("least(valor, 0)", "greatest(valor, 0)")
    stack_bounds = ("bottom", "top")
    ranges_by_chart = {
        "trend_line_series": _compute_scale_ranges(
            analyses.measure_trend(valid_df, territory),
            [],
            x=("anio",) * 2,
            y=("valor",) * 2,
        ),
        "year_dodged_bars": _compute_scale_ranges(
            analyses.measure_by_period(valid_df, territory), [], y=bar_bounds
        ),
        "island_stacked_bars": _compute_scale_ranges(
            charts.stack_extents(composition_df, "municipio", "valor"),
            [],
            y=stack_bounds,
        ),
        "education_stacked_bars": _compute_scale_ranges(
            charts.stack_extents(shares_df, "municipio", "porcentaje"),
            [],
            y=stack_bounds,
        ),
        "choropleth_panels": _compute_scale_ranges(panels_df, [], **_MAP_SCALES),
    }
    range_dfs = (
        ranges_df.select(F.lit(chart).alias("chart"), "*")
        for chart, ranges_df in ranges_by_chart.items()
    )
    return _compute_breaks(materialize(union_all(range_dfs)).frame, ticks)


def choropleth_panel_breaks(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR, ticks: int = 5
) -> DataFrame:
    """Compute round, labelled breaks for each map panel independently, for panels drawn with their own legend."""
    return _compute_breaks(
        _compute_scale_ranges(
            choropleth_panels(spark, data_dir, year=year), ["categoria"], **_MAP_SCALES
        ),
        ticks,
    )


def category_orders(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return every possible axis or legend label with its row count and its ascending and descending rank."""
    income_df = (
        read_observations(spark, data_dir)
        .groupBy("territorio_es", "medidas_es")
        .count()
    )
    # Aggregate the raw labels first, so that cleaning runs once per label rather than once per row.
    census_df = (
        read_education(spark, data_dir).groupBy("municipio", "nivel_estudios").count()
    )
    source_dfs = income_df.toDF(
        "territorio", "tipo_renta", "count"
    ), census_df.withColumn("municipio", municipality_name())
    unpivoted_dfs = [
        source_df.unpivot("count", None, "dimension", "label")
        for source_df in source_dfs
    ]
    grouped = (
        unpivoted_dfs[0]
        .unionByName(unpivoted_dfs[1])
        .dropna(subset="label")
        .groupBy("dimension", "label")
    )
    ranked_df = number_rows(
        grouped.agg(F.sum("count").alias("row_count")), ["label"], "slot", ["dimension"]
    )
    label_counts_df = ranked_df.groupBy("dimension").agg(F.count("*").alias("labels"))
    return join_aggregate(ranked_df, label_counts_df, ["dimension"]).selectExpr(
        *ranked_df.columns, "labels - 1 - slot AS reverse_rank"
    )
