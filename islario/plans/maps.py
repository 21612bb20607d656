"""Choropleth and spatial analysis jobs that join current income values to municipal boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.income import OBSERVATION_KEY, current_values, wide_values
from islario.domain.vocabulary import (
    INCOME_COLUMNS,
    INCOME_TYPES,
    PENSIONS,
    REPORT_YEAR,
)
from islario.functions import geometry
from islario.operators.aggregates import assign_quantile_classes
from islario.operators.breaks import compute_natural_breaks
from islario.operators.charts import scale_continuous
from islario.operators.graph import (
    symmetrize_edges,
    connected_components,
    impute_from_neighbours,
)
from islario.operators.joins import join_lookup, join_aggregate
from islario.operators.ordering import distinct_values, ordered_category
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sinks.geojson import write_geojson
from islario.sinks.results import resolve_output_folder
from islario.sources.geojson import read_geojson
from islario.sources.tables import read_boundaries, read_observations, read_table
from islario.spatial.borders import find_neighbours, build_spanning_links
from islario.spatial.raster import rasterize
from islario.spatial.tiles import render_tiles

# Number of equal-width percentage bands. Neighbours in the same band belong to the same zone.
_BANDS = 10


def _read_income_values(
    spark: SparkSession, data_dir: PathLike, year: int, income_type: str
) -> DataFrame:
    return current_values(
        read_observations(spark, data_dir), year, [income_type]
    ).select("codigo", "valor")


def _materialize_standard_values(
    spark: SparkSession, data_dir: PathLike, year: int | None = None
) -> DataFrame:
    """Return the current values of the five income types, materialized because callers read them more than once."""
    values = current_values(read_observations(spark, data_dir), year, INCOME_TYPES)
    return materialize(values.drop("published_at")).frame


def _read_boundary_codes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    return (
        read_table(spark, data_dir, "boundaries").select("codigo").dropna().distinct()
    )


def _explode_income_types(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tipo_renta", F.explode(F.lit(list(INCOME_TYPES))))


def choropleth_year_frames(
    spark: SparkSession, data_dir: PathLike, *, classes: int = 5
) -> DataFrame:
    """Build choropleth data for every year, with quantile colour classes per income type shared across years."""
    values = _materialize_standard_values(spark, data_dir)
    drawable = read_boundaries(spark, data_dir).filter(
        F.isnotnull("codigo") & geometry.has_outline("geometry")
    )
    codes = materialize(drawable.select("codigo").distinct()).frame
    mapped_values = values.join(codes, "codigo", "left_semi")
    classified = assign_quantile_classes(
        mapped_values, ["tipo_renta"], "valor", classes, "color_class"
    )
    # Explode each code into one row per year index and join on that index, to avoid collecting the list of years.
    years = materialize(distinct_values(values, "anio"))
    year_lookup = ordered_category(years, "anio", "step")
    code_steps = codes.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(years.rows - 1)))
    )
    frames = _explode_income_types(code_steps.join(year_lookup, "step").drop("step"))
    return frames.join(classified.hint("merge"), OBSERVATION_KEY, "left")


def choropleth_natural_breaks(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    year: int = REPORT_YEAR,
    classes: int = 5,
) -> DataFrame:
    """Compute natural-breaks colour classes for each map panel."""
    values = current_values(read_observations(spark, data_dir), year, INCOME_TYPES)
    return compute_natural_breaks(values, "tipo_renta", INCOME_TYPES, "valor", classes)


def choropleth_raster(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    year: int = REPORT_YEAR,
    income_type: str = PENSIONS,
    cells_per_unit: float = 100.0,
) -> DataFrame:
    """Rasterize one map panel into a pixel grid, for maps too large to render as polygons."""
    cells = rasterize(read_boundaries(spark, data_dir), cells_per_unit, ["codigo"])
    return cells.join(
        _read_income_values(spark, data_dir, year, income_type), "codigo", "left"
    ).select(*cells.columns, "valor")


def choropleth_tiles(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    year: int = REPORT_YEAR,
    income_type: str = PENSIONS,
    cells_per_unit: float = 100.0,
) -> DataFrame:
    """Render one map panel as 256x256 PNG tiles with a shared colour scale."""
    cells = choropleth_raster(
        spark,
        data_dir,
        year=year,
        income_type=income_type,
        cells_per_unit=cells_per_unit,
    )
    pixels = materialize(cells.select("cell_x", "cell_y", "valor")).frame
    return render_tiles(scale_continuous(pixels, "valor", "fill"), "fill")


def choropleth_geojson_export(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export the drawable features and their income percentages as GeoJSON for other mapping tools.

    Overwrites ``<output_dir>/choropleth_geojson``. Returns the features as read back from the exported files.
    """
    drawable = read_boundaries(spark, data_dir).filter(geometry.has_outline("geometry"))
    features = join_lookup(
        drawable,
        wide_values(read_observations(spark, data_dir), year),
        "codigo",
        "feature_id",
        "left",
    )
    features = features.select(
        "feature_id", "codigo", "nombre", *INCOME_COLUMNS.values(), "geometry"
    )
    path = resolve_output_folder(spark, data_dir, output_dir) / "choropleth_geojson"
    write_geojson(features, path)
    return read_geojson(spark, path, features.drop("geometry").schema).select(
        "feature_id",
        "codigo",
        "nombre",
        F.col("geometry.type").alias("geometry_type"),
        geometry.count_positions(geometry.polygons("geometry")).alias("positions"),
        *INCOME_COLUMNS.values(),
    )


def _with_neighbour_stats(
    spark: SparkSession, data_dir: PathLike, year: int | None = None
) -> DataFrame:
    """Return the current values that have neighbouring values, with their count (``degree``) and sum (``around``)."""
    values = _materialize_standard_values(spark, data_dir, year)
    edges = symmetrize_edges(
        find_neighbours(read_boundaries(spark, data_dir)), "codigo", "neighbour"
    )
    neighbour_values = edges.join(
        values.withColumnRenamed("codigo", "neighbour"), "neighbour"
    )
    stats = neighbour_values.groupBy(*OBSERVATION_KEY).agg(
        F.expr("count(1) AS degree"), F.expr("sum(valor) AS around")
    )
    return values.join(stats, OBSERVATION_KEY)


def income_spatial_autocorrelation(
    spark: SparkSession, data_dir: PathLike
) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of neighbouring municipalities, per year and income type."""
    # Express the mean cross product of neighbours' deviations as covariances, to avoid a second pass for the mean.
    cross_product_sql = (
        "covar_pop(valor, around) - avg(valor) * covar_pop(valor, degree)"
    )
    morans_i = F.expr(f"try_divide({cross_product_sql}, avg(degree) * var_pop(valor))")
    return (
        _with_neighbour_stats(spark, data_dir)
        .groupBy("anio", "tipo_renta")
        .agg(
            F.expr("count(1) AS municipalities"),
            F.expr("sum(degree) div 2 AS pairs"),
            F.when(F.min("valor") < F.max("valor"), morans_i).alias("morans_i"),
        )
    )


def income_hot_spots(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Detect hot spots, cold spots and spatial outliers in the income percentages.

    ``score`` and ``neighbour_score`` are the z-scores of the municipality's value and of its neighbours' mean,
    relative to all municipalities with neighbouring values. ``pattern`` is ``'hot'`` if both are >= 1, ``'cold'`` if
    both are <= -1, ``'outlier'`` if ``abs(score) >= 1`` and the two have opposite signs, and null otherwise.
    """
    values = materialize(_with_neighbour_stats(spark, data_dir, year)).frame
    stddev = F.expr("IF(min(valor) < max(valor), stddev_pop(valor), NULL) AS spread")
    type_stats = values.groupBy("tipo_renta").agg(F.avg("valor").alias("mean"), stddev)
    with_stats = values.join(materialize(type_stats).frame, "tipo_renta")
    pattern_sql = """
        CASE WHEN least(score, neighbour_score) >= 1 THEN 'hot'
             WHEN greatest(score, neighbour_score) <= -1 THEN 'cold'
             WHEN abs(score) >= 1 AND score * neighbour_score < 0 THEN 'outlier'
        END"""
    z_scores = [
        "(valor - mean) / spread AS score",
        "(around / degree - mean) / spread AS neighbour_score",
    ]
    return with_stats.selectExpr("codigo", "tipo_renta", "valor", *z_scores).withColumn(
        "pattern", F.expr(pattern_sql)
    )


def contiguous_income_zones(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    year: int = REPORT_YEAR,
    income_type: str = PENSIONS,
) -> DataFrame:
    """Group neighbouring municipalities in the same ten-point band into zones, identified by their smallest code."""
    band = F.expr(
        f"int(floor(least(greatest(valor / {100 // _BANDS}, 0), {_BANDS - 1})))"
    )
    values = _read_boundary_codes(spark, data_dir).join(
        _read_income_values(spark, data_dir, year, income_type), "codigo"
    )
    nodes = materialize(values.withColumn("band", band)).frame
    edges = build_spanning_links(
        join_lookup(read_boundaries(spark, data_dir), nodes, "codigo", "feature_id"),
        "band",
    )
    components = connected_components(edges).withColumnRenamed("node", "codigo")
    labelled = nodes.join(components, "codigo", "left").withColumn(
        "label", F.coalesce("label", "codigo")
    )
    labelled = materialize(labelled).frame
    zones = labelled.groupBy("label").agg(
        F.min("codigo").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return join_aggregate(labelled, zones, ["label"]).drop("label")


def map_gap_fill(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Impute missing municipal values from their neighbours, propagating inwards through suppressed areas.

    ``wave`` is the number of hops from a municipality to the nearest observed value.
    """
    values = current_values(read_observations(spark, data_dir), year, INCOME_TYPES)
    nodes = _explode_income_types(_read_boundary_codes(spark, data_dir)).join(
        values, ["codigo", "tipo_renta"], "left"
    )
    return impute_from_neighbours(
        nodes,
        find_neighbours(read_boundaries(spark, data_dir)),
        "codigo",
        "tipo_renta",
        "valor",
    )
