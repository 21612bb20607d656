"""Income statistics across all municipalities and years.

These jobs use current values, deduplicated to one row per municipality, income type and year. The size of a
window partition over one series is therefore bounded by the number of years.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from islario.domain.census import count_population
from islario.domain.income import (
    PRECEDENCE_COLUMNS,
    current_values,
    select_published_values,
    select_territory_values,
    wide_values,
)
from islario.domain.register import select_valid_register_entries
from islario.domain.vocabulary import INCOME_COLUMNS, REGION
from islario.functions.columns import with_pushdown_barrier
from islario.operators.aggregates import (
    distribution_median,
    latest_per_key,
    top_n_per_group,
    value_distribution,
)
from islario.operators.ordering import distinct_values, number_rows
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.tables import read_education, read_observations, read_territories

SERIES_KEY = ["codigo", "tipo_renta"]
ISLAND_FIGURE_KEY = ["isla", "anio", "tipo_renta"]

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _read_island_values(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the current values of registered municipalities, with ``isla`` and ``nombre`` from the register."""
    register_df = select_valid_register_entries(
        read_territories(spark, data_dir)
    ).select("codigo", "isla", "nombre")
    return current_values(read_observations(spark, data_dir)).join(
        register_df, "codigo"
    )


def island_income_by_year(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Aggregate municipal values by island, year and income type: count, mean, exact median, min and max."""
    distribution_df = value_distribution(
        _read_island_values(spark, data_dir), ISLAND_FIGURE_KEY, "valor"
    )
    return distribution_df.groupBy(*ISLAND_FIGURE_KEY).agg(
        F.expr("sum(copies) AS municipalities"),
        F.expr("sum(valor * copies) / sum(copies) AS mean_valor"),
        distribution_median("valor").alias("median_valor"),
        F.expr("min(valor) AS min_valor"),
        F.expr("max(valor) AS max_valor"),
    )


def island_top_municipalities(
    spark: SparkSession, data_dir: PathLike, *, places: int = 5
) -> DataFrame:
    """Return the top ``places`` municipalities by income share for each island, year and income type."""
    values_df = _read_island_values(spark, data_dir)
    top_df = top_n_per_group(
        values_df, ISLAND_FIGURE_KEY, [F.desc("valor"), "codigo"], places, "place"
    )
    return top_df.select(*ISLAND_FIGURE_KEY, "place", "codigo", "nombre", "valor")


def population_weighted_income(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Estimate each island's income composition by weighting its municipalities by that year's census population."""
    population_df = count_population(read_education(spark, data_dir)).filter(
        "people > 0"
    )
    return (
        _read_island_values(spark, data_dir)
        .join(population_df, ["codigo", "anio"])
        .groupBy(*ISLAND_FIGURE_KEY)
        .agg(
            F.expr("count(1) AS municipalities"),
            F.expr("sum(people) AS people"),
            F.expr("sum(valor * people) / sum(people) AS weighted_valor"),
        )
    )


def municipal_income_trends(
    spark: SparkSession, data_dir: PathLike, *, region: str = REGION
) -> DataFrame:
    """Compute each municipal value's year-over-year change and difference from the region, in percentage points."""
    observations_df = read_observations(spark, data_dir)
    join_keys = ["anio", "tipo_renta"]
    region_df = latest_per_key(
        select_territory_values(observations_df, region).select(
            *join_keys, *PRECEDENCE_COLUMNS
        ),
        join_keys,
        PRECEDENCE_COLUMNS,
    )
    # Materialize the regional values so Spark knows their size and can avoid a shuffle on low-cardinality keys.
    region_df = materialize(
        region_df.selectExpr(*join_keys, "valor AS region_valor")
    ).frame
    window = Window.partitionBy(*SERIES_KEY).orderBy("anio")
    yoy_change = F.when(
        F.lag("anio").over(window) + 1 == F.col("anio"),
        F.col("valor") - F.lag("valor").over(window),
    )
    trends_df = current_values(observations_df).withColumn("yearly_change", yoy_change)
    return trends_df.join(region_df, join_keys, "left").selectExpr(
        *SERIES_KEY,
        "anio",
        "valor",
        "yearly_change",
        "region_valor",
        "valor - region_valor AS region_gap",
    )


def income_wide_table(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Pivot to one row per municipality and year, with a column per income type and the highest-valued type."""
    max_value = F.greatest(*INCOME_COLUMNS.values())
    leading_type = F.coalesce(
        *(
            F.when(F.col(name) == max_value, label)
            for label, name in INCOME_COLUMNS.items()
        )
    )
    return wide_values(read_observations(spark, data_dir)).withColumn(
        "leading_type", leading_type
    )


def income_series_outliers(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    threshold: float = 3.5,
    min_years: int = 5,
) -> DataFrame:
    """Detect values far from their series' median, such as misplaced decimal points, that would distort a chart scale.

    Distance is measured using the median absolute deviation (MAD), which is robust to outliers.
    """

    def median_sql(sorted_col: str) -> str:
        return f"(get({sorted_col}, (size({sorted_col}) - 1) div 2) + get({sorted_col}, size({sorted_col}) div 2)) / 2"

    grouped = current_values(read_observations(spark, data_dir)).groupBy(*SERIES_KEY)
    points_df = (
        grouped.agg(F.expr("collect_list(struct(anio, valor)) AS points"))
        .filter(F.size("points") >= min_years)
        .selectExpr("*", "sort_array(points.valor) AS ordered")
        .selectExpr("*", f"{median_sql('ordered')} AS median_valor")
        .selectExpr(
            "*",
            "sort_array(transform(ordered, valor -> abs(valor - median_valor))) AS deviations",
        )
        .withColumn("mad", with_pushdown_barrier(F.expr(median_sql("deviations"))))
        .selectExpr(*SERIES_KEY, "inline(points)", "median_valor", "mad")
    )
    deviation = F.col("valor") - F.col("median_valor")
    outliers_df = points_df.filter(
        (F.col("mad") > 0)
        & (F.abs(deviation) > threshold * MAD_TO_SIGMA * F.col("mad"))
    )
    return outliers_df.withColumn(
        "score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("mad"))
    )


def income_series_gap_fill(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Fill missing years within each series by linear interpolation, matching the line drawn by the trend chart.

    Only years in which some municipality has a value are filled, so one outlier year cannot inflate the row count.
    """
    values_df = materialize(
        current_values(read_observations(spark, data_dir)).drop("published_at")
    ).frame
    calendar_df = number_rows(distinct_values(values_df, "anio"), ["anio"], "step")
    window = Window.partitionBy(*SERIES_KEY).orderBy("anio")
    intervals_df = values_df.join(calendar_df, "anio").select(
        *SERIES_KEY,
        F.struct("step", "anio", "valor").alias("last"),
        F.lead(F.struct("step", "anio", "valor")).over(window).alias("next"),
    )
    steps_df = intervals_df.selectExpr(
        "*", "explode(sequence(last.step, coalesce(next.step - 1, last.step))) AS step"
    )
    interpolation_sql = "last.valor + (next.valor - last.valor) * (anio - last.anio) / (next.anio - last.anio)"
    return steps_df.join(calendar_df, "step").selectExpr(
        *SERIES_KEY,
        "anio",
        f"IF(anio = last.anio, last.valor, {interpolation_sql}) AS valor",
        "anio != last.anio AS filled",
    )


def income_trend_forecast(
    spark: SparkSession, data_dir: PathLike, *, horizon: int = 2, min_years: int = 4
) -> DataFrame:
    """Fit a least-squares line to each municipal series and extrapolate ``horizon`` years past its last year."""
    regression_df = (
        current_values(read_observations(spark, data_dir))
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(1) AS years_used"),
            F.expr("max(anio) AS last_year"),
            F.expr("avg(anio) AS mean_year"),
            F.expr("avg(valor) AS mean_valor"),
            F.expr("regr_slope(valor, anio) AS slope"),
        )
        .filter(F.col("years_used") >= min_years)
    )
    future_df = regression_df.selectExpr(
        "*", f"explode(sequence(last_year + 1, last_year + {horizon}, 1)) AS anio"
    )
    return future_df.selectExpr(
        *SERIES_KEY,
        "anio",
        "mean_valor + slope * (anio - mean_year) AS forecast",
        "years_used",
    )


def approx_income_quantiles(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute approximate quantiles of all published municipal percentages per year and type, for bands and legends."""
    quantiles = F.percentile_approx(
        "valor", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grouped = select_published_values(read_observations(spark, data_dir)).groupBy(
        "anio", "tipo_renta"
    )
    return grouped.agg(
        F.count("*").alias("n"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
