"""Education statistics and comparisons with income. Only detail rows are aggregated, to avoid double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.census import filter_detail_rows, count_students, filter_study_rows
from islario.domain.income import current_values
from islario.domain.register import select_valid_register_entries
from islario.domain.vocabulary import INCOME_TYPES, REGION, REPORT_YEAR
from islario.operators.aggregates import group_sum, with_group_total, with_group_percent
from islario.operators.raking import rake
from islario.operators.reshape import rename_columns, union_all
from islario.runtime.location import PathLike
from islario.sources.tables import read_education, read_observations, read_territories


def education_shares_by_group(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute each municipality's education level shares by sex and, separately, by nationality."""
    breakdown_cols = ["sexo", "nacionalidad"]
    counts = filter_detail_rows(
        filter_study_rows(read_education(spark, data_dir))
    ).withColumnRenamed("total", "valor")
    unpivoted = counts.unpivot(
        ["codigo", "anio", "nivel_estudios", "valor"],
        breakdown_cols,
        "breakdown",
        "grupo",
    )
    group_cols = ["codigo", "anio", "breakdown", "grupo"]
    sums = group_sum(unpivoted, [*group_cols, "nivel_estudios"], "valor")
    return with_group_percent(
        sums, group_cols, "valor", "porcentaje", "total_grupo", small_groups=True
    )


def education_territory_rollup(
    spark: SparkSession, data_dir: PathLike, *, region: str = REGION
) -> DataFrame:
    """Roll up student counts and education level shares from municipality to island, province and region."""
    tiers = {
        "municipio": F.concat("cpro", "cmun"),
        "isla": F.col("isla"),
        "provincia": F.col("cpro"),
        "region": F.lit(region),
    }
    areas = (
        select_valid_register_entries(read_territories(spark, data_dir))
        .withColumns(tiers)
        .select("codigo", *tiers)
    )
    students_with_areas = count_students(read_education(spark, data_dir)).join(
        areas, "codigo"
    )
    unpivoted = students_with_areas.unpivot(
        ["anio", "nivel_estudios", "valor"], list(tiers), "tier", "area"
    )
    sums = group_sum(unpivoted, ["tier", "area", "anio", "nivel_estudios"], "valor")
    return with_group_percent(
        sums, ["tier", "area", "anio"], "valor", "porcentaje", small_groups=True
    )


def indicator_long_table(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Union current income values and education level shares into a long-format table of municipal indicators."""
    income = current_values(read_observations(spark, data_dir))
    students = count_students(read_education(spark, data_dir))
    shares = with_group_percent(
        students, ["codigo", "anio"], "valor", "porcentaje", small_groups=True
    )
    sources = {
        "income": rename_columns(
            income, {"tipo_renta": "indicator", "valor": "porcentaje"}
        ),
        "education": rename_columns(
            shares, {"nivel_estudios": "indicator", "valor": "people"}
        ),
    }
    indicators = union_all(
        df.withColumn("source", F.lit(source)) for source, df in sources.items()
    )
    return indicators.select(
        "source", "codigo", "anio", "indicator", "porcentaje", "people", "published_at"
    )


def income_education_correlation(
    spark: SparkSession, data_dir: PathLike, *, min_pairs: int = 3
) -> DataFrame:
    """Compute the yearly correlation between each income type and each education level share across municipalities.

    ``correlation`` is the Pearson coefficient, or null if either variable is constant.
    """
    students = count_students(read_education(spark, data_dir))
    with_totals = with_group_total(
        students, ["codigo", "anio"], "valor", "students", small_groups=True
    ).filter("students > 0")
    shares = with_totals.selectExpr(
        "codigo", "anio", "nivel_estudios", "try_divide(valor, students) AS share"
    )
    pairs = current_values(read_observations(spark, data_dir), types=INCOME_TYPES).join(
        shares, ["codigo", "anio"]
    )
    both_have_variance = F.expr("min(valor) < max(valor) AND min(share) < max(share)")
    # Avoid corr(), which would raise on zero variance before the guard is evaluated.
    pearson = F.expr(
        "try_divide(covar_pop(valor, share), stddev_pop(valor) * stddev_pop(share))"
    )
    return (
        pairs.groupBy("anio", "tipo_renta", "nivel_estudios")
        .agg(
            F.count("*").alias("municipalities"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("municipalities") >= min_pairs)
    )


def education_raking(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    base_year: int = REPORT_YEAR,
    target_year: int = REPORT_YEAR + 1,
    passes: int = 20,
) -> DataFrame:
    """Rake the base year's student counts by municipality and level to the target year's marginal totals.

    Raking (iterative proportional fitting) preserves local structure. Only cells with students in both years are used.
    """
    education = read_education(spark, data_dir)
    in_either_year = F.col("periodo").startswith(f"{base_year:04d}") | F.col(
        "periodo"
    ).startswith(f"{target_year:04d}")
    cells = (
        count_students(education.filter(in_either_year))
        .groupBy("codigo", "nivel_estudios")
        .agg(
            F.sum(F.when(F.col("anio") == base_year, F.col("valor"))).alias("base"),
            F.sum(F.when(F.col("anio") == target_year, F.col("valor"))).alias("target"),
        )
        .filter("base > 0 AND target > 0")
    )
    return rake(
        cells, "codigo", "nivel_estudios", "base", "target", "estimate", passes
    ).drop("target")
