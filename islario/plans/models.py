"""Machine learning jobs on the municipalities' income mix.

A profile is a municipality's five current percentages for one year. All five must be non-null and between 0 and 100.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.census import filter_detail_rows
from islario.domain.income import current_values, build_income_profiles
from islario.domain.vocabulary import (
    INCOME_COLUMNS,
    PENSIONS,
    REPORT_YEAR,
    SUBTOTAL_LABEL,
)
from islario.operators.aggregates import with_group_total
from islario.operators.clustering import kmeans
from islario.operators.linear import with_pca_scores
from islario.operators.nearest import find_nearest_neighbours
from islario.operators.regression import fit_robust_ridge
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.tables import read_education, read_observations

PROFILE = list(INCOME_COLUMNS.values())

# Municipalities whose code is a multiple of this are held out from training.
HOLD_OUT_EVERY = 5


def similar_municipalities(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR, peers: int = 5
) -> DataFrame:
    """Find each municipality's nearest neighbours by exact Euclidean distance between profiles."""
    return find_nearest_neighbours(
        build_income_profiles(read_observations(spark, data_dir), year),
        "codigo",
        PROFILE,
        peers,
    )


def income_profile_clusters(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    year: int = REPORT_YEAR,
    clusters: int = 4
) -> DataFrame:
    """Cluster the municipalities by profile with k-means, for a single summary map."""
    return kmeans(
        build_income_profiles(read_observations(spark, data_dir), year),
        PROFILE,
        clusters,
    ).drop(*PROFILE)


def income_mix_components(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Project each profile onto the first two principal components, both oriented to load positively on wages."""
    profiles = build_income_profiles(read_observations(spark, data_dir), year)
    return with_pca_scores(profiles, PROFILE, axes=2, positive="sueldos").drop(*PROFILE)


def level_shares(education: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Return the codes with census rows in ``year``, and every municipality's ``share`` of each education level.

    All periods are pooled because the distribution changes slowly, while individual counts are noisy or suppressed.
    Levels with no people are omitted.
    """
    people = F.sum(
        F.when(F.col("nivel_estudios") != SUBTOTAL_LABEL, F.greatest("total", F.lit(0)))
    )
    counts = filter_detail_rows(education).groupBy("codigo", "nivel_estudios")
    counts = materialize(
        counts.agg(
            people.alias("people"), F.bool_or(F.col("anio") == year).alias("counted")
        )
    ).frame
    with_totals = with_group_total(
        counts.filter("people > 0"), ["codigo"], "people", "whole"
    )
    shares = with_totals.selectExpr(
        "codigo", "nivel_estudios", "people / whole AS share"
    )
    return counts.filter("counted").select("codigo").distinct(), shares


def income_from_education_model(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    year: int = REPORT_YEAR,
    income_type: str = PENSIONS
) -> DataFrame:
    """Predict an income percentage from census data, for municipalities whose income values are suppressed.

    Fits a robust ridge regression to the ``'train'`` rows, with the shares of all education levels as features.
    ``'test'`` rows are held out for evaluation, and ``'unlabelled'`` rows are the ones that need a prediction.
    """
    census_codes, shares = level_shares(read_education(spark, data_dir), year)
    values = current_values(
        read_observations(spark, data_dir), year, [income_type]
    ).filter("valor BETWEEN 0 AND 100")
    is_held_out = F.col("codigo") % HOLD_OUT_EVERY == 0
    role = (
        F.when(F.isnull("actual"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    labelled = census_codes.join(
        values.selectExpr("codigo", "valor AS actual"), "codigo", "left"
    )
    dataset = materialize(labelled.withColumn("role", role)).frame
    model = fit_robust_ridge(
        shares, dataset.filter("role = 'train'").select("codigo", "actual")
    )
    clamp_sql = "CASE WHEN estimate < 0 THEN 0 WHEN estimate > 100 THEN 100 ELSE estimate END AS predicted"
    return model.predict(dataset, shares, "estimate").selectExpr(
        "codigo", "role", "actual", clamp_sql
    )
