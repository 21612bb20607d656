"""Data quality jobs that check for issues that can make the charts misleading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from islario.domain.census import is_detail_row, municipality_name
from islario.domain.income import (
    OBSERVATION_KEY,
    current_values,
    select_municipal_observations,
)
from islario.domain.records import income_records
from islario.domain.register import select_valid_register_entries
from islario.domain.vocabulary import INCOME_TYPES, SUBTOTAL_LABEL
from islario.functions.codes import extract_label_code, extract_municipal_code
from islario.functions.columns import with_pushdown_barrier
from islario.functions.dates import extract_period_year
from islario.functions.numbers import nan_to_null, sum_or_zero
from islario.operators.fuzzy import fuzzy_match_names
from islario.operators.grouping import aggregate_by_key
from islario.operators.joins import join_aggregate
from islario.operators.reshape import union_all
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.deliveries import read_delivery
from islario.sources.tables import (
    read_education,
    read_observations,
    read_table,
    read_territories,
)

# Maximum rounding error in the sum of five percentages, each rounded to one decimal place.
ROUNDING_ALLOWANCE = 0.25

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def income_share_sum_check(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find municipalities and years whose five percentages are incomplete, out of range or do not sum to 100."""
    values = current_values(read_observations(spark, data_dir), types=INCOME_TYPES)
    problem = (
        F.when(F.count("*") < len(INCOME_TYPES), "incomplete")
        .when((F.min("valor") < 0) | (F.max("valor") > 100), "out_of_range")
        .when(F.abs(F.sum("valor") - 100) > ROUNDING_ALLOWANCE, "bad_sum")
    )
    checked = values.groupBy("codigo", "anio").agg(
        F.count("*").cast("int").alias("types"),
        F.sum("valor").alias("valor_sum"),
        problem.alias("problem"),
    )
    return checked.filter("problem IS NOT NULL")


def _count_variants(rows: DataFrame) -> DataFrame:
    # Emit each row twice, once with its code and once with its value, so one aggregation deduplicates both.
    stacked = rows.selectExpr(
        *OBSERVATION_KEY,
        "stack(2, territorio_code, NULL, NULL, valor) AS (code, value)",
    )
    variants = stacked.groupBy(*OBSERVATION_KEY, "code", "value").agg(
        F.count("code").alias("coded_rows")
    )
    return variants.groupBy(*OBSERVATION_KEY).agg(
        F.expr("sum(coded_rows) AS row_count"),
        F.expr("count(code) AS code_forms"),
        F.expr("count_if(code IS NULL) AS distinct_values"),
    )


def income_join_key_collisions(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find duplicate observation keys, which fan out the join to map vertices, and classify the cause.

    ``cause`` is the first that applies: ``'code_forms'`` for inconsistently formatted codes, ``'values'`` for
    revisions, or ``'repeats'``.
    """
    observations = select_municipal_observations(
        read_observations(spark, data_dir)
    ).select(*OBSERVATION_KEY, "territorio_code", "valor")
    key_counts = aggregate_by_key(observations, OBSERVATION_KEY, _count_variants)
    cause = F.when(F.col("code_forms") > 1, "code_forms").when(
        F.col("distinct_values") > 1, "values"
    )
    return key_counts.filter("row_count > 1").withColumn(
        "cause", cause.otherwise("repeats")
    )


def code_coverage_audit(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count rows per municipality code in each of the four sources, to diagnose blank areas and unmapped values."""
    income = read_observations(spark, data_dir).groupBy("territorio_code").count()
    census = read_education(spark, data_dir).groupBy("municipio").count()
    counts = {
        "register_rows": select_valid_register_entries(
            read_territories(spark, data_dir)
        ).select("codigo", F.lit(1)),
        "income_rows": income.select(
            extract_municipal_code("territorio_code"), "count"
        ),
        "features": read_table(spark, data_dir, "boundaries").select(
            "codigo", F.lit(1)
        ),
        "education_rows": census.select(extract_label_code("municipio"), "count"),
    }
    stacked = union_all(df.toDF("codigo", name) for name, df in counts.items())
    sums = [sum_or_zero(name).alias(name) for name in counts]
    # Filter on the count rather than the code, since a predicate on the code would be pushed down to every input row.
    totals = stacked.groupBy("codigo").agg(F.count("codigo").alias("coded"), *sums)
    return totals.filter("coded > 0").select(
        "codigo", *counts, (F.least(*counts) > 0).alias("complete")
    )


def island_name_join_audit(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find where joining municipalities to islands by name, as the report does, differs from joining by code.

    ``problem`` is ``'name_only'`` for rows that the report wrongly includes and ``'code_only'`` for those it misses.
    """
    territory_cols = ["territorio_code", "territorio_es"]
    territories = read_territories(spark, data_dir)
    observations = read_observations(spark, data_dir).dropna(subset=territory_cols)
    counts = observations.groupBy(*territory_cols).agg(F.count("*").alias("row_count"))
    with_code = counts.withColumn("codigo", extract_municipal_code("territorio_code"))
    islands = select_valid_register_entries(territories).selectExpr(
        "codigo", "isla AS coded_isla"
    )
    with_island = materialize(with_code.join(islands, "codigo", "left")).frame

    names = territories.selectExpr("nombre AS territorio_es", "isla").distinct()
    name_only = with_island.join(names, "territorio_es").filter(
        "NOT isla <=> coded_isla"
    )
    matched_by_code = with_island.filter("coded_isla IS NOT NULL").withColumn(
        "isla", F.col("coded_isla")
    )
    code_only = join_aggregate(
        matched_by_code, names, ["territorio_es", "isla"], "left_anti"
    )
    return union_all(
        df.select("isla", *territory_cols, F.lit(problem).alias("problem"), "row_count")
        for problem, df in (("name_only", name_only), ("code_only", code_only))
    )


def territory_name_matches(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Suggest a register name within an edit distance of two for each municipality name with no exact match."""
    territories = read_territories(spark, data_dir)
    municipal_observations = read_observations(spark, data_dir).filter(
        extract_municipal_code("territorio_code").isNotNull()
    )
    names = municipal_observations.select("territorio_es").dropna().distinct()
    unmatched = names.join(
        territories.selectExpr("nombre AS territorio_es").distinct(),
        "territorio_es",
        "left_anti",
    )
    return fuzzy_match_names(
        materialize(unmatched).frame, "territorio_es", territories, "nombre"
    )


def education_subtotal_check(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find the census subtotals over sex and nationality that differ from the sum of their detail rows.

    ``withheld`` counts the detail rows with a null total, which may explain the difference.
    """
    is_subtotal = (F.col("sexo") == SUBTOTAL_LABEL) & (
        F.col("nacionalidad") == SUBTOTAL_LABEL
    )
    education = read_education(spark, data_dir).filter(
        F.isnotnull("nivel_estudios") & (is_subtotal | is_detail_row())
    )
    with_year = education.withColumn(
        "anio", with_pushdown_barrier(extract_period_year("periodo"))
    ).filter("anio IS NOT NULL")
    sums = with_year.groupBy("seccion_id", "anio", "nivel_estudios").agg(
        F.sum(F.when(is_subtotal, F.col("total"))).alias("subtotal"),
        F.sum(F.when(is_detail_row(), F.col("total"))).alias("detail_sum"),
        F.count_if(is_detail_row() & F.isnull("total")).alias("withheld"),
    )
    return sums.withColumn(
        "difference", F.col("subtotal") - F.col("detail_sum")
    ).filter("difference != 0")


def education_label_collisions(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Find cleaned names and municipality codes that do not map one-to-one, which merges or splits chart bars."""
    labels = read_education(spark, data_dir).groupBy("municipio").count()
    cleaned = labels.select(
        municipality_name().alias("municipio"),
        extract_label_code("municipio").alias("codigo"),
        "count",
    )
    counts = cleaned.groupBy("municipio", "codigo").agg(
        F.sum("count").alias("row_count")
    )
    pairs = materialize(counts).frame.filter("codigo IS NOT NULL")
    collisions = pairs
    for key, count_col in (
        ("municipio", "codes_for_name"),
        ("codigo", "names_for_code"),
    ):
        collisions = join_aggregate(
            collisions, pairs.groupBy(key).agg(F.count("*").alias(count_col)), [key]
        )
    collisions = collisions.select(*pairs.columns, "codes_for_name", "names_for_code")
    return collisions.filter("codes_for_name > 1 OR names_for_code > 1")


def income_delivery_changes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Classify each delivered income value as ``'new'``, ``'same'`` or ``'revised'`` against the existing data."""
    incoming = current_values(
        income_records(read_delivery(spark, data_dir, "income_files")).filter(
            "reason IS NULL"
        )
    )
    existing = current_values(read_observations(spark, data_dir)).selectExpr(
        *OBSERVATION_KEY, "valor AS old_valor"
    )
    return incoming.join(existing, OBSERVATION_KEY, "left").selectExpr(
        *OBSERVATION_KEY,
        "old_valor",
        "valor AS new_valor",
        "CASE WHEN old_valor IS NULL THEN 'new' WHEN old_valor = valor THEN 'same' ELSE 'revised' END AS outcome",
    )


def _profile_columns(table: DataFrame, source: str) -> DataFrame:
    profiles = []
    for field in table.schema:
        value = (
            nan_to_null(field.name)
            if isinstance(field.dataType, DoubleType)
            else F.col(field.name)
        )
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        profiles.append(
            F.struct(
                F.lit(source).alias("source"),
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("missing_count"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return table.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def approx_source_profile(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute missing and approximate distinct counts per column for the two large sources, in one scan each."""
    sources = ("income_observations", "education_counts")
    return union_all(
        _profile_columns(read_table(spark, data_dir, name), name) for name in sources
    )
