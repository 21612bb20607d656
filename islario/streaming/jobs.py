"""Streaming jobs. Each processes the data that has arrived since its last run and returns its stored result.

Extracts can arrive years late and must still be included, so there is no watermark and no late data is dropped. State
size is proportional to the result, and rows are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.census import municipality_name, filter_study_rows
from islario.domain.income import (
    PRECEDENCE_COLUMNS,
    select_observations,
    select_territory_values,
)
from islario.domain.records import income_records
from islario.domain.vocabulary import ISLAND, REGION, REPORT_YEAR
from islario.functions.codes import is_aggregate_code, is_malformed_code
from islario.functions.dates import extract_period_year
from islario.functions.numbers import is_present
from islario.operators.aggregates import group_sum, with_group_percent
from islario.runtime.location import PathLike
from islario.sinks.results import resolve_output_folder, split_by_status, with_status
from islario.sources.tables import read_territories
from islario.streaming.feeds import (
    DEFAULT_FILES_PER_BATCH,
    read_delivery_stream,
    read_table_stream,
)
from islario.streaming.sinks import append_stream, upsert_stream
from islario.streaming.skew import salted_semi_join, deduplicate_within_batches


def stream_income_files(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Ingest new income files exactly once, quarantine invalid records and return a summary per file."""
    records = income_records(
        read_delivery_stream(spark, data_dir, "income_files", files_per_batch)
    )
    folder = resolve_output_folder(spark, data_dir, output_dir) / "stream_income_files"
    stored = append_stream(
        with_status(records, evidence=["record"]),
        folder,
        interval,
        partition_by=["status"],
    )
    return (
        split_by_status(stored)
        .accepted.groupBy("file_id")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count(obs_value) AS valued_records"),
            F.expr("coalesce(sum(obs_value), 0) AS valor_sum"),
        )
    )


def stream_region_trend(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    territory: str = REGION,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Upsert a territory's latest published value and report count per year and income type."""
    keys = ["anio", "tipo_renta"]
    values = select_territory_values(
        read_table_stream(spark, data_dir, "income_observations", files_per_batch),
        territory,
    )
    trend = (
        values.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("latest"),
            F.count("*").alias("reports"),
        )
        .select(*keys, "latest.valor", "latest.published_at", "reports")
    )
    return upsert_stream(
        trend,
        keys,
        resolve_output_folder(spark, data_dir, output_dir) / "stream_region_trend",
        interval,
    )


def stream_island_composition(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    island: str = ISLAND,
    year: int = REPORT_YEAR,
    register_dir: str = "",
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Append new observations for an island's income chart, keeping revisions and deduplicating redelivered rows.

    The territory register is read from ``register_dir``, which defaults to ``data_dir``.
    """
    observations = read_table_stream(
        spark, data_dir, "income_observations", files_per_batch
    )
    non_null = select_observations(observations, year).dropna(
        subset=["tipo_renta", "valor"]
    )
    # State keys are compared bytewise, so add zero to normalize -0.0 to 0.0.
    normalized = non_null.selectExpr(
        "territorio AS municipio", "tipo_renta", "published_at", "valor + 0D AS valor"
    )
    municipalities = read_territories(spark, register_dir or data_dir).filter(
        F.col("isla") == island
    )
    island_rows = salted_semi_join(
        deduplicate_within_batches(normalized),
        municipalities.selectExpr("nombre AS municipio"),
    )
    folder = (
        resolve_output_folder(spark, data_dir, output_dir) / "stream_island_composition"
    )
    return append_stream(island_rows.dropDuplicates(), folder, interval)


def stream_education_shares(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Upsert student counts per municipality, year and education level, and return them with their percentage shares."""
    study_rows = filter_study_rows(
        read_table_stream(spark, data_dir, "education_counts", files_per_batch)
    ).select(
        extract_period_year("periodo").alias("anio"),
        municipality_name().alias("municipio"),
        "nivel_estudios",
        F.col("total").alias("valor"),
    )
    keys = ["anio", "municipio", "nivel_estudios"]
    folder = (
        resolve_output_folder(spark, data_dir, output_dir) / "stream_education_shares"
    )
    counts = upsert_stream(group_sum(study_rows, keys, "valor"), keys, folder, interval)
    return with_group_percent(
        counts,
        ["anio", "municipio"],
        "valor",
        "porcentaje",
        "total_municipio",
        small_groups=True,
    )


def stream_daily_feed_quality(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    interval: str = "",
) -> DataFrame:
    """Monitor the income feed per publication date: volume, missing values, aggregates and malformed codes."""
    observations = read_table_stream(
        spark, data_dir, "income_observations", files_per_batch
    )
    daily_metrics = observations.groupBy(
        F.col("published_at").cast("date").alias("published_on")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_present("obs_value")).alias("missing_values"),
        F.count_if(is_aggregate_code("territorio_code")).alias("aggregate_rows"),
        F.count_if(is_malformed_code("territorio_code")).alias("malformed_codes"),
    )
    folder = (
        resolve_output_folder(spark, data_dir, output_dir) / "stream_daily_feed_quality"
    )
    return upsert_stream(daily_metrics, ["published_on"], folder, interval)
