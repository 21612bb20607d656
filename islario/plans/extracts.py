"""Data extracts for use outside the report: exports, lookups and drill-downs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.analyses import prepare_category_rows
from islario.domain.census import filter_detail_rows
from islario.domain.income import (
    PRECEDENCE_COLUMNS,
    current_values,
    select_municipal_observations,
    select_observations,
)
from islario.domain.records import INCOME_LAYOUT, REGISTER_LAYOUT
from islario.domain.register import select_valid_register_entries
from islario.domain.vocabulary import PROVINCE, REPORT_YEAR, SUBTOTAL_LABEL
from islario.functions.codes import is_aggregate_code
from islario.functions.numbers import nan_to_null
from islario.operators.aggregates import group_sum, latest_per_key, with_group_percent
from islario.operators.joins import left_join
from islario.operators.ordering import distinct_values, sequential_id, sort_labels
from islario.operators.reshape import rename_columns
from islario.runtime.location import Location, PathLike
from islario.sinks.results import resolve_output_folder, write_result
from islario.sources.delimited import DelimitedLayout, read_csv, read_delimited
from islario.sources.tables import read_education, read_observations, read_territories


def _export_csv(table: DataFrame, layout: DelimitedLayout, path: Location) -> DataFrame:
    headers = {name: header for header, name in layout.columns.items()}
    return write_result(
        rename_columns(table.select(*headers), headers), path, "csv", sep=layout.sep
    )


def income_csv_export(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Export the observations as CSV with the publisher's headers, and return the rows read back from the export."""
    path = resolve_output_folder(spark, data_dir, output_dir) / "income_csv"
    written_df = _export_csv(read_observations(spark, data_dir), INCOME_LAYOUT, path)
    return rename_columns(
        read_csv(spark, path, written_df.schema, multiline=True), INCOME_LAYOUT.columns
    )


def register_csv_export(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Export the register as semicolon-separated CSV, and return the rows read back from the export."""
    path = resolve_output_folder(spark, data_dir, output_dir) / "register_csv"
    written_df = _export_csv(read_territories(spark, data_dir), REGISTER_LAYOUT, path)
    exported_df = read_delimited(
        spark, path, REGISTER_LAYOUT.sep, written_df.schema, multiline=True
    )
    return rename_columns(exported_df, REGISTER_LAYOUT.columns)


def income_as_of(
    spark: SparkSession, data_dir: PathLike, *, moment: str = "2024-05-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the municipal values as of an ISO date or timestamp."""
    is_published = F.col("published_at") <= F.lit(moment).cast("timestamp_ntz")
    return current_values(read_observations(spark, data_dir).filter(is_published))


def published_aggregates(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the latest officially published island and region aggregates, which the map excludes."""
    key_cols = ["territorio_code", "anio", "tipo_renta"]
    aggregates_df = select_observations(read_observations(spark, data_dir)).filter(
        is_aggregate_code("territorio_code")
    )
    valid_df = aggregates_df.dropna(subset=[*key_cols, "valor"]).select(
        *key_cols, "territorio", "valor", "published_at"
    )
    return latest_per_key(valid_df, key_cols, PRECEDENCE_COLUMNS)


def observation_log(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Assign each observation a gapless ``entry_id`` in arrival order, so that individual rows can be referenced.

    Later extracts get higher ids regardless of their publication date, so existing ids remain stable.
    """
    order_cols = [
        "extract_id",
        "published_at",
        "territorio_code",
        "territorio",
        "anio",
        "tipo_renta",
        "valor",
        "nota",
    ]
    observations_df = select_observations(
        read_observations(spark, data_dir)
    ).withColumn("valor", nan_to_null("valor"))
    return sequential_id(observations_df.select(*order_cols), order_cols, "entry_id")


def register_income_panel(
    spark: SparkSession, data_dir: PathLike, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Left join registered municipalities to their observations for ``year``, with nulls where there are none."""
    register_df = select_valid_register_entries(
        read_territories(spark, data_dir)
    ).select("codigo", "isla", "nombre")
    observations_df = select_municipal_observations(
        read_observations(spark, data_dir), year
    )
    return left_join(
        register_df,
        observations_df.select("codigo", "tipo_renta", "valor", "published_at"),
        ["codigo"],
    )


def territory_axis_labels(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the distinct territory names, sorted so that a horizontal bar chart reads alphabetically from the top."""
    return sort_labels(
        distinct_values(read_observations(spark, data_dir), "territorio_es"),
        "territorio_es",
    )


def education_chart_rows(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    province: str = PROVINCE,
    year: int = REPORT_YEAR
) -> DataFrame:
    """Return the census rows underlying the education-level shares, for drilling down from a bar to its sections."""
    census_df = prepare_category_rows(read_education(spark, data_dir), year, province)
    return census_df.select(
        "municipio",
        "nivel_estudios",
        "seccion_id",
        "sexo",
        "nacionalidad",
        "fecha",
        "valor",
    )


def census_section_shares(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Compute each census section's share of its municipality's population, for apportioning municipal values."""
    subtotals_df = filter_detail_rows(
        read_education(spark, data_dir).filter(
            F.col("nivel_estudios") == SUBTOTAL_LABEL
        )
    )
    sections_df = group_sum(
        subtotals_df.withColumnRenamed("total", "people"),
        ["codigo", "anio", "seccion_id"],
        "people",
    )
    return with_group_percent(
        sections_df, ["codigo", "anio"], "people", "porcentaje", total="total_municipio"
    )
