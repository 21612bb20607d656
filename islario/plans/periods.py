"""Date format inference and parsing for census rows with no declared period format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.operators.date_formats import (
    CANDIDATE_FORMATS,
    infer_date_formats,
    with_parsed_dates,
)
from islario.plans.ingest import load_delivery
from islario.runtime.location import PathLike
from islario.sinks.results import resolve_output_folder, write_result, write_screened
from islario.sources.deliveries import read_delivery
from islario.sources.tables import read_education


def period_format_detection(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    candidates: Sequence[str] = CANDIDATE_FORMATS,
) -> DataFrame:
    """Infer the period format of the census table and each workbook, parse their dates and flag ambiguous sources.

    ISO periods keep their date. For the rest, each source uses the format in ``candidates`` that parses the most
    rows. Writes three outputs under ``<output_dir>/period_formats``: ``rows`` (with unparseable periods quarantined),
    ``elections`` (each source's inferred format) and ``workbooks`` (both parsed and unreadable ones). Returns each
    source's distinct periods with their row count and date; ``file_id`` is null for the census table.
    """
    output = resolve_output_folder(spark, data_dir, output_dir) / "period_formats"
    table = read_education(spark, data_dir)
    files = read_delivery(spark, data_dir, "education_workbooks")
    workbooks = load_delivery(
        files, "education_workbooks", output / "workbooks"
    ).accepted
    census = table.unionByName(
        workbooks.drop("file_name", "published_at"), allowMissingColumns=True
    )
    inferred_formats = write_result(
        infer_date_formats(census, "periodo", ["file_id"], candidates=candidates),
        output / "elections",
    )

    def parse_periods(df: DataFrame) -> DataFrame:
        parsed = with_parsed_dates(
            df, inferred_formats, "periodo", "fecha", candidates=candidates
        )
        return parsed.select(
            *df.columns, F.col("fecha").cast("date"), "elected_format", "ambiguous"
        )

    write_screened(
        parse_periods(census).withColumn(
            "reason", F.when(F.isnull("fecha"), "no format reads it")
        ),
        output / "rows",
    )
    return parse_periods(
        census.groupBy("file_id", "periodo").agg(F.count("*").alias("row_count"))
    )
