"""Jobs that write cleaned, upserted or versioned copies of the source tables under ``output_dir``."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from islario.domain.analyses import measure_trend
from islario.domain.census import municipality_name
from islario.domain.income import (
    OBSERVATION_KEY,
    PRECEDENCE_COLUMNS,
    current_values,
    select_published_values,
    select_observations,
)
from islario.domain.records import REGISTER_LAYOUT, register_records
from islario.domain.vocabulary import REGION, REPORT_YEAR
from islario.functions.codes import (
    AGGREGATE_PREFIX,
    extract_code_suffix,
    extract_label_code,
    extract_municipal_code,
)
from islario.functions.dates import parse_timestamp, extract_year
from islario.functions.numbers import is_present, nan_to_null, sum_or_zero
from islario.operators.aggregates import latest_per_key
from islario.operators.filters import drop_prefix
from islario.operators.history import build_version_history
from islario.runtime.location import Location, PathLike
from islario.runtime.session import run_concurrently
from islario.sinks.catalog import CatalogTable, StorageLayout
from islario.sinks.clustered import ClusteredTable
from islario.sinks.results import resolve_output_folder, write_result, write_screened
from islario.sinks.upsert import UpsertTable
from islario.sources.deliveries import read_delivery
from islario.sources.inputs import fingerprint_paths
from islario.sources.tables import (
    TABLE_SCHEMAS,
    read_education,
    read_observations,
    read_territories,
    table_path,
)

_CURRENT_VALUES_SCHEMA = "codigo long, anio long, tipo_renta string, valor double, published_at timestamp_ntz"
_ROWS_PER_FILE = 5_000_000
_REGISTER_KEY = ["cpro", "cmun"]
_REGISTER_DETAILS = ["cisla", "isla", "dc", "nombre"]


def municipal_income_table(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Write the municipal observations with integer municipality codes.

    Aggregate territories are excluded, and rows with a malformed code are quarantined.
    """
    municipal_df = drop_prefix(
        select_observations(read_observations(spark, data_dir)),
        "territorio_code",
        AGGREGATE_PREFIX,
    )
    audit_cols = ["territorio", "territorio_code", "extract_id"]
    parsed_df = municipal_df.select(
        extract_municipal_code("territorio_code").alias("codigo"),
        extract_code_suffix("territorio_code").alias("sufijo"),
        "anio",
        "tipo_renta",
        nan_to_null("valor").alias("valor"),
        "published_at",
        *audit_cols,
    ).withColumn("reason", F.when(F.isnull("codigo"), "malformed code"))
    return write_screened(
        parsed_df,
        resolve_output_folder(spark, data_dir, output_dir) / "municipal_income",
        audit_cols,
    ).accepted


def clean_education_table(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Write the census counts with parsed dates and each municipality label split into code and name.

    Rows whose period cannot be parsed are quarantined.
    """
    cleaned_df = (
        read_education(spark, data_dir)
        .withColumn("fecha", parse_timestamp("periodo"))
        .select(
            "seccion_id",
            extract_label_code("municipio").alias("codigo"),
            municipality_name().alias("municipio"),
            "sexo",
            "nacionalidad",
            "nivel_estudios",
            "fecha",
            extract_year("fecha").alias("anio"),
            F.col("total").alias("valor"),
            "periodo",
            F.when(F.isnull("fecha"), "unreadable period").alias("reason"),
        )
    )
    path = resolve_output_folder(spark, data_dir, output_dir) / "clean_education"
    return write_screened(cleaned_df, path, evidence=["periodo"]).accepted


def _with_province(observations: DataFrame) -> DataFrame:
    code = F.col("territorio_code")
    return observations.withColumn(
        "provincia",
        F.when(code.rlike(r"\A[0-9]{2}"), code.substr(1, 2)).otherwise("other"),
    )


def store_by_year(observations: DataFrame, store: Location) -> None:
    """Overwrite ``store`` with the observations that have a year, partitioned by ``anio`` and ``provincia``."""
    dated_df = (
        _with_province(observations)
        .withColumn("anio", F.col("time_period_code"))
        .filter("anio IS NOT NULL")
    )
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    write_result(
        dated_df.hint("rebalance", "anio", "provincia"),
        store,
        partition_by=["anio", "provincia"],
    )


def overwrite_year_partition(
    observations: DataFrame, store: Location, year: int
) -> None:
    """Overwrite one year's entire partition with that year's ``observations``, leaving other years untouched.

    Dynamic partition overwrite would leave stale data for any province that no longer has rows.
    """
    year_df = _with_province(observations.filter(F.col("time_period_code") == year))
    write_result(
        year_df.hint("rebalance", "provincia"),
        store / f"anio={year}",
        partition_by=["provincia"],
    )


def read_year_store(store: Location) -> DataFrame:
    """Read the observations partitioned by year and province, using the declared schema."""
    schema = f"{TABLE_SCHEMAS['income_observations']}, anio long, provincia string"
    return store.spark.read.schema(schema).parquet(str(store))


def income_year_overwrite(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write the observations partitioned by year and province, then overwrite one year with its cleaned rows.

    Cleaning drops duplicates and rows with a missing value. Rows without a year are quarantined in
    ``income_by_year_undated``. Returns the row count and value sum of each partition.
    """
    observations = read_observations(spark, data_dir)
    output = resolve_output_folder(spark, data_dir, output_dir)
    store = output / "income_by_year"
    run_concurrently(
        spark,
        partial(store_by_year, observations, store),
        partial(
            write_result,
            observations.filter("time_period_code IS NULL"),
            output / "income_by_year_undated",
        ),
    )
    overwrite_year_partition(
        observations.filter(is_present("obs_value")).distinct(), store, year
    )
    by_partition = read_year_store(store).groupBy("anio", "provincia")
    return by_partition.agg(
        F.count("*").alias("row_count"),
        sum_or_zero(nan_to_null("obs_value")).alias("valor_sum"),
    )


def current_values_table(location: Location) -> UpsertTable:
    """Return the upsert table of current income values."""
    return UpsertTable(
        location,
        StructType.fromDDL(_CURRENT_VALUES_SCHEMA),
        OBSERVATION_KEY,
        PRECEDENCE_COLUMNS,
    )


def iter_extract_batches(observations: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield the observations in batches of consecutive ``extract_id`` ranges."""
    min_id, max_id = observations.agg(F.min("extract_id"), F.max("extract_id")).first()
    if min_id is not None:
        boundaries = {
            min_id + (max_id - min_id + 1) * i // batches for i in range(batches + 1)
        }
        for start, end in pairwise(sorted(boundaries)):
            yield observations.filter(F.col("extract_id").between(start, end - 1))


def income_current_upsert(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Upsert the extracts into the current values table in arrival order, and return that table.

    A revision replaces the stored value; a late or duplicate extract does not. Each batch is committed separately,
    so an interrupted run leaves the last committed state and is safe to rerun.
    """
    table = current_values_table(
        resolve_output_folder(spark, data_dir, output_dir) / "current_income"
    )
    for batch in iter_extract_batches(read_observations(spark, data_dir), batches):
        table.merge(select_published_values(batch))
    return table.read()


def income_catalog_table(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    name: str = "",
) -> DataFrame:
    """Publish the current municipal values, partitioned by year, as a Spark catalog table for SQL users.

    Each run writes a new version under ``<output_dir>/income_catalog`` and atomically points ``name`` at it, so
    queries always see a complete table, even on an object store. If omitted, ``name`` is derived from the location.
    """
    location = resolve_output_folder(spark, data_dir, output_dir) / "income_catalog"
    table = (
        CatalogTable(location, name)
        if name
        else CatalogTable.named_after(location, "current_income")
    )
    current_df = current_values(read_observations(spark, data_dir)).hint(
        "rebalance", "anio"
    )
    return table.replace(current_df, StorageLayout(partition_by=["anio"]))


def territory_store(location: Location) -> ClusteredTable:
    """Return the observations table clustered by territory name, which also supports fast lookups by territory code."""
    table = CatalogTable.named_after(location, "income_by_territory")
    return ClusteredTable(
        table, "territorio_es", ["time_period_code"], also_found_by=["territorio_code"]
    )


def income_store_compaction(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    batches: int = 4,
    rows_per_file: int = _ROWS_PER_FILE,
) -> DataFrame:
    """Append the extracts to a new store in arrival order, then compact it into files range-partitioned by territory.

    Compaction preserves all rows of ``<output_dir>/income_by_territory``, which stays readable throughout. Returns, per
    territory name in the compacted store, the row count, value sum, latest publication time, and first and last file.
    """
    observations = read_observations(spark, data_dir)
    store = territory_store(
        resolve_output_folder(spark, data_dir, output_dir) / "income_by_territory"
    )
    store.start_empty(observations.schema)
    for batch in iter_extract_batches(observations, batches):
        store.append(batch)
    store.compact(
        rows_per_file,
        source=fingerprint_paths(spark, [table_path(data_dir, "income_observations")]),
    )
    return (
        store.read()
        .groupBy("territorio_es")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero(nan_to_null("obs_value")).alias("valor_sum"),
            F.max("published_at").alias("last_published"),
            F.min("file_range").alias("first_file"),
            F.max("file_range").alias("last_file"),
        )
    )


def stored_territory_trend(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    territory: str = REGION,
) -> DataFrame:
    """Return the data for one territory's line chart, scanning only the files that contain that territory.

    Reads the store written by ``income_store_compaction``, running that job first if the store is missing or stale.
    """
    store = territory_store(
        resolve_output_folder(spark, data_dir, output_dir) / "income_by_territory"
    )
    fingerprint = fingerprint_paths(
        spark, [table_path(data_dir, "income_observations")]
    )
    current = store.table.current()
    if not current or current.notes.get("source") != fingerprint:
        income_store_compaction(spark, data_dir, output_dir, batches=1)
    return measure_trend(store.lookup(territory), territory)


def register_table(location: Location) -> UpsertTable:
    """Return the register's upsert table. Rows track their source file, so older files cannot overwrite newer data."""
    schema = StructType.fromDDL(
        f"{TABLE_SCHEMAS['territories']}, published_at timestamp_ntz, file_id long"
    )
    return UpsertTable(
        location,
        schema,
        _REGISTER_KEY,
        ["published_at", "file_id", "nombre", "isla", "cisla", "dc"],
    )


def register_merge(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Upsert new, renamed and moved municipalities from the delivered register files into a copy of the register.

    Records with a missing field are quarantined, and nothing is deleted. ``outcome`` compares each row with the
    source register: ``'inserted'``, ``'updated'`` or ``'unchanged'``. Source rows and updates are committed together,
    skipping rows that are already stored, so reapplying the same files writes nothing to the table.
    """
    output = resolve_output_folder(spark, data_dir, output_dir)
    territories = read_territories(spark, data_dir)
    records = register_records(read_delivery(spark, data_dir, "territory_files"))
    missing_field_reason = F.when(
        F.isnull(F.concat(*REGISTER_LAYOUT.required.values())), "missing field"
    )
    records = records.withColumn("reason", F.coalesce("reason", missing_field_reason))

    register = register_table(output / "register")
    baseline_df = territories.withColumns(
        {"published_at": F.lit(None), "file_id": F.lit(None)}
    )
    updates_df = write_screened(
        records, output / "register_updates", evidence=["record"]
    ).accepted.drop("file_name")
    latest_df = latest_per_key(
        baseline_df.unionByName(updates_df), register.keys, register.precedence
    )
    register.merge(latest_df.subtract(register.read()))

    before_df = territories.select(
        *_REGISTER_KEY, F.struct(*_REGISTER_DETAILS).alias("before")
    )
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == F.struct(*_REGISTER_DETAILS), "unchanged")
        .otherwise("updated")
    )
    merged_df = register.read().join(before_df, _REGISTER_KEY, "left")
    return merged_df.select(
        *_REGISTER_KEY, *_REGISTER_DETAILS, outcome.alias("outcome")
    )


def income_revision_history(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the municipal values, so that a report can be reproduced as of any date.

    A version is valid from the publication that changed the value until the next change.
    """
    published_df = select_published_values(read_observations(spark, data_dir))
    history_df = build_version_history(
        published_df, OBSERVATION_KEY, "published_at", "valor"
    )
    return write_result(
        history_df,
        resolve_output_folder(spark, data_dir, output_dir) / "income_history",
    )
