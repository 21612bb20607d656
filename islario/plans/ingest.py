"""Jobs that ingest source files into typed tables.

Each job writes its table to ``<output_dir>/<delivery>/status=accepted``. Unreadable files and invalid records go to
``status=quarantined`` with their source file and a reason. A missing input raises ``FileNotFoundError``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.records import (
    EDUCATION_LAYOUT,
    INCOME_LAYOUT,
    REGISTER_LAYOUT,
    boundary_properties,
    boundary_records,
    education_records,
    income_records,
    register_records,
    cast_income_records,
)
from islario.functions import geometry
from islario.operators.joins import join_aggregate
from islario.operators.reshape import union_all
from islario.runtime.location import Location, PathLike
from islario.runtime.scratch import materialize
from islario.sinks.results import (
    QuarantineResult,
    resolve_output_folder,
    read_screened,
    write_screened,
)
from islario.sources.delimited import decode_delimited_files
from islario.sources.deliveries import (
    delivery_path,
    list_files,
    listings_shared,
    read_files,
)
from islario.sources.geojson import decode_geojson_files, read_geojson_in_splits
from islario.sources.parts import file_digests
from islario.sources.split_delimited import read_delimited_in_splits
from islario.sources.split_json import MAX_ELEMENT_BYTES, max_text_bytes
from islario.sources.workbook import parse_workbooks

_WHOLE_FILE_DIGEST = "sha2(content, 256) AS digest"

DELIVERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "income_files": income_records,
    "territory_files": register_records,
    "boundary_files": boundary_records,
    "education_workbooks": education_records,
}


def load_delivery(
    files: DataFrame, kind: str, path: PathLike, already_stored: bool = False
) -> QuarantineResult:
    """Parse files of one of the ``DELIVERIES`` and write the accepted and quarantined rows to ``path``.

    Rows keep their source file's id, name and date, and invalid text records keep their raw text.
    """
    records_df = DELIVERIES[kind](files)
    raw_record_cols = ["record"] if "record" in records_df.columns else []
    return (read_screened if already_stored else write_screened)(
        records_df, path, raw_record_cols
    )


def load_large_income_files(source: Location, path: PathLike) -> QuarantineResult:
    """Load income files like ``load_delivery``, splitting each large file across multiple tasks."""
    return write_screened(
        cast_income_records(
            read_delimited_in_splits(source.spark, source, INCOME_LAYOUT)
        ),
        path,
        ["record"],
    )


def load_large_boundary_files(
    source: Location, path: PathLike, max_feature_bytes: int = MAX_ELEMENT_BYTES
) -> QuarantineResult:
    """Load boundary files like ``load_delivery``, splitting each large file across multiple tasks."""
    return write_screened(
        read_geojson_in_splits(
            source.spark, source, boundary_properties(), max_feature_bytes
        ),
        path,
    )


def load_large_workbooks(source: Location, path: PathLike) -> QuarantineResult:
    """Load a few large workbooks like ``load_delivery``, splitting each across multiple tasks."""
    return write_screened(
        education_records(read_files(source.spark, source), split_files=True), path
    )


SPLIT_LOADERS: dict[str, Callable[[Location, PathLike], QuarantineResult]] = {
    "income_files": load_large_income_files,
    "boundary_files": load_large_boundary_files,
    "education_workbooks": load_large_workbooks,
}


def _load_valid_rows(
    spark: SparkSession,
    data_dir: PathLike,
    kind: str,
    output_dir: PathLike | None,
    split_files: bool = False,
) -> DataFrame:
    source = delivery_path(spark, data_dir, kind)
    path = resolve_output_folder(spark, data_dir, output_dir) / kind
    result = (
        SPLIT_LOADERS[kind](source, path)
        if split_files
        else load_delivery(read_files(spark, source), kind, path)
    )
    return result.accepted.drop("file_name", "published_at")


def ingest_income_csv(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    split_files: bool = False,
) -> DataFrame:
    """Load the comma-separated income files: one row per valid record, including duplicates.

    With ``split_files``, each file is read by multiple tasks. This gives the same rows and suits a few large files.
    """
    return _load_valid_rows(spark, data_dir, "income_files", output_dir, split_files)


def large_income_csv_load(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    file: str = "income.csv",
) -> DataFrame:
    """Load income data from a single ``file`` in ``data_dir`` that is too large for one task."""
    path = resolve_output_folder(spark, data_dir, output_dir) / "large_income_csv"
    result = load_large_income_files(Location(spark, data_dir) / file, path)
    return result.accepted.select(*INCOME_LAYOUT.columns.values())


def ingest_territory_csv(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None = None
) -> DataFrame:
    """Load the semicolon-separated register files, keeping padded codes as strings."""
    return _load_valid_rows(spark, data_dir, "territory_files", output_dir)


def ingest_education_xlsx(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    split_files: bool = False,
) -> DataFrame:
    """Load the first sheet of every census workbook: one row per non-empty sheet row.

    With ``split_files``, each sheet is decoded by multiple tasks. This gives the same rows and suits a few large files.
    """
    return _load_valid_rows(
        spark, data_dir, "education_workbooks", output_dir, split_files
    )


def large_education_xlsx_load(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    files: str = "education_workbooks",
) -> DataFrame:
    """Load a census table spread across workbooks filled to the row limit, from ``<data_dir>/<files>``.

    Each sheet is decoded by multiple tasks and never fully loaded into memory. The table is written to
    ``<output_dir>/large_education_xlsx``. An error anywhere in a workbook quarantines it with all its rows.
    """
    path = resolve_output_folder(spark, data_dir, output_dir) / "large_education_xlsx"
    result = load_large_workbooks(delivery_path(spark, data_dir, files), path)
    return result.accepted.select(*EDUCATION_LAYOUT.columns.values())


def _with_extent(features: DataFrame) -> DataFrame:
    bounds = [
        bound_fn(geometry.extract_ordinates("_positions", index)).alias(
            f"{name}_{axis}"
        )
        for index, axis in enumerate("xy")
        for name, bound_fn in (("min", F.array_min), ("max", F.array_max))
    ]
    return features.withColumn(
        "_positions", geometry.extract_positions("geometry")
    ).select(
        *features.drop("geometry").columns,
        F.col("geometry.type").alias("geometry_type"),
        F.size("_positions").cast("long").alias("positions"),
        *bounds,
    )


def ingest_boundary_geojson(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    split_files: bool = False,
) -> DataFrame:
    """Load the GeoJSON files with full geometries, and return each feature's type, position count and bounding box.

    With ``split_files``, each file is read by multiple tasks. This gives the same rows and suits a few large files.
    """
    features_df = _load_valid_rows(
        spark, data_dir, "boundary_files", output_dir, split_files
    )
    return _with_extent(
        features_df.withColumn("feature_idx", F.col("feature_idx").cast("int"))
    )


def large_boundary_geojson_load(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    file: str = "boundaries.geojson",
    max_feature_bytes: int = MAX_ELEMENT_BYTES,
) -> DataFrame:
    """Load boundaries from a single GeoJSON ``file`` in ``data_dir`` that is too large for one task.

    Features are written with full geometries to ``<output_dir>/large_boundary_geojson``, and returned with their
    type, position count and bounding box. An error anywhere quarantines the whole file, as does a feature much
    larger than ``max_feature_bytes``, since each feature must fit in a single task.
    """
    path = resolve_output_folder(spark, data_dir, output_dir) / "large_boundary_geojson"
    result = load_large_boundary_files(
        Location(spark, data_dir) / file, path, max_feature_bytes
    )
    return _with_extent(result.accepted.drop("file_id", "file_name", "published_at"))


@listings_shared()
def _count_records_by_split(source: Location, kind: str) -> DataFrame:
    """Return ``file_id``, ``digest`` and the ``records`` count for each income or boundary file, parsing in splits."""
    spark = source.spark
    if kind == "income_files":
        rows_df = read_delimited_in_splits(spark, source, INCOME_LAYOUT)
        record_col = "record"
        digests_df = file_digests(spark, source, "\n")
    else:
        rows_df = read_geojson_in_splits(spark, source, {})
        record_col = "feature_idx"
        digests_df = file_digests(spark, source, "}", max_text_bytes())
    # An unreadable file yields one row with a null record; a file without records yields no rows.
    counts_df = rows_df.groupBy("file_id").agg(F.count(record_col).alias("records"))
    files_df = list_files(spark, source).join(digests_df, "file", "left")
    return files_df.join(counts_df, "file_id", "left").selectExpr(
        "file_id",
        "coalesce(digest, '') AS digest",
        "IF(records = 0, NULL, zeroifnull(records)) AS records",
    )


def source_file_audit(
    spark: SparkSession, data_dir: PathLike, *, split_files: bool = False
) -> DataFrame:
    """Audit every source file before a run: whether it is readable, its record count and whether it is a duplicate.

    ``status`` is ``'unreadable'``, ``'no_records'`` or ``'ok'``. ``same_as`` is the first byte-identical file in the
    delivery, matched by digest to avoid shuffling file contents. With ``split_files``, each income and boundary
    file is read by multiple tasks, which gives the same rows and suits a few large files.
    """

    def count_decoded_records(decoded_df: DataFrame, records_col: str) -> DataFrame:
        return decoded_df.select(
            "file_id", "digest", F.array_size(records_col).cast("long").alias("records")
        )

    def count_sheet_rows(files: DataFrame) -> DataFrame:
        grouped = parse_workbooks(files, EDUCATION_LAYOUT, keep_empty=True).groupBy(
            "file_id", "digest"
        )
        return grouped.agg(
            F.expr("IF(count(reason) = 0, count(sheet_row), NULL) AS records")
        )

    record_counters = {
        "income_files": lambda files: count_decoded_records(
            decode_delimited_files(files, INCOME_LAYOUT), "records"
        ),
        "territory_files": lambda files: count_decoded_records(
            decode_delimited_files(files, REGISTER_LAYOUT), "records"
        ),
        "boundary_files": lambda files: count_decoded_records(
            decode_geojson_files(files), "features"
        ),
        "education_workbooks": count_sheet_rows,
    }
    count_dfs = []
    for kind, count_records in record_counters.items():
        source = delivery_path(spark, data_dir, kind)
        if split_files and kind in ("income_files", "boundary_files"):
            counts_df = _count_records_by_split(source, kind)
        else:
            counts_df = count_records(
                read_files(spark, source).selectExpr(
                    "file_id", _WHOLE_FILE_DIGEST, "content"
                )
            )
        count_dfs.append(counts_df.withColumn("source", F.lit(kind)))
    audit_df = materialize(union_all(count_dfs)).frame
    originals_df = audit_df.groupBy("source", "digest").agg(
        F.min("file_id").alias("original")
    )
    return join_aggregate(audit_df, originals_df, ["source", "digest"]).selectExpr(
        "source",
        "file_id",
        "CASE WHEN records IS NULL THEN 'unreadable' WHEN records = 0 THEN 'no_records' ELSE 'ok' END AS status",
        "records",
        "nullif(original, file_id) AS same_as",
    )
