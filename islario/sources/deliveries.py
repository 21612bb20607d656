"""Load delivered files into a DataFrame with one row per file, as input for the parsers.

A delivery is either a folder of raw files or an archive: a Parquet table with the same four columns, which avoids
storing millions of small files. Processing is parallelized by file.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.runtime.location import Location, PathLike
from islario.runtime.session import set_default_conf, get_max_parallelism, spread
from islario.sources.inputs import load_input

ARCHIVE_SCHEMA = (
    "file_id long, file_name string, published_at timestamp_ntz, content binary"
)
FOLDER_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FOLDER_OPTIONS = {"recursiveFileLookup": "true"}

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File sizes vary, so a scan uses several times as many tasks as a shuffle to balance the load.
_SCAN_WAVES = 4
_scan_cache: ContextVar[dict[tuple, DataFrame]] = ContextVar("scans")


def delivery_path(spark: SparkSession, data_dir: PathLike, name: str) -> Location:
    """Locate a delivery in ``data_dir``: the file or folder ``<name>``, or the archive ``<name>.parquet``."""
    candidates = [
        Location(spark, data_dir) / entry for entry in (name, f"{name}.parquet")
    ]
    for candidate in candidates:
        if candidate.exists():
            return candidate
    raise FileNotFoundError(
        f"Input location does not exist: neither {candidates[0]} nor {candidates[1]}"
    )


def is_archive(path: PathLike) -> bool:
    """Return whether a delivery is a Parquet archive rather than a folder of raw files."""
    return str(path).rstrip("/").endswith(".parquet")


@contextmanager
def listings_shared() -> Iterator[None]:
    """Cache file listings within this context, so scans with the same path, format and options list only once."""
    token = _scan_cache.set({})
    try:
        yield
    finally:
        _scan_cache.reset(token)


def scan_folder(
    spark: SparkSession, path: PathLike, file_format: str, **options: str
) -> DataFrame:
    """Scan all files under ``path``, including ``_metadata``, with the task count capped regardless of file count.

    By default Spark starts a listing task per subfolder and a read task per few files, each adding driver overhead.
    """
    cache = _scan_cache.get({})
    cache_key = (spark, str(path), file_format, *sorted(options.items()))
    if cache_key not in cache:
        set_default_conf(spark, _LISTING_TASKS_SETTING, str(get_max_parallelism(spark)))
        scan_df = load_input(
            spark.read.format(file_format).options(**FOLDER_OPTIONS, **options), path
        )
        cache[cache_key] = scan_df.select("*", "_metadata").coalesce(
            _SCAN_WAVES * get_max_parallelism(spark)
        )
    return cache[cache_key]


def _uri_to_path(uri_col: str) -> Column:
    return F.url_decode(
        F.replace(F.parse_url(uri_col, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )


def _select_delivery_columns(files: DataFrame, *extra_cols: Column) -> DataFrame:
    explicit_id = F.nullif(
        F.regexp_extract("path", r"/file_id=([0-9]{1,18})/[^/]+\z", 1), F.lit("")
    )
    modified_at = F.expr(
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    )
    return files.select(
        F.coalesce(
            explicit_id.cast("long"), F.shiftrightunsigned(F.xxhash64("path"), 1)
        ).alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        modified_at.alias("published_at"),
        "content",
        *extra_cols,
    )


def files_from_scan(scan_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` scan to the delivery schema.

    A file in its own ``file_id=<n>`` folder gets that ID; any other file gets a hash of its path, which is stable
    as more files arrive. ``published_at`` is the file's modification time in UTC.
    """
    return _select_delivery_columns(
        scan_df.withColumn("path", _uri_to_path("_metadata.file_path")), *extra_cols
    )


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return zero-byte files, which Spark lists but does not scan, so they can still be reported as invalid."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    # The listing may have millions of entries, so build the DataFrame in the JVM without passing it through Python.
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_df = DataFrame(uri_dataset.toDF(), spark).toDF("uri")
    scanned_paths_df = scan_df.select(_uri_to_path("_metadata.file_path").alias("path"))
    skipped_df = listed_df.select(_uri_to_path("uri").alias("path")).join(
        scanned_paths_df, "path", "left_anti"
    )
    return _select_delivery_columns(
        skipped_df.selectExpr(
            "path", "CAST(NULL AS timestamp) AS modificationTime", "X'' AS content"
        )
    )


def read_archive(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read a Parquet archive as stored, without repartitioning."""
    return load_input(spark.read.format("parquet").schema(ARCHIVE_SCHEMA), path)


def read_files(spark: SparkSession, path: PathLike) -> DataFrame:
    """Return one row per file at ``path``: ``file_id``, ``file_name``, ``published_at`` and binary ``content``."""
    if is_archive(path):
        return spread(read_archive(spark, path), "file_id")
    scan_df = scan_folder(spark, path, "binaryFile")
    return files_from_scan(scan_df).unionByName(_list_empty_files(scan_df))


def scanned_file_id() -> Column:
    """Return a hash key that identifies a row's source file in a scan of any format."""
    return F.xxhash64("_metadata.file_path").alias("file")


def archived_file_id() -> Column:
    """Return a hash key that identifies a file in an archive."""
    return F.xxhash64("file_id", "file_name", "published_at").alias("file")


def list_files(spark: SparkSession, path: PathLike) -> DataFrame:
    """Like ``read_files``, but with a ``file`` key instead of ``content``. The key is null for empty unarchived files."""
    if is_archive(path):
        return read_archive(spark, path).drop("content").select("*", archived_file_id())
    scan_df = scan_folder(spark, path, "binaryFile")
    listing_df = files_from_scan(scan_df, scanned_file_id()).unionByName(
        _list_empty_files(scan_df), allowMissingColumns=True
    )
    return listing_df.drop("content")


def read_delivery(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read the files of a named delivery in ``data_dir``, such as ``income_files``."""
    return read_files(spark, delivery_path(spark, data_dir, name))


def fail_on_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Fail the job on the first parse error, for callers that do not quarantine invalid rows."""
    error_message = F.concat(F.lit("Cannot read "), "file_name", F.lit(": "), "reason")
    return parsed_df.filter(
        F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(error_message))
    )
