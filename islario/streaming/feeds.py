"""Streaming file sources for the tables and deliveries in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from islario.runtime.location import Location, PathLike
from islario.sources.deliveries import (
    ARCHIVE_SCHEMA,
    FOLDER_SCHEMA,
    delivery_path,
    files_from_scan,
    is_archive,
)
from islario.sources.tables import TABLE_SCHEMAS, table_path

DEFAULT_FILES_PER_BATCH = 1000


def _load_file_stream(
    reader: DataStreamReader, location: Location, files_per_batch: int
) -> DataFrame:
    if not location.exists():
        raise FileNotFoundError(f"Input location does not exist: {location}")
    # Use a glob pattern so the path can also be a single file, which Spark would otherwise refuse to stream.
    folder, _, name = location.path.rpartition("/")
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).load(f"{folder}/{{{name}}}")


def read_table_stream(
    spark: SparkSession, data_dir: PathLike, name: str, files_per_batch: int
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a table's folder."""
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
    return _load_file_stream(
        reader, Location(spark, table_path(data_dir, name)), files_per_batch
    )


def read_delivery_stream(
    spark: SparkSession, data_dir: PathLike, name: str, files_per_batch: int
) -> DataFrame:
    """Stream one row per raw file in a delivery, whether standalone or packed in a Parquet archive."""
    location = delivery_path(spark, data_dir, name)
    if is_archive(location):
        return _load_file_stream(
            spark.readStream.format("parquet").schema(ARCHIVE_SCHEMA),
            location,
            files_per_batch,
        )
    reader = spark.readStream.format("binaryFile").schema(FOLDER_SCHEMA)
    return files_from_scan(_load_file_stream(reader, location, files_per_batch))
