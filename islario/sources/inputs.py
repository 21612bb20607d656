"""Helpers shared by all readers: loading an input path and detecting changes to its files."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from islario.runtime.location import PathLike


def load_input(reader: DataFrameReader, path: PathLike) -> DataFrame:
    """Load ``path`` with a configured reader, raising ``FileNotFoundError`` immediately if it is missing."""
    try:
        return reader.load(str(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"Input location does not exist: {path}") from error
        raise


def fingerprint_paths(spark: SparkSession, paths: Sequence[PathLike]) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or modified. Reads no content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([str(path) for path in paths])
    )
    count, checksum = files.selectExpr(
        "count(1)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count} files, {checksum}"
