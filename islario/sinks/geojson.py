"""Export features as standard GeoJSON files for use in mapping tools."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from islario.functions.geometry import to_geojson
from islario.functions.numbers import nan_to_null
from islario.runtime.location import PathLike
from islario.sinks.results import write_result

DEFAULT_FILE_BYTES = 32 * 1024 * 1024


def write_geojson(
    features_df: DataFrame, path: PathLike, file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Overwrite ``path`` with ``.json`` files, each containing one FeatureCollection of about ``file_bytes``.

    Every column except ``geometry`` becomes a property. Features are chunked within each partition, without a shuffle.
    """
    properties = [
        (
            nan_to_null(column.name).alias(column.name)
            if isinstance(column.dataType, DoubleType)
            else column.name
        )
        for column in features_df.drop("geometry").schema
    ]
    feature_json = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}),
        to_geojson("geometry"),
    )

    def chunk_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chunk_size = [], 0
        for batch in batches:
            for text in batch[0].to_pylist():
                chunk.append(text)
                chunk_size += len(text)
                if chunk_size >= file_bytes:
                    yield pa.record_batch({"texts": [chunk]})
                    chunk, chunk_size = [], 0
        if chunk:
            yield pa.record_batch({"texts": [chunk]})

    chunks_df = features_df.select(feature_json.alias("feature")).mapInArrow(
        chunk_by_size, "texts array<string>"
    )
    documents_df = chunks_df.selectExpr(
        "'FeatureCollection' AS type",
        "transform(texts, text -> parse_json(text)) AS features",
    )
    # In an unpartitioned write, Spark's first task creates a file even if it has no rows, and an empty file is not
    # valid JSON. Partitioning by a constant column avoids this.
    output_df = documents_df.withColumn("format", F.lit("geojson"))
    write_result(
        output_df, path, "json", ["format"], maxRecordsPerFile="1", compression="none"
    )
