"""A bucketed table of map features, decoded once and reused across editions.

Coordinates are stored as typed arrays, so editions do not parse JSON. Each feature has a ``piece_count``, so pieces
can be numbered without reading coordinates. The table is bucketed by the feature key, so joins shuffle only the
edition's values and never the geometries. The key is unique, so hot codes do not skew the buckets.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from islario.runtime.location import Location
from islario.runtime.session import task_rows
from islario.sinks.catalog import CatalogTable, StorageLayout
from islario.spatial.shapes import with_pieces


def stored_map(
    location: Location,
    source_id: str,
    load_features: Callable[[], DataFrame],
    feature_key: Sequence[str] = ("feature_id",),
) -> DataFrame:
    """Return the map at ``location``, with each feature's geometry replaced by ``pieces`` and ``piece_count``.

    ``source_id`` identifies the map's input data. ``load_features`` is called and the table rebuilt only if there is
    no stored map, or if it was built with a different ``source_id`` or ``feature_key``.
    """
    spark = location.spark
    table = CatalogTable.named_after(location, "map")
    cache_key = {"source": source_id, "feature_key": list(feature_key)}
    if (current := table.current()) and current.notes == cache_key:
        return current.read()
    features_df = load_features()
    target_buckets = max(
        math.ceil(features_df.count() / task_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    # Decode after the shuffle to parallelize the work across buckets, even if the source is a single file.
    decoded_df = with_pieces(features_df.repartition(num_buckets, *feature_key))
    return table.replace(
        decoded_df,
        StorageLayout(bucket_by=feature_key, buckets=num_buckets),
        **cache_key,
    )
