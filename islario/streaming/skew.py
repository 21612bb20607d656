"""Skew mitigation for stateful streams, where adaptive query execution is unavailable to handle hot keys."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_semi_join(
    df: DataFrame, lookup: DataFrame, num_salts: int = 64
) -> DataFrame:
    """Return the rows of ``df`` that match the static ``lookup`` table, using all lookup columns as the join key.

    If the lookup table is too large to broadcast, salting spreads each key's rows across up to ``num_salts`` tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    replicated_lookup = lookup.distinct().withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(
        replicated_lookup, replicated_lookup.columns, "left_semi"
    ).select(*df.columns)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without state or a shuffle, so no single task receives every duplicate.

    Streaming ``dropDuplicates`` has no map-side deduplication step of its own.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema)
