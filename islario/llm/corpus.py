"""Corpus utilities that handle null or duplicate ids and null or very long texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from islario.functions.columns import quoted
from islario.llm.ragged import run_bounds
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.runtime.session import as_schema, set_default_conf, get_max_parallelism
from islario.sources.inputs import load_input
from islario.sources.tables import table_path

ROW_KEY = ["_id", "_hash"]


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``. Raises ``FileNotFoundError`` if the table is missing."""
    return load_input(spark.read.format("parquet"), table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return read_table(spark, data_dir, "documents")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def row_key(*extra_cols: str) -> list[Column]:
    """Build the two non-null ``ROW_KEY`` columns, which match for rows with the same id, text and ``extra_cols``."""
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    return [
        non_null_id.alias("_id"),
        F.xxhash64("doc_id", "text", *extra_cols).alias("_hash"),
    ]


def doc_id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by ``doc_id``, nulls last."""
    return [F.isnull("doc_id").alias("unnamed"), F.col("doc_id")]


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, *extra_cols: str, order_by: str | None = None
) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is in ``keys_df``, with all columns. ``extra_cols`` is as in ``row_key``.

    For duplicate keys, keep the row whose non-text columns sort first as a string. ``keys_df`` must have unique keys,
    and ``order_by`` names one of its columns. Keys are counted first so that only duplicates are aggregated as full
    rows. Without ``order_by``, the rest are anti-joined with the excluded keys, avoiding a shuffle if Spark can
    broadcast those.
    """
    key_counts_df = docs.groupBy(*row_key(*extra_cols)).count()
    flagged_df = key_counts_df.join(
        keys_df.withColumn("stays", F.lit(True)), ROW_KEY, "left"
    )
    is_selected_and_unique = F.expr("stays IS TRUE AND count = 1")
    key_table = materialize(
        flagged_df.where("stays" if order_by else ~is_selected_and_unique),
        repeats=F.expr("bool_or(stays AND count > 1)"),
    )

    sort_cols = [order_by] if order_by else []
    keyed_df = docs.select(
        *row_key(*extra_cols), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    selected_df = (
        keyed_df.join(key_table.frame.where(is_selected_and_unique), ROW_KEY)
        if sort_cols
        else keyed_df.join(key_table.frame, ROW_KEY, "left_anti")
    )
    selected_df = selected_df.select("row", *sort_cols)
    if key_table.metrics["repeats"]:
        tiebreaker = F.struct(
            *(F.col("row")[name] for name in docs.columns if name != "text")
        ).cast("string")
        duplicate_groups = keyed_df.join(
            key_table.frame.where("stays AND count > 1"), ROW_KEY
        ).groupBy(*ROW_KEY, *sort_cols)
        selected_df = selected_df.union(
            duplicate_groups.agg(F.min_by("row", tiebreaker).alias("row")).select(
                "row", *sort_cols
            )
        )
    return (selected_df.orderBy(sort_cols) if sort_cols else selected_df).select(
        "row.*"
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(as_schema(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default Arrow batches to a few megabytes, since Python workers allocate several times the batch size."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        last_group_start = run_bounds(batch[key_col].to_numpy())[-2]
        if last_group_start or (
            buffered and buffered[-1][key_col][0] != batch[key_col][0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    output_schema: str,
    grouped_by: str | None = None,
) -> DataFrame:
    """Apply ``func`` to size-limited, non-empty Arrow batches. It yields lists of arrays in ``output_schema`` order.

    If ``grouped_by`` names an integer column, each batch is sorted by it and contains one or more complete groups.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)
    if grouped_by:
        df = df.repartition(
            get_max_parallelism(df.sparkSession), grouped_by
        ).sortWithinPartitions(grouped_by)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty_batches = filter(len, batches)
        for batch in (
            _align_batches_to_groups(non_empty_batches, grouped_by)
            if grouped_by
            else non_empty_batches
        ):
            for arrays in func(batch):
                yield from pa.table(list(arrays), schema=arrow_schema).to_batches()

    return df.mapInArrow(map_partition, output_schema)


def map_sorted_groups(
    df: DataFrame,
    key_col: str,
    sort_col: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Like ``map_batches``, but stream one group at a time to ``func`` without loading the whole group into memory.

    ``df`` must be partitioned by ``key_col``. Each batch has a single ``sort_col`` value, and a group's batches arrive
    in ascending order of it. Both columns must be integers.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = np.union1d(
            *(run_bounds(batch[name].to_numpy()) for name in (key_col, sort_col))
        )
        return (batch[start:end] for start, end in pairwise(bounds))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            (sub_batch for batch in batches for sub_batch in split_batch(batch)),
            lambda sub_batch: sub_batch[key_col][0],
        ):
            for arrays in func(group):
                yield from pa.table(list(arrays), schema=arrow_schema).to_batches()

    return df.sortWithinPartitions(key_col, sort_col).mapInArrow(
        map_partition, output_schema
    )
