"""Shared classifier utilities: holdout folds, size-limited training samples and batch scoring of full texts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.llm.corpus import ROW_KEY, map_batches, row_key, text_bytes
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def select_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``doc_id`` and ``label`` row per document labelled 0 or 1, dropping documents labelled with both."""
    binary_df = (
        labels.select("doc_id", F.col(label_col).cast("long").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    min_max_df = binary_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return min_max_df.filter("label = highest").drop("highest")


@dataclass(frozen=True)
class TrainingSample:
    """Full UTF-8 ``texts`` and their ``labels``. ``population`` maps each label to its row count before sampling."""

    texts: list[bytes]
    labels: list
    population: dict


def draw_training_sample(
    docs: DataFrame,
    labels: DataFrame | str,
    max_rows: int,
    max_bytes: int,
    seed: int = 0,
) -> TrainingSample:
    """Draw a roughly class-balanced sample of at most ``max_rows`` labelled texts, totalling at most ``max_bytes``.

    ``labels`` is a column name in ``docs`` or a DataFrame with one ``label`` per ``doc_id``. Rows with a null label
    are excluded, and duplicate rows count once. The sample depends on the rows and the seed, not on partitioning.
    """
    metadata_cols = [*row_key(), F.octet_length(text_bytes()).alias("size")]
    if isinstance(labels, str):
        labelled_df = docs.select(*metadata_cols, F.col(labels).alias("label"))
    else:
        labelled_df = join_aggregate(
            docs.select("doc_id", *metadata_cols),
            labels.select("doc_id", "label"),
            ["doc_id"],
        )
    candidates_df = materialize(
        labelled_df.select(*ROW_KEY, "size", "label").dropna().distinct()
    ).frame
    counted_df = join_aggregate(
        candidates_df,
        candidates_df.groupBy("label").agg(F.count("*").alias("peers")),
        ["label"],
    )
    expected_rank = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_hash"), 1).cast(
        "double"
    ) * F.col("peers")

    sample, remaining_bytes = [], max_bytes
    for row in (
        counted_df.orderBy(expected_rank, *ROW_KEY, "label").limit(max_rows).collect()
    ):
        if row.size <= remaining_bytes:
            sample.append(row)
            remaining_bytes -= row.size
    keys_df = create_local_df(
        docs.sparkSession, [row.asDict() for row in sample], "_id long, _hash long"
    )
    texts_df = (
        docs.select(*row_key(), text_bytes())
        .join(F.broadcast(keys_df), ROW_KEY, "left_semi")
        .distinct()
    )
    texts = {(row["_id"], row["_hash"]): bytes(row.text) for row in texts_df.collect()}
    population = {row.label: row.peers for row in sample}
    return TrainingSample(
        [texts[row["_id"], row["_hash"]] for row in sample],
        [row.label for row in sample],
        population,
    )


def score_texts(
    docs: DataFrame, score_fn: Callable[[list[bytes]], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Apply ``score_fn`` to batches of texts without a shuffle, returning ``doc_id`` and the columns in ``schema``."""

    def score_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        yield [batch["doc_id"], *score_fn(batch["text"].to_pylist())]

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes()),
        score_batch,
        f"doc_id long, {schema}",
    )
