"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence capacity.

Pieces of equal length are interchangeable, so Spark counts the pieces by length and ``bin_plan`` turns that histogram
into bin patterns for the whole corpus at once. Spark then ranks the pieces within each length and joins them to their
*placements* in the patterns. The histogram and placement table are bounded by the capacity, regardless of corpus size.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from islario.llm.bin_plan import BinPattern, plan_bins
from islario.llm.corpus import map_batches, text_or_empty
from islario.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from islario.llm.token_ids import Encoder
from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df, get_max_parallelism

DEFAULT_CAPACITY = 2048
_PARTITIONS_PER_TASK = 8
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, times long, first_offset long"


def split_into_pieces(
    docs: DataFrame, encode: Encoder, capacity: int = DEFAULT_CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (binary, four little-endian bytes per
    token). Only documents longer than ``capacity`` are split, and every piece except the first is full. A null or empty
    text yields one piece containing only ``end_id``. Null document IDs stay null, duplicate rows each produce their own
    pieces, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold a token")
    end_token = np.array([end_id], "<u4")

    def split_batch(batch: pa.RecordBatch) -> Iterator[list]:
        encoded = [encode(text) for text in batch["text"].to_pylist()]
        token_counts = np.array([len(ids) + 1 for ids in encoded])
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        ids = Ragged(
            np.concatenate(
                [part for doc_tokens in encoded for part in (doc_tokens, end_token)],
                dtype="<u4",
            ),
            lengths_to_bounds(lengths),
        )
        yield [
            batch["doc_id"].take(row_indices),
            piece_indices,
            ends - lengths,
            lengths,
            ids.to_binary(),
        ]

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _generate_placements(patterns: Sequence[BinPattern]) -> Iterator[dict[str, int]]:
    """Map each length's rank ranges to sequences, placing ``times`` adjacent pieces in each from ``first_offset``."""
    next_rank, sequence_id = Counter(), 0
    for items, num_bins in patterns:
        offset = 0
        for length, pieces_per_bin in items:
            rank_range = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + pieces_per_bin * num_bins,
            }
            yield {
                "length": length,
                **rank_range,
                "first_sequence": sequence_id,
                "times": pieces_per_bin,
                "first_offset": offset,
            }
            next_rank[length], offset = (
                rank_range["end_rank"],
                offset + pieces_per_bin * length,
            )
        sequence_id += num_bins


def _rank_within_length(df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Rank each length's rows from 0 using ``draw``, salting each length in proportion to its row count."""
    spark = df.sparkSession
    rows_per_bucket = math.ceil(
        sum(length_counts.values())
        / (_PARTITIONS_PER_TASK * get_max_parallelism(spark))
    )
    bucket_counts = [
        {"length": length, "parts": math.ceil(count / rows_per_bucket)}
        for length, count in length_counts.items()
    ]
    # Both broadcast tables are small: at most one row per length plus a few per task.
    salted = df.join(
        F.broadcast(create_local_df(spark, bucket_counts, "length long, parts long")),
        "length",
    )
    salted = salted.withColumn("part", F.pmod("draw", "parts"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_count.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("draw", "file")
    )
    return salted.join(F.broadcast(offsets), ["length", "part"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _permute_index(index_col: str, count: int, seed: int) -> Column:
    """Apply a pseudo-random permutation of ``[0, count)`` using swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(index: Column, round_number: Column) -> Column:
        partner = F.pmod(
            F.pmod(F.xxhash64(F.lit(seed), round_number), count) - index, count
        )
        return F.when(
            F.xxhash64(F.lit(seed), round_number, F.greatest(index, partner)) < 0,
            partner,
        ).otherwise(index)

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(2 * count.bit_length() + 8)), index_col, swap_or_not
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, seed: int | None = None
) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Pieces need a ``doc_id``, which may be null or duplicated, and a ``length`` from 1 to ``capacity``. All other
    columns pass through. Pieces within a sequence are contiguous. Pieces of equal length, including duplicate rows,
    are placed in a pseudo-random order that is deterministic across retries.

    Adjacent sequences have the same piece lengths, so a model trained in sequence order would see all long documents
    first. Passing a ``seed`` permutes the sequence IDs pseudo-randomly without a sort or an additional shuffle.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset")).frame
    keyed = materialized.selectExpr(
        "struct(*) AS row",
        "bigint(length) AS length",
        "xxhash64(doc_id, _metadata.row_index) AS draw",
        "xxhash64(_metadata.file_name) AS file",
    )
    # Collecting capacity + 1 rows is enough for plan_bins to reject invalid lengths.
    length_counts = dict(
        keyed.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    patterns = plan_bins(length_counts, capacity)
    placements = create_local_df(
        spark, list(_generate_placements(patterns)), _PLACEMENT_SCHEMA
    )
    candidates = _rank_within_length(keyed, length_counts).join(
        F.broadcast(placements), "length"
    )
    packed = candidates.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )
    if seed is None:
        return packed
    return packed.withColumn(
        "sequence_id",
        _permute_index("sequence_id", sum(num_bins for _, num_bins in patterns), seed),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``length``, binary ``ids`` and ordered ``pieces`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("own"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(own.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(own, one -> struct(one.offset, one.length, one.doc_id, one.piece)) AS pieces",
        )
    )
