"""Sharded lookup of every word or fingerprint in a corpus-wide table, without exploding to one row per item.

Texts are partitioned into *blocks* of a few megabytes, and the table into the same number of *shards*. A block sends
each shard one packed request row containing only its distinct items, so even a hot key that makes up a third of the
corpus costs one entry per block. The shards' responses are then joined back to the blocks. The texts are compressed and
shuffled once, and both the request stage and the join reuse that shuffle.

The shard that owns a hot key receives a request from every block, so shards never buffer their requests. Instead,
Spark's sort streams the requests to each shard in two passes, batch by batch: the first builds the shard's table of
distinct items and the second generates the responses.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.llm.corpus import (
    ROW_KEY,
    ddl_to_arrow_schema,
    map_batches,
    map_sorted_groups,
    row_key,
    text_bytes,
)
from islario.llm.ragged import Ragged, lengths_to_bounds, run_bounds

BLOCK_BYTES = 8 << 20
# Above this many blocks, each task processes several blocks sequentially.
_MAX_TASKS = 1 << 17
# Estimated per-row overhead in a block, excluding the text.
_ROW_BYTES = 100
# Higher levels barely reduce shuffle size and are much slower.
_COMPRESSION_LEVEL = 6
_MOST = 0xFFFFFFFF
_TALLIES_AT_ONCE = 1 << 21
TEXT_COLUMNS = "doc_id long, _id long, _hash long, copies long"


@dataclass(frozen=True)
class TextBlock:
    """A block's rows (``TEXT_COLUMNS``), their texts, and the total number of shards."""

    rows: pa.Table
    texts: Ragged
    shards: int


@dataclass(frozen=True)
class LookupItems:
    """Distinct items sorted by shard. ``shards`` holds their shard ids; ``pack`` serialises a range as a request."""

    shards: np.ndarray
    pack: Callable[[int, int], bytes]


class Shard(Protocol):
    """One shard of a corpus-wide table."""

    def add(self, requests: list[bytes]) -> None:
        """Add the items from a batch of requests to the shard."""

    def answers(self, requests: list[bytes]) -> Iterable[bytes]:
        """Return one response per request. Call only after all requests have been added."""


def build_keyed_texts(docs: DataFrame, numbered_by: str | None = None) -> DataFrame:
    """Select the documents' ``TEXT_COLUMNS`` and binary ``text``. Each row represents ``copies`` identical rows.

    ``numbered_by`` optionally names an integer column to use as ``_id``.
    """
    id_col, hash_col = row_key()
    if numbered_by:
        id_col = F.col(numbered_by).cast("long").alias("_id")
        hash_col = row_key(numbered_by)[1]
    return docs.select(
        F.col("doc_id").cast("long"),
        id_col,
        hash_col,
        F.expr("1L AS copies"),
        text_bytes(),
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Rows are only deduplicated within an Arrow batch, which bounds that count."""
    return rows.withColumn("copies", F.expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def _compress_payloads(payloads: Iterable[bytes]) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress, payloads),
        pa.binary(),
    )


def _decompress_payloads(column: pa.ChunkedArray) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def _release_unused_memory() -> None:
    """Release freed memory. Arrow and NumPy each retain it, so a reused worker would hold both peaks indefinitely."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _deduplicate_and_compress(batch: pa.RecordBatch) -> Iterator[list]:
    indexed = pa.table(batch).append_column("at", pa.array(np.arange(len(batch))))
    grouped = indexed.group_by(ROW_KEY, use_threads=False).aggregate(
        [("at", "min"), ("copies", "sum")]
    )
    rows = indexed.take(grouped["at_min"])
    yield [
        rows["doc_id"],
        rows["_id"],
        rows["_hash"],
        grouped["copies_sum"],
        _compress_payloads(rows["text"].to_pylist()),
    ]


def run_sharded_lookup(
    texts: DataFrame,
    extract_items: Callable[[TextBlock], LookupItems],
    shard_factory: Callable[[], Shard],
    finalize: Callable[[TextBlock, list[bytes]], Sequence],
    columns: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run a sharded request/response lookup over the output of ``build_keyed_texts``.

    ``extract_items`` returns a block's lookup items. ``finalize`` receives the same block and the responses, in item
    order, and returns the arrays for the output schema ``columns``. Items must not depend on row order, which can
    change when a task is retried.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    message_ddl = "block int, shard int, pack binary"
    message_schema = ddl_to_arrow_schema(message_ddl)
    result_schema = ddl_to_arrow_schema(columns)

    def repartition(rows: DataFrame, partition_col: str) -> DataFrame:
        return rows.repartitionById(min(num_blocks, _MAX_TASKS), partition_col)

    def decode_block(rows: pa.Table) -> TextBlock:
        decompressed = Ragged.from_binary(
            pa.array(_decompress_payloads(rows["text"]), pa.large_binary())
        )
        return TextBlock(rows.drop_columns(["text", "block"]), decompressed, num_blocks)

    def build_requests(key: tuple, rows: pa.Table) -> pa.Table:
        items = extract_items(decode_block(rows))
        _release_unused_memory()
        shard_bounds = run_bounds(items.shards)
        payloads = _compress_payloads(starmap(items.pack, pairwise(shard_bounds)))
        return pa.table(
            [
                pa.repeat(key[0], len(payloads)),
                items.shards[shard_bounds[:-1]],
                payloads,
            ],
            schema=message_schema,
        )

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = shard_factory()
        for batch in batches:
            if batch["turn"][0].as_py() == 0:
                shard.add(_decompress_payloads(batch["pack"]))
            else:
                yield [
                    batch["block"],
                    batch["shard"],
                    _compress_payloads(
                        shard.answers(_decompress_payloads(batch["pack"]))
                    ),
                ]

    def finalize_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        sorted_responses = _decompress_payloads(
            block_responses.sort_by("shard")["pack"]
        )
        result = pa.table(
            list(finalize(decode_block(rows), sorted_responses)), schema=result_schema
        )
        _release_unused_memory()
        return result

    compressed = map_batches(
        texts, _deduplicate_and_compress, f"{TEXT_COLUMNS}, text binary"
    )
    blocks = repartition(
        compressed.withColumn("block", F.expr(f"int(pmod(_hash, {num_blocks}))")),
        "block",
    ).groupBy("block")
    two_pass_requests = repartition(
        blocks.applyInArrow(build_requests, message_ddl), "shard"
    ).withColumn("turn", F.expr("explode(array(0, 1))"))
    responses = map_sorted_groups(
        two_pass_requests, "shard", "turn", handle_requests, message_ddl
    )
    return blocks.cogroup(
        repartition(responses, "block").groupBy("block")
    ).applyInArrow(finalize_block, columns)


class FingerprintedBlock(Protocol):
    """Data derived from a block's texts, including uniformly distributed 64-bit ``hashes`` for each text."""

    hashes: Ragged


def _counter_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Build keys from a shard id (high 32 bits) and a counter id (low 32 bits).

    Shard size stays constant as the corpus grows, so 32 bits are always enough for the counter id.
    """
    return ((hashes >> 32) * np.uint64(num_shards) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


class _CountShard:
    """A ``Shard`` that sums partial counts. Each request holds two uint32 rows: counter ids and their counts."""

    def __init__(self):
        self.summed = np.empty((2, 0), np.uint32)
        self.waiting = []

    @staticmethod
    def _tallies(requests: list[bytes]) -> np.ndarray:
        return np.hstack(
            [np.frombuffer(request, np.uint32).reshape(2, -1) for request in requests]
        )

    def _sum_up(self) -> np.ndarray:
        counter_ids, counts = np.hstack([self.summed, *self.waiting]).astype(np.uint64)
        sorted_entries = np.sort(counter_ids << 32 | counts)
        group_starts = run_bounds(sorted_entries >> 32)[:-1]
        totals = np.minimum(
            np.add.reduceat(sorted_entries & np.uint64(_MOST), group_starts), _MOST
        )
        self.summed, self.waiting = (
            np.array([sorted_entries[group_starts] >> 32, totals], np.uint32),
            [],
        )
        return self.summed

    @cached_property
    def _table(self) -> np.ndarray:
        return self._sum_up()

    def add(self, requests: list[bytes]) -> None:
        self.waiting.append(self._tallies(requests))
        if (
            sum(partial_counts.shape[1] for partial_counts in self.waiting)
            > _TALLIES_AT_ONCE
        ):
            self._sum_up()

    def answers(self, requests: list[bytes]) -> Iterator[bytes]:
        counter_ids, totals = self._table
        counts = totals[np.searchsorted(counter_ids, self._tallies(requests)[0])]
        return (
            counts[start:end].tobytes()
            for start, end in pairwise(
                lengths_to_bounds([len(request) // 8 for request in requests])
            )
        )


def with_corpus_counts[T: FingerprintedBlock](
    texts: DataFrame,
    fingerprint: Callable[[Ragged], T],
    finalize: Callable[[TextBlock, T, np.ndarray], Sequence],
    columns: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``finalize`` with each block, its fingerprints, and each fingerprint's count across all of ``texts``.

    Equal fingerprints get equal counts. Roughly one in several thousand collides with another on the same counter, so
    a count can be too high but never too low: a fingerprint with count 1 is guaranteed to be unique.
    """

    def extract_items(block: TextBlock) -> LookupItems:
        hashes = fingerprint(block.texts).hashes
        copies = block.rows["copies"].to_numpy()
        keys, counts = np.unique(
            _counter_keys(hashes.values, block.shards), return_counts=True
        )
        duplicate_hashes = hashes.take(np.flatnonzero(copies > 1))
        extra_counts = np.repeat(copies[copies > 1] - 1, duplicate_hashes.lengths)
        np.add.at(
            counts,
            np.searchsorted(keys, _counter_keys(duplicate_hashes.values, block.shards)),
            extra_counts,
        )
        partial_counts = np.array([keys, np.minimum(counts, _MOST)], np.uint64).astype(
            np.uint32
        )
        return LookupItems(
            keys >> 32, lambda start, end: partial_counts[:, start:end].tobytes()
        )

    def finalize_with_counts(block: TextBlock, responses: list[bytes]) -> Sequence:
        fingerprints = fingerprint(block.texts)
        _, inverse_idx = np.unique(
            _counter_keys(fingerprints.hashes.values, block.shards), return_inverse=True
        )
        return finalize(
            block,
            fingerprints,
            np.frombuffer(b"".join(responses), np.uint32)[inverse_idx],
        )

    return run_sharded_lookup(
        texts, extract_items, _CountShard, finalize_with_counts, columns, block_bytes
    )
