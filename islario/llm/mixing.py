"""Interleave sources at target weights using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is randomly ordered and split into blocks. For a source with share ``w``, block ``b`` (zero-based) is
released at slot ``floor(b / w)`` and due before slot ``ceil((b + 1) / w)``. Each slot goes to the released block with
the earliest deadline, so after any ``t`` slots a source's block count differs from ``w * t`` by less than one.

The schedule's period is the sum of the integer weights. One cycle is therefore computed from the weights alone, and
Spark numbers the blocks and joins each to its turn in the cycle. Sources with equal quotas have the same releases and
deadlines, so they are grouped into one ``lane``, within which each has an index, its ``seat``. A cycle of ``n`` slots
has fewer than ``sqrt(2 * n)`` such lanes, regardless of the number of sources.

Tasks compute the cycle in parallel, in chunks of slots. The *backlog*, the number of blocks released but not yet
served, can be derived from the weights at any slot. Its minima determine which blocks are still pending at the start of
a chunk, so the schedule does not depend on chunk boundaries.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice
from numbers import Integral

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from islario.functions.columns import quoted
from islario.llm.corpus import (
    ROW_KEY,
    ddl_to_arrow_schema,
    select_documents_by_key,
    map_batches,
    row_key,
)
from islario.operators.ordering import number_rows
from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df, get_max_parallelism, task_rows

# Either a mapping of source to integer weight, where the key None pools all unlisted sources (including null), or a
# DataFrame with one row per nullable ``source``, whose document ``quota``, rounded up to whole blocks, is its weight.
Weights = Mapping[str | None, int] | DataFrame
IntByLane = Mapping[int, int]

_POOLED_LANE = -1
_CYCLE_SCHEMA = (
    "lane long, seat long, turn long, slot long, release long, deadline long"
)
# Output range partition sizing: target size, minimum size that justifies a separate core, and per-row overhead.
_RANGE_BYTES = 32 << 20
_LEAST_RANGE_BYTES = 4 << 20
_ROW_BYTES = 32
# Maximum number of spans to broadcast, at 36 bytes each.
_MAX_SPANS = 1 << 20


def _select_distinct_rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", *row_key("source")).distinct()


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, free_share: float = 0.1
) -> DataFrame:
    """Return a ``quota`` for each ``source``, proportional to ``size ** exponent`` and capped at the source's size.

    The total budget is the corpus size, so equally sized sources are not downsampled. The budget is raised if it would
    downsample a source holding at most ``free_share`` of the rows, as can happen with a long tail of tiny sources.
    Quotas vary smoothly with the sizes. As in the mixture, null is a valid source and duplicate rows count once.
    """
    raw_weight = F.col("count") ** exponent
    counts = materialize(
        _select_distinct_rows(docs).groupBy("source").count(),
        total=F.sum("count"),
        tempered=F.sum(raw_weight),
    )
    total_rows, total_weight = (
        counts.metrics[name] or 1 for name in ("total", "tempered")
    )
    scale = max(total_rows / total_weight, (free_share * total_rows) ** (1 - exponent))
    return counts.frame.select(
        "source", F.least("count", F.ceil(scale * raw_weight)).alias("quota")
    )


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _cycle_length(weights: IntByLane, lane_sizes: IntByLane) -> int:
    return sum(weight * lane_sizes[lane] for lane, weight in weights.items())


def generate_pfair_cycle(
    weights: IntByLane,
    lane_sizes: IntByLane | None = None,
    served: IntByLane | None = None,
) -> Iterator[dict[str, int]]:
    """Yield each ``slot`` of a cycle with its ``lane``, ``seat``, ``turn``, ``release`` and ``deadline``.

    ``lane_sizes`` is the number of sources per lane and defaults to one each. If ``served`` is given, the cycle resumes
    after that many blocks of each lane.
    """
    lane_sizes, served = lane_sizes or dict.fromkeys(
        weights, 1
    ), served or dict.fromkeys(weights, 0)
    cycle_length = _cycle_length(weights, lane_sizes)

    def get_next_block(lane: int, num_served: int) -> tuple[int, int, int]:
        return (
            num_served // lane_sizes[lane] * cycle_length // weights[lane],
            lane,
            num_served,
        )

    unreleased = sorted(get_next_block(lane, served[lane]) for lane in weights)
    released = []
    for slot in range(sum(served.values()), cycle_length):
        while unreleased and unreleased[0][0] <= slot:
            release, lane, num_served = heapq.heappop(unreleased)
            heapq.heappush(
                released,
                (
                    _ceil_div(
                        (num_served // lane_sizes[lane] + 1) * cycle_length,
                        weights[lane],
                    ),
                    lane,
                    num_served,
                    release,
                ),
            )
        deadline, lane, num_served, release = heapq.heappop(released)
        turn, seat = divmod(num_served, lane_sizes[lane])
        yield {
            "slot": slot,
            "lane": lane,
            "seat": seat,
            "turn": turn,
            "release": release,
            "deadline": deadline,
        }
        heapq.heappush(unreleased, get_next_block(lane, num_served + 1))


def _find_min_backlogs(
    weights: IntByLane, lane_sizes: IntByLane, start: int, end: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield each lane, its first turn due after ``end``, and the minimum backlog since that turn's release.

    Only slots in ``[start, end)`` are considered. The minimum is None for a turn released at or after ``end``.
    """
    cycle_length = _cycle_length(weights, lane_sizes)
    backlog = -start
    deltas = np.full(end - start, -1)
    for lane, weight in weights.items():
        turns = range(
            _ceil_div(start * weight, cycle_length),
            _ceil_div(end * weight, cycle_length),
        )
        backlog += turns.start * lane_sizes[lane]
        deltas[[turn * cycle_length // weight - start for turn in turns]] += lane_sizes[
            lane
        ]
    suffix_minima = np.minimum.accumulate((backlog + deltas.cumsum())[::-1])[
        ::-1
    ].tolist()
    for lane, weight in weights.items():
        turn = end * weight // cycle_length
        release = turn * cycle_length // weight
        yield lane, turn, (
            suffix_minima[max(release - start, 0)] if release < end else None
        )


def _count_blocks_served_before(
    weights: IntByLane,
    lane_sizes: IntByLane,
    slot: int,
    min_backlogs: Mapping[int, int | None],
) -> dict[int, int]:
    """Count each lane's blocks served before ``slot``, given the minimum backlog since its current turn's release.

    A block due after ``slot`` is served before it only when no block due earlier is pending. Such blocks are therefore
    dequeued, earliest deadline first, whenever the backlog falls below their count.
    """
    cycle_length = _cycle_length(weights, lane_sizes)
    pending = []
    backlog = 0
    turns = {lane: slot * weight // cycle_length for lane, weight in weights.items()}
    served = {lane: turn * lane_sizes[lane] for lane, turn in turns.items()}
    for _, lane in sorted(
        (turns[lane] * cycle_length // weights[lane], lane)
        for lane in weights
        if min_backlogs[lane] is not None
    ):
        heapq.heappush(
            pending,
            (
                _ceil_div((turns[lane] + 1) * cycle_length, weights[lane]),
                lane,
                lane_sizes[lane],
            ),
        )
        backlog += lane_sizes[lane]
        while backlog > min_backlogs[lane]:
            deadline, earliest_lane, num_blocks = heapq.heappop(pending)
            num_dequeued = min(num_blocks, backlog - min_backlogs[lane])
            served[earliest_lane] += num_dequeued
            backlog -= num_dequeued
            if num_dequeued < num_blocks:
                heapq.heappush(
                    pending, (deadline, earliest_lane, num_blocks - num_dequeued)
                )
    return served


def _build_cycle_table(
    spark: SparkSession, weights: IntByLane, lane_sizes: IntByLane, num_slots: int
) -> DataFrame:
    """Compute the first ``num_slots`` rows of ``generate_pfair_cycle``, with each task handling one chunk at a time."""
    chunk_size = max(task_rows(spark), len(weights))
    schema = ddl_to_arrow_schema(_CYCLE_SCHEMA)
    num_chunks = _ceil_div(num_slots, chunk_size)
    num_tasks = max(min(num_chunks, get_max_parallelism(spark)), 1)

    def scan_previous_chunks(batch: pa.RecordBatch) -> Iterator[list]:
        for chunk_id in batch["id"].to_pylist():
            minima = _find_min_backlogs(
                weights,
                lane_sizes,
                max(chunk_id - 1, 0) * chunk_size,
                chunk_id * chunk_size,
            )
            yield [[chunk_id] * len(weights), *map(list, zip(*minima, strict=True))]

    def schedule_chunk(minima: pa.Table) -> pa.Table:
        start = minima["stretch"][0].as_py() * chunk_size
        min_backlogs = dict(
            zip(minima["lane"].to_pylist(), minima["low"].to_pylist(), strict=True)
        )
        turns = generate_pfair_cycle(
            weights,
            lane_sizes,
            _count_blocks_served_before(weights, lane_sizes, start, min_backlogs),
        )
        return pa.Table.from_pylist(
            list(islice(turns, min(chunk_size, num_slots - start))), schema
        )

    chunk_minima = map_batches(
        spark.range(0, num_chunks, 1, num_tasks),
        scan_previous_chunks,
        "stretch int, lane long, turn long, low long",
    )
    running_minima = chunk_minima.withColumn(
        "low", F.min("low").over(Window.partitionBy("lane", "turn").orderBy("stretch"))
    )
    return (
        running_minima.repartitionById(num_tasks, "stretch")
        .groupBy("stretch")
        .applyInArrow(schedule_chunk, _CYCLE_SCHEMA)
    )


def _random_sort_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "_hash")


def _assign_random_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Rank each owner's rows from 0 in pseudo-random order, partitioning by the leading bits of the sort key."""
    partition_bits = (8 * get_max_parallelism(df.sparkSession)).bit_length()
    keyed = df.withColumn("draw", _random_sort_key(seed))
    keyed = keyed.withColumn("part", F.shiftright("draw", 64 - partition_bits))
    offset = F.sum("count").over(Window.partitionBy("owner").orderBy("part")) - F.col(
        "count"
    )
    offsets = (
        keyed.groupBy("owner", "part")
        .count()
        .select("owner", "part", offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("owner", "part").orderBy("draw", "_id")
    )
    return keyed.join(offsets, ["owner", "part"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )


def _owners(
    df: DataFrame, weights: Weights, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with an ``owner`` (their source or the pool), and each owner's ``lane`` and ``weight``."""
    # Wrap the name in a struct to make the join key null-safe.
    owner = F.struct("name").alias("owner")
    if isinstance(weights, DataFrame):
        num_blocks = F.ceil(F.col("quota") / block_size).cast("long")
        targets = weights.select(
            F.col("source").alias("name"),
            num_blocks.alias("lane"),
            num_blocks.alias("weight"),
        )
        named = df.withColumn("name", F.col("source"))
    else:
        if not all(
            isinstance(weight, Integral) and weight >= 0 for weight in weights.values()
        ):
            raise ValueError(
                "Weights must be whole numbers and not negative; write shares of 0.7 and 0.3 as 7 and 3"
            )
        lanes = enumerate([None, *sorted(weights.keys() - {None})], start=_POOLED_LANE)
        target_rows = [
            {"name": name, "lane": lane, "weight": weights.get(name, 0)}
            for lane, name in lanes
        ]
        targets = create_local_df(
            df.sparkSession, target_rows, "name string, lane long, weight long"
        )
        named = df.join(F.broadcast(targets), F.col("source") == F.col("name"), "left")
    return named.select(*df.columns, owner), targets.filter("weight > 0").select(
        owner, "lane", "weight"
    )


def _build_keyed_schedule(
    docs: DataFrame, weights: Weights, block_size: int, seed: int
) -> DataFrame:
    if block_size < 1:
        raise ValueError("A block must hold a document")
    rows, targets = _owners(_select_distinct_rows(docs), weights, block_size)
    rows = materialize(rows).frame
    block_counts = rows.groupBy("owner").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    owners = number_rows(
        block_counts.join(targets, "owner"), ["owner"], "seat", partition_by=["lane"]
    )

    lanes = (
        owners.groupBy("lane", "weight")
        .agg(F.count("*").alias("seats"), F.min("blocks").alias("blocks"))
        .collect()
    )
    lane_weights = {row.lane: row.weight for row in lanes}
    lane_sizes = {row.lane: row.seats for row in lanes}
    cycle_length = _cycle_length(lane_weights, lane_sizes)
    # The mixture ends no later than the deadline of the first block that a source cannot supply.
    limiting_lanes = [row for row in lanes if row.lane != _POOLED_LANE] or lanes
    last_deadline = min(
        (
            _ceil_div((row.blocks + 1) * cycle_length, row.weight)
            for row in limiting_lanes
        ),
        default=0,
    )
    cycle = materialize(
        _build_cycle_table(
            docs.sparkSession,
            lane_weights,
            lane_sizes,
            min(cycle_length, last_deadline),
        )
    ).frame

    def assign_slots(blocks: DataFrame) -> DataFrame:
        with_turn = blocks.withColumn("turn", F.expr("block % weight"))
        return with_turn.join(cycle, ["lane", "seat", "turn"], "left").withColumns(
            {
                name: F.expr(f"block DIV weight * {cycle_length} + {name}")
                for name in ("release", "deadline", "slot")
            }
        )

    unfilled_slots = assign_slots(
        owners.filter(F.col("lane") != _POOLED_LANE).withColumnRenamed(
            "blocks", "block"
        )
    )
    end_slot = unfilled_slots.agg(F.min("slot")).first()[0]
    ranked = _assign_random_ranks(rows, seed).withColumn(
        "block", F.expr(f"rank DIV {block_size}")
    )
    scheduled = assign_slots(ranked.join(owners, "owner", "left"))
    is_selected = F.isnotnull("slot") & (
        F.lit(True) if end_slot is None else F.col("slot") < end_slot
    )
    with_position = scheduled.withColumn(
        "position", F.expr(f"slot * {block_size} + rank % {block_size}")
    )
    schedule_cols = (
        F.when(is_selected, F.col(name)).alias(name)
        for name in ("release", "deadline", "slot", "position")
    )
    return with_position.select(
        "doc_id",
        "source",
        "block",
        *schedule_cols,
        is_selected.alias("selected"),
        *ROW_KEY,
    )


def build_mixture_schedule(
    docs: DataFrame, weights: Weights, block_size: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each document a ``block``, the block's ``release``, ``deadline`` and ``slot``, and a ``position``.

    The mixture ends at the first slot that a listed source cannot fill. Documents before that slot are ``selected``,
    without replacement. A source's last block may be partial. The pool of unlisted sources never ends the mixture: once
    it is exhausted, its slots stay empty. A source with no weight gets no slots, and the weight of a source with no
    documents is redistributed. Rows are deduplicated on id, text and source, with nulls treated as ordinary values.
    With ``compute_temperature_weights`` there is no pool, and every source reaches its quota before the mixture ends.
    Unselected documents have a null release, deadline, slot and position. Empty input returns no rows.
    """
    return _build_keyed_schedule(docs, weights, block_size, seed).drop(*ROW_KEY)


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 4, seed: int = 0
) -> DataFrame:
    """Return the documents selected by ``build_mixture_schedule``, with all their columns, in mixture order.

    Within a source, positions increase with the random sort key, so a small table of key intervals (*spans*) maps each
    document to its range partition, if any. Selected texts are shuffled once and matched to their positions within that
    partition; the rest are never shuffled. Falls back to a join and sort if there are duplicate rows or too many spans
    to broadcast.
    """
    spark = docs.sparkSession
    selected = (
        _build_keyed_schedule(docs, weights, block_size, seed)
        .filter("selected")
        .select(*ROW_KEY, "source", "position")
    )
    doc_stats = docs.groupBy(*row_key("source")).agg(
        F.expr("count(1) AS count"), F.expr("max(octet_length(text)) AS size")
    )
    scheduled = materialize(
        selected.join(doc_stats, ROW_KEY),
        last=F.max("position"),
        size=F.sum("size"),
        most=F.max("count"),
    )
    max_position, total_bytes, max_copies = (
        scheduled.metrics[name] or 0 for name in ("last", "size", "most")
    )

    total_bytes += _ROW_BYTES * scheduled.rows
    num_cores = min(
        total_bytes // _LEAST_RANGE_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    num_ranges = min(
        max(_ceil_div(total_bytes, _RANGE_BYTES), num_cores), get_max_parallelism(spark)
    )
    positions = scheduled.frame.withColumn(
        "range", F.expr(f"int(position DIV {max_position // num_ranges + 1})")
    )
    key_bucket = F.shiftright(
        _random_sort_key(seed), 64 - num_ranges.bit_length()
    ).alias("cell")
    spans = positions.groupBy(F.xxhash64("source").alias("origin"), key_bucket, "range")
    spans = materialize(
        spans.agg(
            F.min(_random_sort_key(seed)).alias("low"),
            F.max(_random_sort_key(seed)).alias("high"),
        )
    )
    if max_copies > 1 or spans.rows > _MAX_SPANS:
        return select_documents_by_key(
            docs, positions.select(*ROW_KEY, "position"), "source", order_by="position"
        )

    row_struct = F.struct(*map(quoted, docs.columns)).alias("row")
    keyed = docs.select(
        *row_key("source"), F.xxhash64("source").alias("origin"), row_struct
    ).select("*", key_bucket)
    in_span = _random_sort_key(seed).between(F.col("low"), F.col("high"))
    routed = keyed.join(F.broadcast(spans.frame), ["origin", "cell"]).filter(in_span)
    combined = routed.select("range", *ROW_KEY, "row").unionByName(
        positions.select("range", *ROW_KEY, "position"), allowMissingColumns=True
    )
    doc_position = F.max("position").over(Window.partitionBy("range", *ROW_KEY))
    matched = combined.repartitionById(num_ranges, "range").withColumn(
        "position", doc_position
    )
    return (
        matched.filter("row IS NOT NULL AND position IS NOT NULL")
        .sortWithinPartitions("position")
        .select("row.*")
    )
