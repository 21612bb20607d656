"""Find and remove repeated passages with a sharded suffix array.

Suffixes with a common prefix of ``min_length`` bytes have the same anchor, so the corpus's suffix array can be
partitioned into one small array per anchor without splitting any relevant interval. The steps are:

1. Split the texts into segments by anchor, and keep those whose anchor occurs more than once in the corpus.
2. Deduplicate the segments, so that the cost of a passage does not depend on how often it is copied.
3. Find the maximal repeats among each anchor's distinct segments by comparing their bytes.
4. Join the repeats back to every occurrence of their segment.

An anchor with too many distinct segments for one task is *skewed*. Its segments are processed recursively as standalone
texts, using longer anchors. The longest anchor covers a whole window and cannot be skewed, which ends the recursion.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from islario.llm.anchors import Segments, anchored_segments
from islario.llm.corpus import ROW_KEY, map_batches
from islario.llm.lookup import (
    BLOCK_BYTES,
    TEXT_COLUMNS,
    TextBlock,
    build_keyed_texts,
    with_corpus_counts,
)
from islario.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    hash_spans,
    iter_batch_ranges,
    concat_ranges,
    run_bounds,
)
from islario.llm.suffix_array import Repeats, SuffixArray
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.runtime.session import get_max_parallelism

MAX_SUFFIXES_PER_TASK = 1 << 16
# Small anchor groups are sorted together in batches of up to this many suffixes.
_SUFFIX_BATCH_SIZE = 1 << 12
# An anchor with at most this many distinct segments is not worth another pass.
_SMALL_SEGMENT_COUNT = 1 << 10
_SEGMENT_KEY = ["anchor", "variant"]
# Factor by which each pass over skewed anchors reduces the span (the number of consecutive windows).
_REFINEMENT = 12
# Bytes compared on each side of a repeat group per pass; the last limit is reused for all further passes.
_EXTENSION_LIMITS = (8, 1 << 10, 1 << 15, 1 << 20)


class _ReportSpec(NamedTuple):
    """The output of a repeat search: ``describe`` returns arrays of segment index, offset, length and ``extra``.

    A report that lists a repeat's occurrences needs all their segments aligned at the anchor, so it cannot use
    ``merge_ties``.
    """

    describe: Callable[[Ragged, np.ndarray, SuffixArray, Repeats], list[np.ndarray]]
    extra: tuple[str, ...] = ()
    merge_ties: bool = False


def _list_occurrences(
    segments: Ragged, copies: np.ndarray, suffixes: SuffixArray, repeats: Repeats
) -> list[np.ndarray]:
    interval_sizes = repeats.end - repeats.first
    suffix_indices = concat_ranges(repeats.first, interval_sizes)
    cumulative_copies = lengths_to_bounds(copies[suffixes.string])
    starts = (
        segments.bounds[suffixes.string[repeats.first]] + suffixes.offset[repeats.first]
    )
    repeat_ids = hash_spans(segments.values, starts, repeats.length).view(np.int64)
    repeat_columns = (
        repeats.length,
        repeat_ids,
        cumulative_copies[repeats.end] - cumulative_copies[repeats.first],
    )
    return [
        suffixes.string[suffix_indices],
        suffixes.offset[suffix_indices],
        *(np.repeat(column, interval_sizes) for column in repeat_columns),
    ]


def _merge_spans(
    rows: Ragged, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return their row indices, starts and lengths in order."""
    # Leave a one-position gap between rows so that spans from different rows never merge.
    row_offsets = rows.bounds[row_indices] + row_indices
    order = np.argsort(row_offsets + starts)
    sorted_starts = (row_offsets + starts)[order]
    max_ends = np.maximum.accumulate(sorted_starts + lengths[order])
    run_starts = np.flatnonzero(sorted_starts > np.append(-1, max_ends)[:-1])
    return [
        row_indices[order[run_starts]],
        starts[order[run_starts]],
        max_ends[np.append(run_starts, len(order))[1:] - 1] - sorted_starts[run_starts],
    ]


def _compute_coverage(
    segments: Ragged, copies: np.ndarray, suffixes: SuffixArray, repeats: Repeats
) -> list[np.ndarray]:
    interval_sizes = repeats.end - repeats.first
    max_lengths = np.zeros_like(suffixes.length)
    np.maximum.at(
        max_lengths,
        concat_ranges(repeats.first, interval_sizes),
        np.repeat(repeats.length, interval_sizes),
    )
    covered = np.flatnonzero(max_lengths)
    return _merge_spans(
        segments,
        suffixes.string[covered],
        suffixes.offset[covered],
        max_lengths[covered],
    )


def _select_shared_segments(
    block: TextBlock, segments: Segments, counts: np.ndarray
) -> list:
    is_shared = (counts > 1) | segments.tied
    row_indices = segments.hashes.owners()[is_shared]
    starts = segments.starts[is_shared]
    lengths = segments.lengths[is_shared]
    data = block.texts.values.tobytes()
    segment_texts = [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    ]
    anchors = segments.hashes.values[is_shared].view(np.int64)
    return [
        *block.rows.take(row_indices).columns,
        starts - block.texts.bounds[row_indices],
        anchors,
        segment_texts,
    ]


def _scan_for_repeats(
    batch: pa.RecordBatch, report: _ReportSpec, min_length: int
) -> Iterator[list]:
    anchors, variants, copies = (
        batch[name].to_numpy() for name in (*_SEGMENT_KEY, "copies")
    )
    segments = Ragged.from_binary(batch["text"])
    group_bounds = run_bounds(anchors)
    # If an anchor has only one distinct segment, every suffix but the first is preceded by the same byte in all copies.
    first_suffix_only = np.repeat(np.diff(group_bounds) == 1, np.diff(group_bounds)) & (
        copies > 1
    )
    suffix_counts = np.where(first_suffix_only, 1, segments.lengths - min_length + 1)
    for start_group, end_group in iter_batch_ranges(
        lengths_to_bounds(suffix_counts)[group_bounds], _SUFFIX_BATCH_SIZE
    ):
        start = group_bounds[start_group]
        end = group_bounds[end_group]
        batch_segments = segments.between(start, end)
        suffixes = SuffixArray.build(batch_segments, suffix_counts[start:end])
        repeats = suffixes.maximal_repeats(min_length, copies[start:end] > 1)
        segment_indices, *report_columns = report.describe(
            batch_segments, copies[start:end], suffixes, repeats
        )
        yield [
            anchors[start + segment_indices],
            variants[start + segment_indices],
            *report_columns,
        ]


@dataclass(frozen=True)
class _RepeatSearch:
    report: _ReportSpec
    min_length: int
    task_suffixes: int
    block_bytes: int

    def over(self, texts: DataFrame, span: int | None = None) -> DataFrame:
        """Search the output of ``build_keyed_texts`` and return report rows with ``doc_id``, row key and ``start``."""
        if self.min_length < 1:
            raise ValueError("min_length must be positive")
        span = span or self.min_length * 2 // 3 + 1
        segment_fn = partial(
            anchored_segments,
            window=self.min_length,
            span=span,
            merge_ties=self.report.merge_ties,
        )
        schema = f"{TEXT_COLUMNS}, start long, anchor long, text binary"
        shared_segments = with_corpus_counts(
            texts, segment_fn, _select_shared_segments, schema, self.block_bytes
        )
        derived_columns = {
            "variant": F.xxhash64("text"),
            "suffixes": F.octet_length("text") - self.min_length + 1,
        }
        segments = materialize(shared_segments.withColumns(derived_columns)).frame

        skewed_anchors = materialize(
            self._crowded_anchors(segments).filter(F.lit(span > 1))
        )
        distinct_segments = segments.groupBy(*_SEGMENT_KEY, "text").agg(
            F.sum("copies").alias("copies")
        )
        column_names = [*_SEGMENT_KEY, "offset", "length", *self.report.extra]
        unskewed_segments = distinct_segments.join(
            skewed_anchors.frame, "anchor", "left_anti"
        )
        scan_fn = partial(
            _scan_for_repeats, report=self.report, min_length=self.min_length
        )
        matches = map_batches(
            unskewed_segments,
            scan_fn,
            ", ".join(f"{name} long" for name in column_names),
            grouped_by="anchor",
        )
        if skewed_anchors.rows:
            skewed_segments = distinct_segments.join(
                skewed_anchors.frame, "anchor", "left_semi"
            )
            skewed_segments = skewed_segments.selectExpr(
                "bigint(NULL) AS doc_id",
                "anchor AS _id",
                "variant AS _hash",
                "copies",
                "text",
            )
            refined_matches = self.over(
                materialize(skewed_segments).frame, max(1, span // _REFINEMENT)
            )
            matches = matches.unionByName(
                refined_matches.drop("doc_id").toDF(*column_names)
            )
        occurrences = segments.select("doc_id", *ROW_KEY, "start", *_SEGMENT_KEY).join(
            materialize(matches).frame, _SEGMENT_KEY
        )
        return occurrences.selectExpr(
            "doc_id", *ROW_KEY, "start + offset AS start", "length", *self.report.extra
        )

    def _crowded_anchors(self, segments: DataFrame) -> DataFrame:
        """Return skewed anchors: those exceeding a task's suffix limit or its share of the distinct segments."""
        anchor_stats = (
            segments.select(*_SEGMENT_KEY, "suffixes").distinct().groupBy("anchor")
        )
        anchor_stats = materialize(
            anchor_stats.agg(
                F.expr("sum(suffixes) AS load"), F.expr("count(1) AS rows")
            ),
            all=F.sum("rows"),
        )
        max_segments = max(
            (anchor_stats.metrics["all"] or 0)
            // get_max_parallelism(segments.sparkSession),
            _SMALL_SEGMENT_COUNT,
        )
        return anchor_stats.frame.filter(
            f"load > {self.task_suffixes} OR rows > {max_segments}"
        ).select("anchor")


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats from adjacent segments when they occur at exactly the same locations."""
    first_occurrences = occurrences.groupBy("repeat_id").agg(
        F.min(F.struct(*ROW_KEY, "start")).alias("leader")
    )
    with_shifts = join_aggregate(
        occurrences, first_occurrences, ["repeat_id"]
    ).withColumn("shift", F.expr("start - leader.start"))
    layout_hash = F.expr("bit_xor(xxhash64(_id, _hash, shift)) AS layout")
    layouts = with_shifts.groupBy("repeat_id", "leader", "length").agg(layout_hash)
    layouts = layouts.selectExpr(
        "repeat_id", "layout", "leader.start AS first", "leader.start + length AS last"
    )
    # Repeats with the same layout all first occur in the same text, which bounds the window partition size.
    layout_window = Window.partitionBy("layout").orderBy("first", "last")
    previous_max_end = F.max("last").over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = layouts.withColumn("apart", F.col("first") > previous_max_end).withColumn(
        "run", F.count_if("apart").over(layout_window)
    )
    merged = runs.groupBy("layout", "run").agg(
        F.expr("min_by(repeat_id, (first, last)) AS repeat_id"),
        F.expr("max(last) - min(first) AS length"),
    )
    return (
        occurrences.drop("length")
        .join(merged.select("repeat_id", "length"), "repeat_id")
        .select(*occurrences.columns)
    )


def _common_prefix_length_sql(side: str, limit: int) -> str:
    """Build SQL for a group's common prefix length of ``side``, up to ``limit``, by binary search on its min and max."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(limit.bit_length())))
    prefix_matches = f"n + step <= length(least_{side}) AND startswith(greatest_{side}, left(least_{side}, n + step))"
    return f"aggregate(array({steps}), 0, (n, step) -> IF({prefix_matches}, n + step, n)) AS {side}"


def _extend_repeats(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group in both directions while all its occurrences match, then deduplicate the resulting groups.

    Merging alone stops inside a passage that has additional occurrences, because its segments' repeats include them.
    """
    active = materialize(groups).frame
    finished = []
    sides = ("behind", "ahead")
    for limit in chain(_EXTENSION_LIMITS, repeat(_EXTENSION_LIMITS[-1])):
        left_context_sql = f"substring(text, int(greatest(start - {limit}, 0) + 1), int(least(start, {limit})))"
        contexts = texts.join(active, ROW_KEY).selectExpr(
            "repeat_id",
            f"reverse(decode({left_context_sql}, 'ISO-8859-1')) AS behind",
            f"decode(substring(text, int(start + length + 1), {limit}), 'ISO-8859-1') AS ahead",
        )
        context_min_max = contexts.groupBy("repeat_id").agg(
            *(F.min(side).alias(f"least_{side}") for side in sides),
            *(F.max(side).alias(f"greatest_{side}") for side in sides),
        )
        reached_limit = F.greatest(*sides) == limit
        match_lengths = context_min_max.selectExpr(
            "repeat_id", *(_common_prefix_length_sql(side, limit) for side in sides)
        )
        extensions = materialize(match_lengths, open=F.count_if(reached_limit))
        updated_columns = {
            "start": F.expr("start - behind"),
            "length": F.expr("behind + length + ahead"),
        }
        extended = active.join(extensions.frame, "repeat_id").withColumns(
            updated_columns
        )
        finished.append(extended.filter(~reached_limit).select(*groups.columns))
        if not extensions.metrics["open"]:
            break
        active = materialize(
            extended.filter(reached_limit).select(*groups.columns)
        ).frame

    maximal = reduce(DataFrame.union, finished)
    first_occurrences = maximal.groupBy("repeat_id").agg(
        F.min(F.struct(*ROW_KEY, "start", "length")).alias("leader")
    )
    canonical_ids = first_occurrences.groupBy("leader").agg(
        F.min("repeat_id").alias("repeat_id")
    )
    return maximal.join(canonical_ids, "repeat_id", "left_semi").select(*groups.columns)


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 200,
    task_suffixes: int = MAX_SUFFIXES_PER_TASK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per repeat occurrence: ``doc_id``, ``start``, ``length``, ``repeat_id`` and ``occurrences``.

    Positions are UTF-8 byte offsets. Each group is a maximal repeat, of any length, with all its occurrences: it cannot
    be extended in either direction. Every repeated substring of ``min_length`` bytes is contained in a group with
    exactly the same occurrences. A longer repeat whose parts all have additional occurrences may be reported only
    through those parts. Duplicate rows each count towards ``occurrences`` but are listed once; null texts have no
    repeats. Each task sorts at most ``task_suffixes`` suffixes at a time. Periodic text produces one occurrence per
    period, so remove long runs beforehand.
    """
    texts = build_keyed_texts(docs)
    search = _RepeatSearch(
        _ReportSpec(_list_occurrences, ("repeat_id", "occurrences")),
        min_length,
        task_suffixes,
        block_bytes,
    )
    return _extend_repeats(
        _merge_overlapping_repeats(materialize(search.over(texts).distinct()).frame),
        texts,
    ).drop(*ROW_KEY)


def _remove_spans(batch: pa.RecordBatch) -> Iterator[list]:
    texts = Ragged.from_binary(batch["text"])
    spans = Ragged.from_lists(batch["spans"])
    row_indices, starts, lengths = _merge_spans(
        texts, spans.owners(), *np.divmod(spans.values, 1 << 32)
    )
    is_span_edge = np.zeros(len(texts.values) + 1, bool)
    for offsets in (starts, starts + lengths):
        is_span_edge[texts.bounds[row_indices] + offsets] ^= True
    keep_mask = ~np.logical_xor.accumulate(is_span_edge[:-1])
    span_bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    kept_texts = Ragged(
        texts.values[keep_mask], texts.bounds - lengths_to_bounds(lengths)[span_bounds]
    )
    removed_spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    yield [
        batch["doc_id"],
        texts.lengths,
        pa.ListArray.from_arrays(span_bounds.astype(np.int32), removed_spans),
        kept_texts.to_binary(),
    ]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    task_suffixes: int = MAX_SUFFIXES_PER_TASK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another position, in the
    same text or another, overlapping or not. All occurrences are removed. ``kept`` is binary because a span boundary
    may split a multi-byte character. Null texts are treated as empty, and duplicate rows count as copies of each other.
    Empty input returns no rows. A very long text consisting of one repeated byte or a short repeating pattern costs
    about as much as any other text of that length.
    """
    texts = build_keyed_texts(docs)
    covered = _RepeatSearch(
        _ReportSpec(_compute_coverage, merge_ties=True),
        min_length,
        task_suffixes,
        block_bytes,
    ).over(texts)
    spans = covered.groupBy(*ROW_KEY).agg(
        F.expr("collect_set(shiftleft(start, 32) + length) AS spans")
    )
    texts_with_spans = join_aggregate(texts, spans, ROW_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    return map_batches(texts_with_spans, _remove_spans, schema)
