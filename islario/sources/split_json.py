"""Read JSON objects of any size in parallel, even when they are written on a single line.

Spark divides a file into *splits* after closing braces. No escape sequence can be pending there, but a task cannot tell
whether its split starts inside a string, or at what nesting depth. The first pass therefore computes how each split
changes both, for either initial string state, and cumulative sums over a file's splits give each its actual initial
state. The second pass divides the text into *segments* (numbered by the ``stretch`` column):

- *Runs* hold a few complete elements of a *member*, that is, an array or object directly inside the top-level value.
- The remaining segments together form the file's *outline*, in which every member is left empty.

A file is valid JSON if and only if its outline and all its runs are, so they can be parsed independently. Only the few
segments that span a task or batch boundary are shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.parts import group_by_split, read_splits

MAX_ELEMENT_BYTES = 128 << 20

_SLICE_BYTES = 4 << 20
# Spark reads materialized rows in batches of thousands, so runs are kept this small unless one element is larger.
_RUN_BYTES = 8 << 10
# The text reader drops a byte order mark, which JSON does not allow.
_BYTE_ORDER_MARK_BYTES = 3

_QUOTE, _COMMA = b'",'
_IS_STRUCTURAL_BYTE = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)

# Running counts at the start of a segment: boundaries, members opened, member-level commas, and open object members.
_COUNTER_COLUMNS = ["stretch", "member", "commas", "objects"]


class JsonSplitResult(NamedTuple):
    """JSON files split into outlines and runs. ``file`` is the ``scanned_file_id``, and every ``text`` is binary.

    ``outlines`` has one row per file. In its ``text``, each array member is replaced by ``[member, commas]``. The text
    is null if the file's quotes or brackets are unbalanced, or if the file is ``oversized``.

    ``runs`` has each run's ``text`` as a standalone array or object, or null if an element is missing next to a comma.
    A run's ``commas`` minus those of its ``member`` in the outline is the number of elements that precede it.
    """

    outlines: DataFrame
    runs: DataFrame


def _slices(
    lines: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, np.ndarray]]:
    """Yield slices of a split with the positions and values of their tokens: brackets, commas and unescaped quotes."""
    for batch in lines:
        text = b"}".join([*batch["text"].to_pylist(), b""])
        masked = text.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        for start in range(0, len(text), _SLICE_BYTES):
            masked_slice = masked[start : start + _SLICE_BYTES]
            positions = np.flatnonzero(
                np.frombuffer(masked_slice.translate(_IS_STRUCTURAL_BYTE), bool)
            )
            yield batch, text[start : start + _SLICE_BYTES], positions, np.frombuffer(
                masked_slice, np.uint8
            )[positions]


def _scan_split_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each split's ``size``, quote count and depth changes (``gains``) for an unquoted and a quoted start."""
    for (file, split_id), lines in group_by_split(batches):
        size = 0
        quote_count = 0
        depth_changes = np.zeros(2, np.int64)
        for batch, text, _, tokens in _slices(lines):
            quote_parity = (quote_count + np.cumsum(tokens == _QUOTE)) % 2
            depth_changes += np.bincount(quote_parity, _DEPTH_DELTAS[tokens], 2).astype(
                np.int64
            )
            size = size + len(text)
            quote_count = quote_count + np.sum(tokens == _QUOTE)
            file_size = batch["file_size"][:1]
        stats = {"size": [size], "quotes": [quote_count], "gains": [depth_changes]}
        yield pa.record_batch(
            {"file": [file], "part": [split_id], "file_size": file_size, **stats}
        )


def _sum_over_preceding_splits(name: str) -> Column:
    window = (
        Window.partitionBy("file")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(name).over(window), F.lit(0))


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Return each split's statistics along with its initial ``offset``, ``depth`` and ``quoted`` state."""
    stats = lines.mapInArrow(
        _scan_split_states,
        "file long, part long, file_size long, size long, quotes long, gains array<long>",
    )
    states = stats.withColumns(
        {
            "offset": _sum_over_preceding_splits("size"),
            "quoted": _sum_over_preceding_splits("quotes") % 2,
        }
    )
    return states.withColumn("gain", F.expr("gains[int(quoted)]")).withColumn(
        "depth", _sum_over_preceding_splits("gain")
    )


def _find_segment_boundaries(
    positions: np.ndarray, tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the segment boundaries among tokens outside strings.

    Return their positions, whether a run follows each one, and the ``_COUNTER_COLUMNS`` values from each one onward.
    """
    deltas = _DEPTH_DELTAS[tokens]
    depths = depth + np.cumsum(deltas)
    opens = (deltas > 0) & (depths == 2)
    closes = (deltas < 0) & (depths == 1)
    commas = (tokens == _COMMA) & (depths == 2)
    comma_indices = np.flatnonzero(commas)
    is_boundary = opens | closes
    is_boundary[
        comma_indices[np.diff(positions[comma_indices] // _RUN_BYTES, prepend=-1) > 0]
    ] = is_boundary[comma_indices[-1:]] = True
    indices = np.flatnonzero(is_boundary)
    object_deltas = deltas[indices] * np.isin(tokens[indices], list(b"{}"))
    counters = [
        np.arange(1, len(indices) + 1),
        opens[indices].cumsum(),
        np.searchsorted(comma_indices, indices, "right"),
        object_deltas.cumsum(),
    ]
    return positions[indices], ~closes[indices], np.array(counters)


def _segment_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield segments, including both boundary tokens, with per-split counters. Those that span slices are fragmented."""
    for (file, split_id), lines in group_by_split(batches):
        base_counters = np.zeros((len(_COUNTER_COLUMNS), 1), np.int64)
        offset = None
        for batch, text, positions, tokens in _slices(lines):
            if offset is None:
                offset, quoted, depth = (
                    batch[name][0].as_py() or 0
                    for name in ("offset", "quoted", "depth")
                )
            # A closing brace was re-appended to every line, but the file's last line may not have had one.
            text = text[: batch["file_size"][0].as_py() - offset]
            unquoted = ((quoted + np.cumsum(tokens == _QUOTE)) % 2 == 0) & (
                positions < len(text)
            )
            boundaries, in_member, counters = _find_segment_boundaries(
                positions[unquoted], tokens[unquoted], depth
            )
            counters = np.hstack([base_counters, base_counters + counters])
            starts = np.append(0, boundaries)
            ends = np.append(boundaries + 1, len(text))
            indices = np.arange(len(starts))
            yield pa.record_batch(
                {
                    "file": np.full(len(starts), file),
                    "part": np.full(len(starts), split_id),
                    "start": offset + starts,
                    "size": ends - starts,
                    "is_run": np.append(depth >= 2, in_member),
                    "is_first": indices > 0,
                    "is_last": indices < len(boundaries),
                    **dict(zip(_COUNTER_COLUMNS, counters, strict=True)),
                    "text": pa.array(
                        map(text.__getitem__, map(slice, starts, ends)), pa.binary()
                    ),
                }
            )
            base_counters = counters[:, -1:]
            offset = offset + len(text)
            quoted = quoted + np.sum(tokens == _QUOTE)
            depth = depth + _DEPTH_DELTAS[tokens[unquoted]].sum()


def _materialize_segments(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Materialize the segments and segment fragments, and return them with per-file counters."""
    # A file's first split starts from the zero state, so both broadcasts have only one row per split boundary.
    initial_states = splits.filter("part > 0").select(
        "file", "part", "offset", "quoted", "depth"
    )
    counter_fields = ", ".join(f"{name} long" for name in _COUNTER_COLUMNS)
    flag_fields = "is_run boolean, is_first boolean, is_last boolean"
    schema = f"file long, part long, start long, size long, {flag_fields}, {counter_fields}, text binary"
    segments = materialize(
        lines.join(F.broadcast(initial_states), ["file", "part"], "left").mapInArrow(
            _segment_splits, schema
        )
    ).frame

    totals = segments.groupBy("file", "part").agg(
        *(F.max_by(name, "stretch").alias(name) for name in _COUNTER_COLUMNS)
    )
    preceding_totals = F.struct(
        *(_sum_over_preceding_splits(name).alias(name) for name in _COUNTER_COLUMNS)
    )
    counter_offsets = materialize(
        totals.select("file", "part", preceding_totals.alias("earlier")).filter(
            "part > 0"
        )
    ).frame
    file_counters = {
        name: F.expr(f"{name} + zeroifnull(earlier.{name})")
        for name in _COUNTER_COLUMNS
    }
    return segments.join(
        F.broadcast(counter_offsets), ["file", "part"], "left"
    ).withColumns(file_counters)


def _validate_files(
    splits: DataFrame, segments: DataFrame, max_element_bytes: int
) -> DataFrame:
    """Check whether each file is ``balanced`` and whether it is ``oversized``, without concatenating any text."""
    merged_sizes = segments.groupBy("file", F.expr("IF(is_run, stretch, -1)")).agg(
        F.sum("size").alias("size")
    )
    max_sizes = merged_sizes.groupBy("file").agg(F.max("size").alias("largest"))
    final_states = splits.groupBy("file").agg(
        F.expr("sum(size) - max(file_size) AS surplus"),
        F.expr("sum(quotes) % 2 AS quoted"),
        F.expr("sum(gain) AS depth"),
    )
    # The surplus is the one brace that may have been appended. Bytes are missing if the reader skipped an overlong line.
    return final_states.join(max_sizes, "file").selectExpr(
        "file",
        "surplus IN (0, 1) AND quoted = 0 AND depth + surplus = 0 AS balanced",
        f"largest > {max_element_bytes + _RUN_BYTES} OR surplus < -{_BYTE_ORDER_MARK_BYTES} AS oversized",
    )


def max_text_bytes(max_element_bytes: int = MAX_ELEMENT_BYTES) -> int:
    """Return the maximum number of bytes that ``split_json`` reads between two closing braces."""
    return max_element_bytes + _RUN_BYTES


def split_json(
    spark: SparkSession, path: PathLike, max_element_bytes: int = MAX_ELEMENT_BYTES
) -> JsonSplitResult:
    """Split the files at ``path`` into outlines and runs, independent of split boundaries. Empty files are omitted.

    Each element and each outline must fit in a task's memory. A file in which either is much larger than
    ``max_element_bytes`` is flagged as oversized and skipped; a corrupt or non-JSON file can be flagged the same way.
    """
    lines = read_splits(
        spark, path, "}", F.col("file_size"), longest=max_text_bytes(max_element_bytes)
    )
    splits = materialize(_resolve_split_states(lines)).frame
    segments = _materialize_segments(lines, splits)
    files = materialize(_validate_files(splits, segments, max_element_bytes)).frame
    valid_segments = segments.join(
        files.filter("oversized OR NOT balanced"), "file", "left_anti"
    )

    ordered_text = F.expr(
        "listagg(text) WITHIN GROUP (ORDER BY start, stretch) AS text"
    )
    label = "binary(concat_ws(',', string(member), string(commas)))"
    labelled_text = F.expr(
        f"IF(is_last AND endswith(text, binary('[')), concat(text, {label}), text)"
    )
    outlines = (
        valid_segments.filter("NOT is_run")
        .withColumn("text", labelled_text)
        .groupBy("file")
        .agg(ordered_text)
    )

    reassembled = (
        valid_segments.filter("is_run AND NOT (is_first AND is_last)")
        .groupBy("file", *_COUNTER_COLUMNS)
        .agg(ordered_text)
    )
    runs = (
        valid_segments.filter("is_run AND is_first AND is_last")
        .select(*reassembled.columns)
        .union(reassembled)
    )
    standalone_json = r"""
        IF(string(text) RLIKE r'\A(?:,[ \t\r\n]*+.|.[ \t\r\n]*+,)\z', NULL, concat(
            binary(IF(objects = 1, '{', '[')),
            substring(text, 2, length(text) - 2),
            binary(IF(objects = 1, '}', ']'))))"""
    return JsonSplitResult(
        files.join(outlines, "file", "left").select("file", "oversized", "text"),
        runs.selectExpr(
            "file", "member - 1 AS member", "commas", f"{standalone_json} AS text"
        ),
    )
