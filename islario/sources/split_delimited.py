"""Read delimited files of any size in parallel, even when quoted fields contain line breaks.

Spark divides a file into *splits* at line breaks, and a task cannot tell whether its split starts inside a quoted
field. The first pass therefore computes each split's final quote state for both possible initial states; chaining these
through the file gives every split's actual initial state. The second pass assembles lines into records. The few records
that span a split boundary are reassembled in a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from islario.functions.columns import with_pushdown_barrier
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.sources.delimited import (
    DelimitedLayout,
    bind_fields,
    header_positions,
    validate_headers_and_files,
    has_unclosed_quote,
    split_records,
)
from islario.sources.deliveries import list_files
from islario.sources.parts import group_by_split, read_splits


def _quote_state_after_lines(lines: pa.RecordBatch, starts_quoted: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line. A line sets, toggles or preserves that state."""
    opens, continues = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "continues")
    )
    toggled = np.logical_xor.accumulate(opens & ~continues)
    last_set = np.maximum.accumulate(
        np.where(opens == continues, np.arange(len(lines)), -1)
    )
    return np.where(last_set >= 0, (opens ^ toggled)[last_set], starts_quoted) ^ toggled


def _scan_split_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute whether each split ``ends_quoted`` and ``closes`` a record, for both an unquoted and a quoted start."""
    for (file, split_id), split_batches in group_by_split(batches):
        quoted, closes = [False, True], [False, False]
        for lines in split_batches:
            states = [
                _quote_state_after_lines(lines, starts_quoted)
                for starts_quoted in quoted
            ]
            quoted = [bool(line_states[-1]) for line_states in states]
            closes = [
                closed or not line_states.all()
                for closed, line_states in zip(closes, states, strict=True)
            ]
        yield pa.record_batch(
            {
                "file": [file],
                "part": [split_id],
                "ends_quoted": [quoted],
                "closes": [closes],
            }
        )


def _resolve_split_states(parts: pa.Table) -> pa.Table:
    """Return a file's splits that start mid-record, each with its ``origin``: the split where that record began."""
    quoted, origin, origins = False, None, []
    parts = parts.sort_by("part")
    for row in parts.to_pylist():
        origins.append(origin if quoted else None)
        if not quoted or row["closes"][quoted]:
            origin = row["part"]
        quoted = row["ends_quoted"][quoted]
    return (
        parts.select(["file", "part"])
        .append_column("origin", pa.array(origins, pa.int64()))
        .drop_null()
    )


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each split's lines into numbered records. Fragments of a record that spans splits carry its ``origin``."""

    def build_batch(texts: pa.Array, origin: int | None) -> pa.RecordBatch:
        """Build an output batch. ``origin`` applies to the first text only, as no other can have started earlier."""
        indices = np.arange(len(texts))
        origins = pa.array(
            np.full(len(texts), origin or 0), mask=(indices > 0) | (origin is None)
        )
        columns = [
            np.full(len(texts), file),
            np.full(len(texts), split_id),
            record_count + indices,
            origins,
            texts,
        ]
        return pa.record_batch(columns, ["file", "part", "number", "origin", "text"])

    def join_lines(lines: pa.Array, ends: Iterable[int]) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), lines), b"\n"
        )

    for (file, split_id), split_batches in group_by_split(batches):
        pending, record_count = pa.array([], pa.binary()), 0
        for lines in split_batches:
            origin = None if record_count else lines["origin"][0].as_py()
            quoted = _quote_state_after_lines(
                lines, origin is not None or len(pending) > 0
            )
            ends = np.flatnonzero(~quoted) + 1 + len(pending)
            pending = pa.concat_arrays([pending, lines["text"]])
            if len(ends):
                yield build_batch(join_lines(pending, ends), origin)
                pending, record_count, origin = (
                    pending[ends[-1] :],
                    record_count + len(ends),
                    None,
                )
        if len(pending):
            yield build_batch(
                join_lines(pending, [len(pending)]),
                split_id if origin is None else origin,
            )


def _with_records(texts: DataFrame, sep: str) -> DataFrame:
    """Add the ``records`` in each ``text``: exactly one, unless it is blank or has a bare CR as a line ending."""
    decoded = texts.withColumn(
        "decoded",
        with_pushdown_barrier(F.try_validate_utf8(F.col("text").cast("string"))),
    )
    record_columns = {
        "records": split_records(F.col("decoded"), sep),
        "undecoded": F.isnull("decoded"),
    }
    return (
        decoded.withColumns(record_columns)
        .drop("decoded")
        .withColumn("count", F.array_size("records"))
    )


def _read_numbered_records(spark: SparkSession, path: PathLike, sep: str) -> DataFrame:
    line = F.col("value")
    opens = line.contains('"') & has_unclosed_quote(line, sep)
    continues = ~line.contains('"') | has_unclosed_quote(
        F.concat(F.lit('"'), line), sep
    )
    lines = read_splits(
        spark, path, "\n", opens.alias("opens"), continues.alias("continues")
    )
    state_schema = (
        "file long, part long, ends_quoted array<boolean>, closes array<boolean>"
    )
    states_by_file = (
        lines.drop("text").mapInArrow(_scan_split_states, state_schema).groupBy("file")
    )
    origins = materialize(
        states_by_file.applyInArrow(
            _resolve_split_states, "file long, part long, origin long"
        )
    ).frame
    # Small enough to broadcast: at most one row per split boundary.
    lines_with_origin = lines.join(F.broadcast(origins), ["file", "part"], "left")
    texts = lines_with_origin.mapInArrow(
        _assemble_records, "file long, part long, number long, origin long, text binary"
    )
    records = materialize(
        _with_records(texts, sep).withColumn(
            "text", F.expr("IF(origin IS NULL, NULL, text)")
        )
    ).frame

    fragments = records.filter("origin IS NOT NULL").groupBy("file", "origin")
    reassembled = fragments.agg(
        F.expr("min(part) AS part"),
        F.expr("min_by(number, part) AS number"),
        F.expr("listagg(text, X'0A') WITHIN GROUP (ORDER BY part) AS text"),
    )
    return (
        records.filter("origin IS NULL")
        .unionByName(_with_records(reassembled, sep))
        .drop("origin", "text")
    )


def read_delimited_in_splits(
    spark: SparkSession, path: PathLike, layout: DelimitedLayout
) -> DataFrame:
    """Return the same rows as ``parse_delimited`` for the plain or archived files at ``path``, parsing split by split.

    ``spark.sql.files.maxPartitionBytes`` controls the split size. A missing path raises ``FileNotFoundError``.
    """
    texts = _read_numbered_records(spark, path, layout.sep)
    listing = list_files(spark, path)
    errors = texts.groupBy("file").agg(
        F.expr("bool_or(undecoded) AS _undecoded"),
        F.expr("bool_or(count IS NULL) AS _broken"),
    )
    starts = (
        texts.filter("count > 0")
        .groupBy("file", "part")
        .agg(F.min("number").alias("number"))
    )
    split_rank = F.row_number().over(Window.partitionBy("file").orderBy("part"))
    starts = materialize(
        starts.withColumn("rank", split_rank).filter("rank = 1").drop("rank")
    ).frame
    headers = texts.join(starts, starts.columns).selectExpr(
        "file", "(part, number) AS start", "records[0] AS _first"
    )

    passthrough_columns = listing.drop("file").columns
    validated = validate_headers_and_files(
        listing.join(errors.join(headers, "file", "left"), "file", "left"), layout
    )
    files = materialize(
        validated.select(
            "file", "start", *passthrough_columns, "reason", *header_positions(layout)
        )
    ).frame
    records = texts.selectExpr(
        "file", "(part, number) AS place", "posexplode(records) AS (index, record)"
    )
    body = records.join(files.filter("reason IS NULL"), "file").filter(
        "place != start OR index > 0"
    )
    return bind_fields(
        body.unionByName(files.filter("reason IS NOT NULL"), allowMissingColumns=True),
        layout,
        passthrough_columns,
    )
