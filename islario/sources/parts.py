"""Read large files as input *splits* (identified by the ``part`` column), one or more per task.

Spark's text reader splits plain files. An archived file is a single row, so one task must load it; that task only
splits it the same way, and a shuffle then distributes the splits.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.runtime.location import PathLike
from islario.runtime.session import get_max_parallelism
from islario.sources.deliveries import (
    archived_file_id,
    is_archive,
    read_archive,
    scan_folder,
    scanned_file_id,
)

_LONGEST_LINE_SETTING = "mapreduce.input.linerecordreader.line.maxlength"
_PRIME = 2**130 - 5
# Split size for archived files, and the size of the blocks in which the splits are shuffled.
_PART_BYTES, _BLOCK_BYTES = 16 << 20, 256 << 10


def _blocks(
    content: pa.Buffer, delimiter: bytes, size: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the start offset and the delimited lines of each block of about ``size`` bytes."""
    start = 0
    search = re.compile(re.escape(delimiter)).search
    while start < len(content):
        end = (
            match.end()
            if (match := search(content, start + size - 1))
            else len(content)
        )
        block = content[start:end].to_pybytes().removeprefix(b"" if start else BOM_UTF8)
        yield start, block.removesuffix(delimiter).split(delimiter)
        start = end


def _read_archive_lines(
    spark: SparkSession, path: PathLike, delimiter: str, longest: int
) -> DataFrame:
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), _PART_BYTES)
    block_bytes = min(split_bytes, _BLOCK_BYTES)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, content_scalar in (
            pair for batch in batches for pair in zip(*batch.columns, strict=True)
        ):
            content = content_scalar.as_buffer() or pa.py_buffer(b"")
            for start, lines in _blocks(content, delimiter.encode(), block_bytes):
                valid_lines = (
                    [line for line in lines if len(line) < longest]
                    if longest
                    else lines
                )
                block_keys = {
                    "file": [file.as_py()],
                    "part": [start - start % split_bytes],
                    "start": [start],
                }
                lines_array = pa.array([valid_lines], pa.list_(pa.binary()))
                yield pa.record_batch(
                    {**block_keys, "file_size": [len(content)], "lines": lines_array}
                )

    files = read_archive(spark, path).select(archived_file_id(), "content")
    blocks = files.mapInArrow(
        split_into_blocks,
        "file long, part long, start long, file_size long, lines array<binary>",
    )
    shuffled = blocks.repartition(
        get_max_parallelism(spark), "file", "part"
    ).sortWithinPartitions("file", "start")
    lines = shuffled.select(
        "file", "part", "file_size", F.explode("lines").alias("value")
    )
    return lines.withColumn("value", F.col("value").cast("string"))


def _read_file_lines(
    spark: SparkSession, path: PathLike, delimiter: str, longest: int
) -> DataFrame:
    options = {_LONGEST_LINE_SETTING: str(longest)} if longest else {}
    lines = scan_folder(spark, path, "text", lineSep=delimiter, **options)
    split_id = F.col("_metadata.file_block_start").alias("part")
    return lines.select(scanned_file_id(), split_id, "_metadata.file_size", "value")


def read_splits(
    spark: SparkSession,
    path: PathLike,
    delimiter: str,
    *extra: Column,
    longest: int = 0,
) -> DataFrame:
    """Read the plain or archived files at ``path`` as delimited lines of binary ``text``, by ``file`` and ``part``.

    A split is identified by its start offset and is no larger than ``spark.sql.files.maxPartitionBytes``; its rows stay
    contiguous and in order. The ``extra`` columns may reference ``value`` (the line) and ``file_size``. If ``longest``
    is set, lines over that many bytes are skipped. A missing path raises ``FileNotFoundError``.
    """
    lines = (_read_archive_lines if is_archive(path) else _read_file_lines)(
        spark, path, delimiter, longest
    )
    return lines.select(
        "file", "part", F.col("value").cast("binary").alias("text"), *extra
    )


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    """Group a task's rows by ``file`` and ``part``, preserving read order."""

    def slice_at_split_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(
                    np.diff(batch["file"].to_numpy())
                    | np.diff(batch["part"].to_numpy())
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_at_split_boundaries(),
        lambda lines: (lines["file"][0].as_py(), lines["part"][0].as_py()),
    )


def file_digests(
    spark: SparkSession, path: PathLike, delimiter: str, longest: int = 0
) -> DataFrame:
    """Compute a ``digest`` of each non-empty ``file`` that ``read_splits`` reads, independent of split boundaries.

    The digest is the file's size plus its bytes, read as one integer, modulo a prime (Karp and Rabin, 1987). Unlike a
    cryptographic hash, it can be combined from per-split results; it detects duplicates, but not deliberate tampering.
    """

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split_id), split_batches in group_by_split(batches):
            length = remainder = 0
            for lines in split_batches:
                text = delimiter.encode().join([*lines["text"].to_pylist(), b""])
                length = length + len(text)
                remainder = _combine_remainders(
                    remainder, int.from_bytes(text), len(text)
                )
            hash_columns = {
                "size": lines["size"][:1],
                "length": [length],
                "remainder": [str(remainder)],
            }
            yield pa.record_batch({"file": [file], "part": [split_id], **hash_columns})

    def combine_split_hashes(splits: pa.Table) -> pa.Table:
        remainder = 0
        for split in splits.sort_by("part").to_pylist():
            remainder = _combine_remainders(
                remainder, int(split["remainder"]), split["length"]
            )
        return pa.table(
            {"file": [split["file"]], "digest": [f"{split['size']}:{remainder:x}"]}
        )

    lines = read_splits(
        spark, path, delimiter, F.col("file_size").alias("size"), longest=longest
    )
    split_hashes = lines.mapInArrow(
        hash_splits, "file long, part long, size long, length long, remainder string"
    )
    return split_hashes.groupBy("file").applyInArrow(
        combine_split_hashes, "file long, digest string"
    )


def _combine_remainders(remainder: int, number: int, length: int) -> int:
    return (remainder * pow(256, length, _PRIME) + number) % _PRIME
