"""Ragged NumPy views of Arrow batches, and the vectorized hash functions that operators apply to them."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from its predecessor."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def iter_batch_ranges(
    bounds: np.ndarray, size: int, most: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges of up to ``most`` spans whose total length is at most ``size``.

    A span longer than ``size`` gets its own batch.
    """
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        end = min(end, start + most) if most else end
        yield start, end
        start = end


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """Build from a string or binary column without nulls, reinterpreting its bytes as ``dtype``."""
        array = column.cast(pa.large_binary())
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from a column of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(pc.list_flatten(column).to_numpy(), lengths_to_bounds(lengths))

    def to_binary(self) -> pa.Array:
        return self._large_binary().cast(pa.binary())

    def _large_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        data = pa.py_buffer(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def between(self, start: int, end: int) -> "Ragged":
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)
        )

    def take_many(self, indices: np.ndarray) -> "Ragged":
        """Select rows like ``take``, avoiding a per-value index array at the cost of a pass over all bounds."""
        return Ragged.from_binary(self._large_binary().take(indices), self.values.dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(starts), block_counts) << 3
    remaining_bytes = (np.repeat(lengths, block_counts) - block_offsets).astype(
        np.uint64
    )
    blocks = sliding_uint64_windows(data)[
        np.repeat(starts, block_counts) + block_offsets
    ] << ((8 - np.minimum(remaining_bytes, 8)) << 3)
    return np.add.reduceat(
        mix64(blocks + remaining_bytes * GOLDEN_RATIO_64),
        lengths_to_bounds(block_counts)[:-1],
    )


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.values - np.uint8(ord("A"))) < 26
    return Ragged(texts.values | (is_upper.view(np.uint8) << 5), texts.bounds)


def find_word_spans(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word, splitting on ASCII whitespace and text boundaries."""
    is_word_byte = (texts.values != 0x20) & ((texts.values - np.uint8(0x09)) > 4)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts


def hash_words(texts: Ragged) -> Ragged:
    """Hash every word, returning one row of hashes per text."""
    starts, lengths = find_word_spans(texts)
    return Ragged(
        hash_spans(texts.values, starts, lengths), np.searchsorted(starts, texts.bounds)
    )
