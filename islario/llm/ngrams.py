"""Vectorize texts as sparse counts of hashed character and word n-grams."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from islario.llm.ragged import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_bounds,
    mix64,
    iter_batch_ranges,
    run_bounds,
    hash_words,
)

_BATCH_BYTES = 1 << 17
_WORD_ALIGNED_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{_BATCH_BYTES}}}[^\t-\r ]*+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_END_OF_TEXT, _DOUBLED_WORD = mix64(np.array([1, 2], np.uint64))


def _hash_text_words(texts: list[str]) -> Ragged:
    return hash_words(Ragged.from_binary(pa.array(texts)))


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: each row's populated ``columns`` (at least one) and the corresponding ``weights``."""

    columns: Ragged
    weights: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_points = self.columns.bounds[1:-1]
        return zip(
            np.split(self.columns.values, split_points),
            np.split(self.weights, split_points),
            strict=True,
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        weights = Ragged(self.weights, self.columns.bounds)
        return SparseRows(
            self.columns.take_many(row_indices), weights.take_many(row_indices).values
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        products = self.weights * vector.take(self.columns.values)
        return np.add.reduceat(products, self.columns.bounds[:-1], dtype=np.float64)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of whole texts into ``2 ** bits`` feature columns.

    Features are character n-grams of the lengths in ``char_orders``, words, an end-of-text marker and, with
    ``word_pairs``, word bigrams. All bigrams that repeat a word share one column, so repetition is detected regardless
    of the word.
    """

    bits: int
    char_orders: tuple[int, ...]
    word_pairs: bool = False
    lower_case: bool = False

    @property
    def width(self) -> int:
        return 1 << self.bits

    def shares(self, texts: Sequence[bytes]) -> Iterator[SparseRows]:
        """Yield the relative n-gram frequencies of UTF-8 texts in small batches. Long texts are counted in slices."""
        bounds = lengths_to_bounds(np.array([len(text) for text in texts], np.int64))
        for start, end in iter_batch_ranges(
            bounds, _BATCH_BYTES, most=1 << (32 - self.bits)
        ):
            padded = [f" {text.decode(errors='replace')} " for text in texts[start:end]]
            padded = [text.lower() for text in padded] if self.lower_case else padded
            is_long = bounds[end] - bounds[start] > _BATCH_BYTES
            cells, counts = (
                self._count_in_slices(*padded) if is_long else self._count(padded)
            )
            columns = Ragged(
                (cells & np.uint32(self.width - 1)).view(np.int32),
                run_bounds(cells >> self.bits),
            )
            totals = np.repeat(
                np.add.reduceat(counts, columns.bounds[:-1]).astype(np.float32),
                columns.lengths,
            )
            yield SparseRows(columns, counts.astype(np.float32) / totals)

    def _count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted nonzero cells and their counts. A cell is encoded as ``(row << bits) | column``."""
        cells = np.concatenate(
            [*self._char_cells(texts), *self._word_cells(_hash_text_words(texts))]
        )
        cells.sort()
        run_offsets = run_bounds(cells)
        return cells[run_offsets[:-1]], np.diff(run_offsets)

    def _count_in_slices(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        def iter_slice_cells() -> Iterator[np.ndarray]:
            for offset in range(0, len(text), _BATCH_BYTES):
                overlapping_slice = text[
                    offset : offset + _BATCH_BYTES + max(self.char_orders)
                ]
                yield from (
                    cells[:_BATCH_BYTES]
                    for cells in self._char_cells([overlapping_slice])
                )
            words = np.concatenate(
                [
                    _hash_text_words([chunk[0]]).values
                    for chunk in _WORD_ALIGNED_CHUNK_PATTERN.finditer(text)
                ]
            )
            yield from self._word_cells(Ragged(words, lengths_to_bounds([len(words)])))

        counts = sum(
            np.bincount(cells, minlength=self.width) for cells in iter_slice_cells()
        )
        return np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]

    def _char_cells(self, texts: list[str]) -> Iterator[np.ndarray]:
        chars = Ragged.from_binary(
            pa.array([text.encode("utf-32-le") for text in texts]), np.uint32
        )
        row_offsets = chars.owners().view(np.uint32) << self.bits
        hashes = np.zeros(len(row_offsets) + 1, np.uint32)
        for order in range(1, max(self.char_orders) + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + chars.values[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in self.char_orders:
                end_row_offsets = row_offsets[order - 1 :]
                yield (end_row_offsets | (hashes >> (32 - self.bits)))[
                    row_offsets[: len(hashes)] == end_row_offsets
                ]

    def _word_cells(self, words: Ragged) -> Iterator[np.ndarray]:
        hashes, rows = words.values, words.owners()
        ngrams = [
            (rows, hashes),
            (np.arange(len(words)), np.full(len(words), _END_OF_TEXT)),
        ]
        if self.word_pairs:
            bigrams = np.where(
                hashes[1:] == hashes[:-1],
                _DOUBLED_WORD,
                mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]),
            )
            is_same_row = rows[1:] == rows[:-1]
            ngrams.append((rows[1:][is_same_row], bigrams[is_same_row]))
        for ngram_rows, ngram_hashes in ngrams:
            yield (ngram_rows.astype(np.uint32) << self.bits) | (
                ngram_hashes >> (64 - self.bits)
            ).astype(np.uint32)
