"""Minimizer-based text segmentation, which guarantees that identical windows get the same anchor."""

from dataclasses import dataclass

import numpy as np

from islario.llm.ragged import (
    GOLDEN_RATIO_64,
    Ragged,
    sliding_uint64_windows,
    mix64,
    concat_ranges,
    run_start_mask,
)

_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Segments:
    """Segment anchor ``hashes`` per text, with each segment's byte offset and length in the concatenated texts.

    ``tied`` flags segments whose anchor occurs at several positions, and which may therefore contain an internal repeat.
    """

    hashes: Ragged
    starts: np.ndarray
    lengths: np.ndarray
    tied: np.ndarray


def _hash_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` bytes, by repeatedly doubling the hashed width."""
    current_width = min(width, 8)
    hashes = mix64(
        sliding_uint64_windows(data)[: len(data) - current_width + 1]
        << (64 - 8 * current_width)
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * current_width))
            + hashes[step:]
        )
        current_width += step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the argmin of each window of ``span`` hashes, comparing the upper 32 bits. Ties go to the first index."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        keys = np.minimum(keys[:-step], keys[step:])
        current_span += step
    return keys.astype(np.uint32)


def _find_anchor_runs(
    data: np.ndarray, window: int, span: int, merge_ties: bool
) -> tuple[np.ndarray, ...]:
    """Return each run's first window index and anchor hash, and a mask of windows where the anchor position changes."""
    anchor_changed = np.zeros(max(len(data) - window + 1, 0), bool)
    runs = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for batch_start in range(0, len(anchor_changed), _WINDOW_BATCH_SIZE):
        # Overlap the previous batch by one window to detect runs that cross the batch boundary.
        start = max(batch_start - 1, 0)
        hashes = _hash_byte_ngrams(
            data[start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            window - span + 1,
        )
        anchor_positions = _sliding_window_argmin(hashes, span)
        change_indices = np.flatnonzero(run_start_mask(anchor_positions))
        run_starts = (
            change_indices[run_start_mask(hashes[anchor_positions[change_indices]])]
            if merge_ties
            else change_indices
        )
        change_indices = change_indices[batch_start - start :]
        run_starts = run_starts[batch_start - start :]
        anchor_changed[change_indices + start] = True
        runs.append((run_starts + start, hashes[anchor_positions[run_starts]]))
    return *map(np.concatenate, zip(*runs, strict=True)), anchor_changed


def anchored_segments(
    texts: Ragged, window: int, span: int, merge_ties: bool = False
) -> Segments:
    """Group each text's sliding windows of ``window`` bytes by anchor: the minimizer of a window's ``span`` n-grams.

    A segment covers up to ``span`` consecutive windows that share the same anchor at the same position.
    The anchor depends only on the window's bytes, and every window belongs to exactly one segment.

    In periodic text the anchor recurs and would start a new segment every period. ``merge_ties`` ignores the anchor
    position, so periodic text produces no more segments than other text.
    """
    run_starts, run_hashes, anchor_changed = _find_anchor_runs(
        texts.values, window, span, merge_ties
    )

    # Windows were computed over the concatenated texts, so split runs at text starts and clip them at text ends.
    split_starts = np.sort(
        np.append(run_starts, texts.bounds[texts.bounds < len(anchor_changed)]),
        kind="stable",
    )
    text_indices = np.searchsorted(texts.bounds, split_starts, "right") - 1
    split_ends = np.minimum(
        np.append(split_starts, len(anchor_changed))[1:],
        texts.bounds[text_indices + 1] - window + 1,
    )
    segment_counts = np.maximum(-((split_starts - split_ends) // span), 0)
    split_indices = np.repeat(np.arange(len(split_starts)), segment_counts)
    starts = split_starts[split_indices] + span * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    window_counts = np.minimum(split_ends[split_indices] - starts, span)

    anchor_changed[starts] = False
    tied = np.logical_or.reduceat(
        np.append(anchor_changed, False),
        np.column_stack([starts, starts + window_counts]).ravel(),
    )[::2]
    hashes = mix64(run_hashes[np.searchsorted(run_starts, starts, "right") - 1])
    bounds = np.searchsorted(text_indices[split_indices], np.arange(len(texts) + 1))
    return Segments(Ragged(hashes, bounds), starts, window_counts + window - 1, tied)
