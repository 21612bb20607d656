"""Find maximal repeats in short byte strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form a contiguous interval of the suffix array. These intervals nest like the nodes of a
suffix tree, and a single stack-based scan of the longest common prefix (LCP) array visits them all. An interval's
prefix cannot be extended to the right. If its suffixes are not all preceded by the same byte (it is *left-diverse*),
it cannot be extended to the left either: it is a maximal repeat, and the interval lists all its occurrences.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from islario.llm.ragged import Ragged, lengths_to_bounds, concat_ranges


class Repeats(NamedTuple):
    """The ``length`` of each repeat and its half-open suffix array interval ``[first, end)``."""

    length: np.ndarray
    first: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in lexicographic order, each with its source ``string`` index, ``offset`` and ``length``.

    ``before`` is the preceding byte (-1 at the start of a string), and ``common`` is the length of the longest common
    prefix with the previous suffix.
    """

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    before: np.ndarray
    common: np.ndarray

    @classmethod
    def build(cls, strings: Ragged, suffix_counts: np.ndarray) -> "SuffixArray":
        """Build a suffix array from the first ``suffix_counts`` suffixes of each string.

        The cost is proportional to the number of suffixes times the length of the longest string.
        """
        string_ids = np.repeat(np.arange(len(strings)), suffix_counts)
        offsets = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
        lengths = strings.lengths[string_ids] - offsets
        width = (lengths.max() + 4 + 7) // 8 * 8
        padded = np.zeros((len(strings), width + suffix_counts.max()), np.uint8)
        padded[np.arange(padded.shape[1]) < strings.lengths[:, None]] = strings.values
        suffixes = sliding_window_view(padded, width, axis=1)[string_ids, offsets]
        # End each row with its length as a tiebreaker, so a suffix sorts before longer ones that only add zero bytes.
        suffixes.view(">u4")[:, -1] = lengths
        order = np.argsort(suffixes.view(f"V{width}").ravel(), kind="stable")
        suffixes = suffixes[order]
        string_ids = string_ids[order]
        offsets = offsets[order]
        lengths = lengths[order]

        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        lcp = np.append(
            0,
            np.minimum(
                mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
            ),
        )
        prev_bytes = np.where(
            offsets > 0, padded[string_ids, offsets - 1].astype(np.int16), -1
        )
        return cls(string_ids, offsets, lengths, prev_bytes, lcp)

    def maximal_repeats(self, min_length: int, has_duplicates: np.ndarray) -> Repeats:
        """Return all maximal repeats of at least ``min_length`` bytes.

        ``has_duplicates`` flags the strings that represent several identical copies.
        """
        lcp = np.append(np.where(self.common >= min_length, self.common, 0), 0)
        left_changes = lengths_to_bounds(
            (self.before[1:] != self.before[:-1]) | (self.before[1:] < 0)
        )

        # Skip subtrees whose suffixes are all preceded by the same byte, as they contain no maximal repeat.
        roots = np.flatnonzero(lcp == 0)
        is_left_diverse = left_changes[roots[1:] - 1] > left_changes[roots[:-1]]
        scan_positions = concat_ranges(
            roots[:-1][is_left_diverse] + 1, np.diff(roots)[is_left_diverse]
        )
        intervals, stack = [], [(0, 0)]
        for position, depth in zip(
            scan_positions.tolist(), lcp[scan_positions].tolist(), strict=True
        ):
            start = position - 1
            while depth < stack[-1][0]:
                length, start = stack.pop()
                intervals.append((length, start, position))
            if depth > stack[-1][0]:
                stack.append((depth, start))
        internal = np.array(intervals, np.int64).reshape(-1, 3)
        internal = internal[
            left_changes[internal[:, 2] - 1] > left_changes[internal[:, 1]]
        ]

        is_full_duplicate = (self.offset == 0) & has_duplicates[self.string]
        leaves = np.flatnonzero(
            is_full_duplicate & (self.length > np.maximum(lcp[:-1], lcp[1:]))
        )
        return Repeats(
            *np.concatenate(
                [internal, np.column_stack([self.length[leaves], leaves, leaves + 1])]
            ).T
        )
