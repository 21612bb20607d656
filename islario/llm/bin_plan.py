"""Bin packing over a histogram of item sizes, so that planning cost is independent of the number of items.

A set of items *dominates* another if the other can be partitioned into subsets that each fit in place of one of its
items. If a bin containing a given item dominates every other bin containing it, some optimal packing includes that
bin, so it can be fixed (Martello and Toth, 1990). Sets of up to three items are tested. Removing items only eliminates
alternatives, so a dominant set is repeated until its items run out. The rest are packed with best-fit decreasing.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of identical bins: ``items`` holds each bin's ``(size, count)`` pairs and ``bins`` is the bin count."""

    items: tuple[tuple[int, int], ...]
    bins: int


class _UnpackedItems:
    """A multiset of unpacked item sizes. Queries exclude one item for each size listed in ``reserved``."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.sizes = sorted(self.counts)

    def largest(self, free_space: int, *reserved: int) -> int:
        """Return the largest available size that fits in ``free_space``, or 0 if none does."""
        candidates = (
            self.sizes[index]
            for index in reversed(range(bisect_right(self.sizes, free_space)))
        )
        return next(
            (size for size in candidates if self.counts[size] > reserved.count(size)), 0
        )

    def holds(
        self, free_space: int, count: int, *reserved: int, above: int = 0
    ) -> bool:
        """Check whether ``count`` items, each larger than ``above``, fit together in ``free_space``."""
        candidates = (
            self.sizes[index]
            for index in range(bisect_right(self.sizes, above), len(self.sizes))
        )
        items = (
            item
            for size in candidates
            for item in repeat(size, self.counts[size] - reserved.count(size))
        )
        smallest = list(islice(items, count))
        return len(smallest) == count and sum(smallest) <= free_space

    def take_all(self, sizes: list[int]) -> BinPattern:
        """Fill as many bins as possible with exactly these sizes, removing the items used."""
        bin_contents = Counter(sizes)
        num_bins = min(
            self.counts[size] // quantity for size, quantity in bin_contents.items()
        )
        for size, quantity in bin_contents.items():
            self.counts[size] -= num_bins * quantity
            if not self.counts[size]:
                del self.counts[size], self.sizes[bisect_left(self.sizes, size)]
        return BinPattern(tuple(bin_contents.items()), num_bins)


def _find_dominant_set(
    unpacked: _UnpackedItems, item: int, capacity: int
) -> list[int] | None:
    """Return a bin of at most three items that dominates all other bins containing ``item``, or None."""
    free_space = capacity - item
    first = unpacked.largest(free_space, item)
    if not first:
        return [item]
    if first == free_space or not unpacked.holds(free_space, 2, item):
        return [item, first]
    if unpacked.holds(free_space, 3, item):
        return None
    # The alternatives are pairs with no item larger than ``first``. If ``second`` also fits, a pair is undominated only
    # if both its items exceed ``second``. Otherwise, it is undominated only if its total exceeds ``first``.
    if second := unpacked.largest(free_space - first, item, first):
        return (
            None
            if unpacked.holds(free_space, 2, item, above=second)
            else [item, first, second]
        )
    sizes_up_to_half = unpacked.sizes[: bisect_right(unpacked.sizes, free_space // 2)]
    available_sizes = (
        size for size in sizes_up_to_half if unpacked.counts[size] > (size == item)
    )
    return (
        None
        if any(
            size + unpacked.largest(free_space - size, item, size) > first
            for size in available_sizes
        )
        else [item, first]
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter[int]]:
    """Return the bins that can be fixed without losing optimality, and the remaining item counts by size."""
    unpacked = _UnpackedItems(counts)
    fixed_patterns = []
    changed = True
    while changed:
        previous_count = len(fixed_patterns)
        for item in unpacked.sizes[::-1]:
            while item in unpacked.counts and (
                dominant_set := _find_dominant_set(unpacked, item, capacity)
            ):
                fixed_patterns.append(unpacked.take_all(dominant_set))
        changed = len(fixed_patterns) > previous_count
    return fixed_patterns, unpacked.counts


def _fill_bins(
    open_bins: BinPattern, size: int, items_per_bin: int, count: int
) -> Iterator[tuple[int, BinPattern]]:
    """Add up to ``count`` items, ``items_per_bin`` to a bin, and yield ``(space used per bin, new pattern)`` pairs."""
    full_bins = min(open_bins.bins, count // items_per_bin)
    remainder = count % items_per_bin if full_bins < open_bins.bins else 0
    for quantity, num_bins in (
        (items_per_bin, full_bins),
        (remainder, int(remainder > 0)),
        (0, open_bins.bins - full_bins - (remainder > 0)),
    ):
        if num_bins and (
            items := (
                (*open_bins.items, (size, quantity)) if quantity else open_bins.items
            )
        ):
            yield size * quantity, BinPattern(items, num_bins)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin it fits in. Identical bins are filled in bulk."""
    patterns_by_free_space: defaultdict[int, list[BinPattern]] = defaultdict(list)
    free_spaces = [capacity]
    for size, count in sorted(counts.items(), reverse=True):
        while count > 0:
            index = bisect_left(free_spaces, size)
            free_space = free_spaces[index]
            best_fit = (
                patterns_by_free_space[free_spaces.pop(index)].pop()
                if free_space < capacity
                else BinPattern((), count)
            )
            for used_space, pattern in _fill_bins(
                best_fit, size, free_space // size, count
            ):
                patterns_by_free_space[free_space - used_space].append(pattern)
                insort(free_spaces, free_space - used_space)
            count -= best_fit.bins * (free_space // size)
    return [
        pattern
        for free_space in sorted(patterns_by_free_space)
        for pattern in patterns_by_free_space[free_space]
    ]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Plan a packing from item counts by size. Returns at most five patterns per distinct size."""
    if not all(size is not None and 0 < size <= capacity for size in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
