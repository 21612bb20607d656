"""Voronoi partitioning of sets by Jaccard distance, and an exact similarity join for regions that fit in one task.

The Jaccard distance is a metric. A set's *home region* is that of its nearest pivot, or the remainder region if all
pivots are too far away. If two sets with different home regions are within ``1 - threshold`` of each other, the
triangle inequality puts each inside a narrow window around the other's region. Replicating a set to every earlier
region whose window contains it therefore co-locates every such pair (Jacox and Samet, "Metric space similarity
joins", 2008).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from islario.llm.ragged import Ragged, lengths_to_bounds, run_bounds

NUM_PIVOTS = 32
# Split a region only if at most this fraction of the pairwise comparisons remains.
MAX_SPLIT_FRACTION = 0.8
_MAX_LEAF_SETS = 16
_MAX_CELLS_PER_BATCH = 1 << 19
_DENSE_FREQUENCY_DIVISOR = 8
_ROUNDING_TOLERANCE = 1e-9


class IntersectionCounter:
    """Computes exact intersection sizes, using a matrix product for frequent elements and postings for the rest."""

    def __init__(self, sets: Ragged):
        self.sizes = sets.lengths
        order = np.argsort(sets.values)
        postings = Ragged(sets.owners()[order], run_bounds(sets.values[order]))
        is_frequent = (postings.lengths > 1) & (
            postings.lengths * _DENSE_FREQUENCY_DIVISOR > len(sets)
        )
        frequent = postings.take(np.flatnonzero(is_frequent))
        self.matrix = np.zeros(
            (len(sets), len(frequent)),
            np.float32 if len(frequent) < 1 << 24 else np.float64,
        )
        self.matrix[frequent.values, frequent.owners()] = 1

        element_ids = np.empty_like(order)
        element_ids[order] = postings.owners()
        is_rare = ((postings.lengths > 1) & ~is_frequent)[element_ids]
        self.holders = postings
        self.rare = Ragged(
            element_ids[is_rare], lengths_to_bounds(is_rare)[sets.bounds]
        )

    def of(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the given sets (rows) with all sets (columns)."""
        intersections = (self.matrix[set_ids] @ self.matrix.T).astype(np.int64)
        for counts, set_id in zip(intersections, set_ids, strict=True):
            if len(rare_elements := self.rare[set_id]):
                counts += np.bincount(
                    self.holders.take(rare_elements).values, minlength=len(counts)
                )
            counts[set_id] = self.sizes[set_id]
        return intersections, self.sizes[set_ids, None] + self.sizes - intersections


def meets_similarity_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    return intersection * threshold.denominator >= union * threshold.numerator


def _region_radius(threshold: Fraction) -> float:
    """Return the region radius. Including its window, a region stays below distance 1, which excludes disjoint sets."""
    return float(threshold) * 2 / 3


def choose_pivots(distances: np.ndarray, threshold: Fraction) -> list[int]:
    """Select the most central candidate of each cluster, given the candidates' pairwise distances."""
    pivots = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, pivots] > _region_radius(threshold)).all():
            pivots.append(candidate)
    return pivots


def assign_regions(distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a region-by-set membership mask, including replicas, given each pivot's distances to all sets.

    The last row is the remainder region.
    """
    radius = _region_radius(threshold)
    max_distance = float(1 - threshold)
    nearest = distances.min(axis=0, initial=1)
    home_regions = np.vstack([distances, np.full_like(nearest, radius)]).argmin(axis=0)
    regions = np.arange(len(distances) + 1)[:, None]
    membership = regions == home_regions
    membership[:-1] |= (regions[:-1] < home_regions) & (
        distances
        <= np.minimum(nearest + 2 * max_distance, radius + max_distance)
        + _ROUNDING_TOLERANCE
    )
    return membership


class RegionJoin:
    """Similarity self-join of the sets in one region, using recursive partitioning.

    If ``component_ids`` is given (one label per set, shared by sets known to be connected), only edges that merge two
    components are reported. They give the same connected components as all edges do, and there are fewer of them
    than sets.
    """

    def __init__(
        self, sets: Ragged, threshold: Fraction, component_ids: np.ndarray | None
    ):
        self.sets = sets
        self.threshold = threshold
        self.classes = component_ids

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield edges as a set index and some of its matches. The same edge may be yielded more than once."""
        rng = np.random.default_rng(0)
        pending = [np.arange(len(self.sets))]
        while pending:
            members = pending.pop()
            counter = IntersectionCounter(self.sets.take(members))
            partitions = (
                self._split(counter, rng) if len(members) > _MAX_LEAF_SETS else None
            )
            if partitions is None:
                yield from self._compare(members, counter)
            else:
                pending += [members[mask] for mask in partitions if mask.sum() > 1]

    def _split(
        self, counter: IntersectionCounter, rng: np.random.Generator
    ) -> np.ndarray | None:
        num_sets = len(counter.sizes)
        candidates = rng.choice(num_sets, min(num_sets, NUM_PIVOTS), replace=False)
        distances = 1 - np.divide(*counter.of(candidates))
        partitions = assign_regions(
            distances[choose_pivots(distances[:, candidates], self.threshold)],
            self.threshold,
        )
        return (
            partitions
            if np.square(partitions.sum(axis=1)).sum()
            <= MAX_SPLIT_FRACTION * num_sets**2
            else None
        )

    def _compare(
        self, members: np.ndarray, counter: IntersectionCounter
    ) -> Iterator[tuple[int, np.ndarray]]:
        pending = np.arange(len(members))
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(members))
        # The set with the highest fraction of frequent elements is likely to end up in the largest component.
        anchor = members[(counter.matrix.sum(axis=1) / counter.sizes).argmax()]
        while len(pending):
            probes = pending[:batch_size]
            pending = pending[batch_size:]
            for probe, is_match in zip(
                members[probes],
                meets_similarity_threshold(*counter.of(probes), self.threshold),
                strict=True,
            ):
                matches = members[is_match]
                yield probe, (
                    matches[matches > probe]
                    if self.classes is None
                    else self._merge(probe, matches)
                )
            if self.classes is not None and len(pending):
                # Skip probing the anchor's component: every edge that leaves it is found from the other endpoint.
                pending = pending[
                    self.classes[members[pending]] != self.classes[anchor]
                ]

    def _merge(self, probe: int, matches: np.ndarray) -> np.ndarray:
        unmerged = matches[self.classes[matches] != self.classes[probe]]
        if not len(unmerged):
            return unmerged
        components, first_indices = np.unique(self.classes[unmerged], return_index=True)
        self.classes[np.isin(self.classes, components)] = self.classes[probe]
        return unmerged[first_indices]
