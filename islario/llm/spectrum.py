"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without materializing the matrix.

In the basis of its eigenvectors, adding ``v v'`` to a matrix gives ``diag(d) + z z'``. The new eigenvalues are the
roots of the *secular equation* ``1 + sum(z**2 / (d - x)) = 0``, one above each old eigenvalue (Bunch, Nielsen and
Sorensen, 1978). *Deflation* first excludes the eigenvectors that the update leaves unchanged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

_ROUNDING = 8 * np.finfo(float).eps
# Rational interpolation converges in a few iterations. This limit suffices even if every step falls back to bisection.
_MOST_STEPS = 300
_LOT_CELLS = 1 << 22


def solve_secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - x))``.

    The poles must be strictly ascending. Each root is computed as an offset from its nearest pole, so that even very
    small gaps stay accurate.
    """
    num_poles = len(poles)
    indices = np.arange(num_poles)
    left_mask = np.tri(num_poles)
    widths = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_values = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    in_upper_half = (midpoint_values < 0) & (indices < num_poles - 1)
    shifted_poles = poles - poles[indices + in_upper_half, None]
    left = np.where(in_upper_half, -widths, 0)
    right = np.where(in_upper_half, 0, widths)

    low = left
    high = right
    offsets = (left + right) / 2
    for _ in range(_MOST_STEPS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > _ROUNDING * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        # Approximate the poles on each side by the nearest one, matching value and slope. This yields a quadratic.
        slopes = terms / gaps
        left_term = (slopes * left_mask).sum(axis=1) * (left - offsets)
        right_term = (slopes * (1 - left_mask)).sum(axis=1) * (right - offsets)
        left_weight = left_term * (left - offsets)
        right_weight = right_term * (right - offsets)
        a = residual - left_term - right_term
        b = a * (left + right) + left_weight + right_weight
        c = left_weight * right + right_weight * left
        sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offsets = np.where(
            unconverged,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
            offsets,
        )
    return gaps


def _solve_rank_one_update(
    poles: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors (as rows) of a fully deflated ``diag(poles) + z z'``."""
    gaps = solve_secular_gaps(poles, z * z)
    # Recompute ``z`` so that the computed roots are exact, which keeps the eigenvectors orthogonal
    # (Gu and Eisenstat, 1994).
    pole_diffs = poles - poles[:, None] - np.eye(len(poles))
    eigenvectors = np.copysign(np.sqrt((gaps / pole_diffs).prod(axis=0)), z) / gaps
    return poles - gaps.diagonal(), eigenvectors / np.linalg.norm(
        eigenvectors, axis=1, keepdims=True
    )


def _deflate(values: np.ndarray, axes: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenvectors affected by the update.

    Eigenvectors with equal eigenvalues are rotated in place, along with ``z``, so that only one of them is affected.
    """
    z_norm = np.linalg.norm(z)
    tolerance = _ROUNDING * max(values.max(initial=0), z_norm * z_norm)
    active = np.flatnonzero(np.abs(z) * z_norm > tolerance)
    ties = np.flatnonzero(np.diff(values[active]) <= tolerance)
    for i in ties:
        pair = active[i : i + 2]
        pair_norm = np.hypot(*z[pair])
        sine, cosine = z[pair] / pair_norm
        axes[pair], z[pair] = np.array([[cosine, -sine], [sine, cosine]]) @ axes[
            pair
        ], (0, pair_norm)
    return np.delete(active, ties)


def rank_one_update(
    values: np.ndarray, axes: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors (as rows) after adding the outer product of ``vector``.

    ``axes`` only needs to span the range of the matrix. A vector outside that range adds a new eigenvector.
    """
    residual = vector - axes @ vector @ axes
    residual -= axes @ residual @ axes
    if (residual_norm := np.linalg.norm(residual)) > _ROUNDING * np.linalg.norm(vector):
        values = np.append(0, values)
        axes = np.vstack([residual / residual_norm, axes])
    values, axes, z = values.copy(), axes.copy(), axes @ vector
    if len(active := _deflate(values, axes, z)):
        values[active], rotation = _solve_rank_one_update(values[active], z[active])
        axes[active] = rotation @ axes[active]
    order = np.argsort(values, kind="stable")
    return values[order], axes[order]


class _Lot(NamedTuple):
    """Summary of a batch of vectors. The outer products of the rows of ``updates`` sum to its scatter matrix."""

    count: int
    mean: np.ndarray
    updates: np.ndarray

    def joined_to(self, count: int, mean: np.ndarray) -> "_Lot":
        """Combine the count and mean with those of earlier vectors, and append an update for the shift in mean."""
        total_count = count + self.count
        mean_shift = self.mean - mean
        correction = mean_shift * np.sqrt(count * self.count / total_count)
        return _Lot(
            total_count,
            mean + mean_shift * (self.count / total_count),
            np.vstack([self.updates, correction]),
        )


def _iter_update_batches(blocks: Iterable[np.ndarray]) -> Iterator[_Lot]:
    """Centre the vectors and reduce each batch by QR to at most one update per dimension, preserving its scatter.

    An update costs as much as reducing one vector per dimension, so the target batch size is the dimension squared.
    """
    pending = None
    for block in blocks:
        batch = _Lot(len(block), block.mean(axis=0), block - block.mean(axis=0))
        if pending:
            batch = batch.joined_to(pending.count, pending.mean)
        pending = batch._replace(
            updates=np.linalg.qr(
                np.vstack([b.updates for b in (pending, batch) if b]), mode="r"
            )
        )
        if pending.count >= len(pending.mean) ** 2 or pending.updates.size > _LOT_CELLS:
            yield pending
            pending = None
    if pending:
        yield pending


@dataclass(frozen=True)
class Spectrum:
    """The ``count`` and ``mean`` of a set of vectors, and the eigendecomposition of their scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and ``axes`` the corresponding eigenvectors as rows.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, width: int, count: int = 0) -> "Spectrum":
        """Return the spectrum of ``count`` zero vectors (no vectors by default)."""
        return cls(count, np.zeros(width), np.empty(0), np.empty((0, width)))

    def padded(self, width: int) -> "Spectrum":
        """Return the spectrum of the same vectors, zero-padded to ``width``."""
        padding = (0, width - len(self.mean))
        return Spectrum(
            self.count,
            np.pad(self.mean, padding),
            self.values,
            np.pad(self.axes, ((0, 0), padding)),
        )

    def with_blocks(self, blocks: Iterable[np.ndarray]) -> "Spectrum":
        """Return the spectrum updated with the row vectors of a stream of matrices."""
        return reduce(Spectrum._with_lot, _iter_update_batches(blocks), self)

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Merge with another spectrum by applying a rank-one update for each of its eigenvectors."""
        return self._with_lot(other._as_lot())

    def updates_to(self, other: "Spectrum") -> np.ndarray:
        """Return rows whose outer products, added to the scatter matrix of ``other``, give the combined scatter."""
        return self._as_lot().joined_to(other.count, other.mean).updates

    def _as_lot(self) -> _Lot:
        return _Lot(self.count, self.mean, np.sqrt(self.values)[:, None] * self.axes)

    def _with_lot(self, batch: _Lot) -> "Spectrum":
        count, mean, updates = batch.joined_to(self.count, self.mean)
        values, axes = self.values, self.axes
        for vector in updates:
            values, axes = rank_one_update(values, axes, vector)
        return Spectrum(count, mean, values, axes)
