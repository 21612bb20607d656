"""PCA whitening of embeddings using incremental eigendecomposition.

1. Each partition aggregates its vectors into a ``Spectrum`` using centred rank-one updates.
2. The spectra are merged in a tree reduction, one shuffle per level, using further rank-one updates.
3. A Rayleigh-Ritz pass over all vectors computes the covariance projected onto the leading axes and rotates them to
   diagonalise it, which removes the rounding error accumulated by the updates.

Only one spectrum and an axes-by-axes matrix are collected to the driver, and the vectors are never shuffled. The model
stores that spectrum, so it can be updated with a new batch of vectors without rereading earlier batches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.llm.corpus import limit_arrow_batch_size, map_batches
from islario.llm.ragged import Ragged
from islario.llm.spectrum import Spectrum
from islario.runtime.location import PathLike
from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df
from islario.sinks.results import write_result
from islario.sources.inputs import load_input

_SPECTRUM_COLUMNS = (
    "count long, mean array<double>, values array<double>, axes array<double>"
)
_MODEL_COLUMNS = (
    "kind string, number int, count long, value double, vector array<double>"
)
_CELLS_AT_ONCE = 1 << 20
_SPECTRA_PER_MERGE = 16
# Extra axes refined along with the requested ones, so that close eigenvalues at the cutoff can be reordered.
_SPARE_AXES = 8
# A smaller explained variance ratio is indistinguishable from rounding error, which whitening would amplify.
_LEAST_SHARE = 1e-13


def _iter_matrices(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield a list column as matrices of bounded size, zero-padding or truncating each list to ``width``."""
    lists = Ragged.from_lists(pa.chunked_array([column]))
    chunk_size = max(_CELLS_AT_ONCE // max(width, 1), 1)
    for start in range(0, len(lists), chunk_size):
        chunk = lists.between(start, start + chunk_size)
        matrix = np.zeros((len(chunk), width))
        row_indices = chunk.owners()
        col_indices = np.arange(len(row_indices)) - chunk.bounds[row_indices]
        in_bounds = col_indices < width
        matrix[row_indices[in_bounds], col_indices[in_bounds]] = chunk.values[in_bounds]
        yield matrix


def _spectrum_to_table(spectrum: Spectrum) -> pa.Table:
    arrays = {
        "mean": spectrum.mean,
        "values": spectrum.values,
        "axes": spectrum.axes.ravel(),
    }
    return pa.table(
        {"count": [spectrum.count], **{name: [array] for name, array in arrays.items()}}
    )


def _merge_spectra(table: pa.Table) -> Spectrum:
    means, values, axes = (
        Ragged.from_lists(table[name]) for name in ("mean", "values", "axes")
    )
    spectra = (
        Spectrum(count, means[row], values[row], axes[row].reshape(-1, len(means[row])))
        for row, count in enumerate(table["count"].to_pylist())
    )
    return reduce(Spectrum.merged, spectra)


def compute_table_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """Compute the spectrum of a single-column DataFrame of vectors, which must not be empty."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            matrix for batch in batches for matrix in _iter_matrices(batch[0], width)
        )
        spectrum = Spectrum.empty(width).with_blocks(blocks)
        yield from _spectrum_to_table(spectrum).to_batches() if spectrum.count else ()

    def merge_group(key: tuple, spectra: pa.Table) -> pa.Table:
        return _spectrum_to_table(
            _merge_spectra(spectra.sort_by("part"))
        ).append_column("part", pa.array(key))

    spectra = materialize(
        vectors.mapInArrow(aggregate_partition, _SPECTRUM_COLUMNS).withColumn(
            "part", F.spark_partition_id()
        )
    )
    while spectra.rows > 1:
        grouped = spectra.frame.withColumn(
            "parent", F.expr(f"part DIV {_SPECTRA_PER_MERGE}")
        ).groupBy("parent")
        merged = materialize(
            grouped.applyInArrow(merge_group, f"{_SPECTRUM_COLUMNS}, part long")
        )
        spectra.release()
        spectra = merged
    return _merge_spectra(spectra.frame.toArrow())


def _compute_projected_covariance(
    vectors: DataFrame, mean: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Centre the vectors on ``mean`` and return their covariance projected onto ``axes`` and their total variance."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[list]:
        for matrix in _iter_matrices(batch[0], len(mean)):
            centred = matrix - mean
            coordinates = np.column_stack([centred @ axes.T, np.ones(len(matrix))])
            cells = np.append(coordinates.T @ coordinates, np.vdot(centred, centred))
            yield [np.arange(len(cells)), cells]

    totals = (
        map_batches(vectors, compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    *products, sum_of_squares = (total for _, total in sorted(totals.collect()))
    moments = np.reshape(products, (len(axes) + 1, -1)) / products[-1]
    return (
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]),
        sum_of_squares / products[-1],
    )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model: the ``mean``, the leading unit ``axes`` as rows, and their ``variances``, descending.

    ``spectrum`` holds all axes, so the model can be updated without the original vectors.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    spectrum: Spectrum

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vector: Column | str) -> Column:
        """Project a vector onto the axes, scaled to unit variance; null for null input or any non-finite coordinate."""
        mean = self.mean
        projection = self.axes.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            blocks = [
                (matrix - mean) @ projection
                for matrix in _iter_matrices(vectors, len(mean))
            ]
            whitened = np.concatenate([projection[:0], *blocks])
            null_mask = vectors.is_null().to_numpy(zero_copy_only=False) | ~np.isfinite(
                whitened
            ).all(axis=1)
            offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(null_mask)
            )

        return whiten(vector)

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Write the model as a table with one row for the mean, each component and each axis of the spectrum."""
        arrays_by_kind = {
            "mean": ([self.total_variance], [self.mean]),
            "component": (self.variances, self.axes),
            "axis": (self.spectrum.values, self.spectrum.axes),
        }
        rows = [
            {
                "kind": kind,
                "number": index,
                "count": self.spectrum.count,
                "value": value,
                "vector": vector,
            }
            for kind, (values, vectors) in arrays_by_kind.items()
            for index, (value, vector) in enumerate(zip(values, vectors, strict=True))
        ]
        write_result(create_local_df(spark, rows, _MODEL_COLUMNS), path)

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> "Whitening":
        """Load a bit-identical copy of the model saved at ``path``. Raise ``FileNotFoundError`` if it is missing."""
        table = (
            load_input(spark.read.format("parquet").schema(_MODEL_COLUMNS), path)
            .toArrow()
            .sort_by("number")
        )
        kinds = table["kind"].to_numpy()
        values = table["value"].to_numpy()
        vectors = np.stack(table["vector"].to_numpy())
        (mean_row,), component_rows, axis_rows = (
            np.flatnonzero(kinds == kind) for kind in ("mean", "component", "axis")
        )
        spectrum = Spectrum(
            table["count"][0].as_py(),
            vectors[mean_row],
            values[axis_rows],
            vectors[axis_rows],
        )
        return cls(
            vectors[mean_row],
            vectors[component_rows],
            values[component_rows],
            float(values[mean_row]),
            spectrum,
        )


def fit_whitening(
    vectors: DataFrame,
    components: int,
    column: str = "vector",
    earlier: Whitening | None = None,
) -> Whitening:
    """Fit the leading ``components`` of the population covariance (divisor n) of the valid vectors in ``column``.

    Vectors that are null or contain a null or non-finite element are skipped, and shorter vectors are zero-padded to
    the longest. Duplicate rows are all counted, and other columns are ignored. Zero-variance directions are dropped,
    so an empty table or one of identical vectors yields no components. Tied eigenvalues get an arbitrary orthonormal
    basis of their eigenspace. Each axis is signed so that its largest-magnitude entry is positive.

    If an ``earlier`` model is given, the result covers both its vectors and the new ones. Only the new ones are read.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    is_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    valid_df = vectors.select(F.col(column).alias("vector")).filter(is_finite)
    materialized = materialize(valid_df, width=F.expr("coalesce(max(size(vector)), 0)"))
    prior = earlier.spectrum if earlier else Spectrum.empty(0)
    prior = prior.padded(width := max(materialized.metrics["width"], len(prior.mean)))
    added = (
        compute_table_spectrum(materialized.frame, width)
        if materialized.metrics["width"]
        else Spectrum.empty(width, materialized.rows)
    )
    spectrum = prior.merged(added) if prior.count else added

    basis = spectrum.axes[::-1][: components + _SPARE_AXES]
    zero_variance = np.zeros((len(basis), len(basis))), 0.0
    covariance, total_variance = (
        _compute_projected_covariance(materialized.frame, added.mean, basis)
        if len(added.axes)
        else zero_variance
    )
    materialized.release()
    if prior.count:
        updates = prior.updates_to(added)
        covariance = (
            added.count * covariance + (basis @ updates.T) @ (updates @ basis.T)
        ) / spectrum.count
        total_variance = (
            added.count * total_variance + np.vdot(updates, updates)
        ) / spectrum.count

    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _LEAST_SHARE * total_variance)[::-1][
        :components
    ]
    axes = eigenvectors.T[top_indices] @ basis
    signs = np.sign([max(axis, key=abs) for axis in axes])
    return Whitening(
        spectrum.mean,
        axes * signs[:, None],
        variances[top_indices],
        total_variance,
        spectrum,
    )


def identity_error(
    vectors: DataFrame, whitening: Whitening, column: str = "vector"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 without components."""
    num_components = len(whitening.axes)
    if not num_components:
        return 0.0
    whitened = materialize(vectors.select(whitening.apply(column).alias("whitened")))
    covariance, _ = _compute_projected_covariance(
        whitened.frame.dropna(), np.zeros(num_components), np.eye(num_components)
    )
    whitened.release()
    return float(np.abs(covariance - np.eye(num_components)).max())


def with_deviation(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Add the row count ``n`` and each integer vector's ``deviation``: ``n**2`` times its squared distance to the mean.

    The deviation is an integer, so outliers can be ranked without rounding error. It is null on 64-bit overflow.
    """
    elements = vectors.select(
        F.posexplode(F.array_prepend(column, F.lit(1).cast("long")))
    )
    totals = sorted(
        elements.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38)"))).collect()
    )
    count, *sums = [total for _, total in totals] or [0]
    n = F.lit(int(count)).cast("long")
    sums_sql = ", ".join(f"try_cast('{total}' AS long)" for total in sums)

    def squared_deviation(x: Column, total: Column) -> Column:
        offset = F.try_subtract(F.try_multiply(n, F.zeroifnull(x)), total)
        return F.try_multiply(offset, offset)

    squares = F.zip_with(
        column, F.expr(f"CAST(array({sums_sql}) AS array<long>)"), squared_deviation
    )
    return vectors.withColumns(
        {"n": n, "deviation": F.aggregate(squares, F.lit(0).cast("long"), F.try_add)}
    )
