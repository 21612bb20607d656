"""Robust ridge regression on any number of sparse features, with the coefficients stored in a DataFrame.

Fitting uses sequential subspace optimisation (Narkiss and Zibulevsky, 2005). Features are assigned round-robin to a
few blocks (the ``lane`` column). In each pass, Spark computes the gradient of every coefficient, and each block
contributes three search directions: its gradient, its current coefficients and its previous coefficients. The optimal
combination of all directions is then solved for exactly. The driver only collects the moments of the directions, whose
number is fixed. With one feature per block, a single pass is enough; with more, convergence is similar to the
conjugate gradient method.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import double_array_literal
from islario.operators.ordering import number_rows
from islario.runtime.scratch import materialize

_LANES, _DIRECTIONS = 16, 3
# Indices of the extra entries that follow the per-direction values in a projected row.
_DISTANCE, _LABEL, _ONE = range(_LANES * _DIRECTIONS, _LANES * _DIRECTIONS + 3)
_IRLS_ITERATIONS = 3
# Stop once a pass changes the error by no more than this fraction.
_CONVERGENCE_TOLERANCE = 0.05
# A row whose squared deviation is this many times the typical value is down-weighted to a quarter.
_OUTLIER_RATIO = 9.0
_NO_SPREAD, _DEPENDENT = 1e-12, 1e-8


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model whose ``coefficients`` hold one ``slope`` per ``input`` feature.

    ``intercept`` and ``mean_label`` are None if there were no labelled rows.
    """

    coefficients: DataFrame
    intercept: float | None
    mean_label: float | None

    def predict(self, df: DataFrame, cells: DataFrame, out: str) -> DataFrame:
        """Add the prediction ``out`` from the feature values in ``cells``. Rows without features get the mean label."""
        key = cells.columns[0]
        terms = cells.toDF(key, "input", "_value").join(
            self.coefficients, "input", "left"
        )
        dot_products = terms.groupBy(key).agg(
            F.expr("sum(_value * zeroifnull(slope))").alias(out)
        )
        prediction = F.coalesce(
            F.col(out) + F.lit(self.intercept), F.lit(self.mean_label)
        )
        return df.join(dot_products, key, "left").withColumn(out, prediction)


class _SubspaceFit(NamedTuple):
    """A weighted least-squares fit over one pass's search directions: the step sizes and the fit statistics."""

    lengths: np.ndarray
    intercept: float
    mass: float
    spread: float
    ridge: float
    error: float

    def residual(self) -> Column:
        coefficients = double_array_literal(
            np.append(-self.lengths, [0, 1, -self.intercept])
        )
        return F.aggregate(
            F.map_entries("entries"),
            F.lit(0.0),
            lambda acc, entry: acc + entry.value * coefficients[entry.key],
        )

    def next_weight(self) -> Column:
        """Return the Geman-McClure weight based on a row's residual and its features' distance from the mean."""
        deviation = (
            F.col("entries")[_DISTANCE] / self.spread
            + self.residual() ** 2 / self.error
        )
        return (1 + deviation / _OUTLIER_RATIO) ** -2


def _search_directions(
    coefficients: DataFrame,
    weighted_cells: DataFrame,
    total_weight: float,
    ridge: float,
) -> DataFrame:
    """Return each feature's weighted ``mean`` and search ``directions``, with the gradient scaled by the curvature."""
    factors = {"mean": "1", "curvature": "value", "gradient": "residual"}
    aggregates = (
        (F.expr(f"sum(weight * value * {factor})") / total_weight).alias(name)
        for name, factor in factors.items()
    )
    descent = F.try_divide(
        F.col("gradient") - ridge * F.col("slope"), F.col("curvature") + ridge
    )
    directions = F.array(F.zeroifnull(descent), "slope", "previous").alias("directions")
    return coefficients.join(
        weighted_cells.groupBy("input").agg(*aggregates), "input"
    ).select("input", "lane", "mean", directions)


def _orthonormal_basis(directions: DataFrame) -> np.ndarray:
    """Return a matrix whose columns combine the directions into an orthonormal basis, dropping linear dependencies."""
    inner_products = (
        F.expr(f"sum(directions[{i}] * directions[{j}])")
        for i, j in np.ndindex(_DIRECTIONS, _DIRECTIONS)
    )
    gram = np.zeros((_LANES, _DIRECTIONS) * 2)
    for block, *totals in directions.groupBy("lane").agg(*inner_products).collect():
        gram[block, :, block] = np.reshape(totals, (_DIRECTIONS, -1))
    gram = gram.reshape(_DISTANCE, -1)
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / norms / norms[:, None])
    return (
        eigenvectors[:, eigenvalues > _DEPENDENT]
        / np.sqrt(eigenvalues[eigenvalues > _DEPENDENT])
        / norms[:, None]
    )


def _project_rows(
    weighted_cells: DataFrame, directions: DataFrame, mean_squared_norm: float
) -> DataFrame:
    """Return each row's ``entries``: its projections onto the directions, squared distance to the mean, label and 1."""
    projections = F.array(
        *(F.expr(f"sum(value * directions[{i}])") for i in range(_DIRECTIONS))
    )
    by_block = weighted_cells.join(directions, "input").groupBy(
        "key", "label", "next_weight", "lane"
    )
    by_block = by_block.agg(
        projections.alias("along"),
        F.expr("sum(value * (value - 2 * mean)) AS distance"),
    )
    projection_entries = F.expr(
        f"flatten(collect_list(transform(along, (total, at) -> ({_DIRECTIONS} * lane + at, total))))"
    )
    extra_values = F.array(F.sum("distance") + mean_squared_norm, "label", F.lit(1.0))
    entries = F.map_concat(
        F.map_from_entries(projection_entries),
        F.map_from_arrays(F.lit([_DISTANCE, _LABEL, _ONE]), extra_values),
    )
    return by_block.groupBy("key", "label", "next_weight").agg(entries.alias("entries"))


def _fit_subspace(
    projected: DataFrame, weight: Column, basis: np.ndarray, penalty: float
) -> _SubspaceFit:
    exploded = projected.select(weight.alias("weight"), "entries").selectExpr(
        "*", "explode(entries) AS (i, a)"
    )
    entry_pairs = (
        exploded.selectExpr("weight", "i", "a", "explode(entries) AS (j, b)")
        .filter("i <= j")
        .groupBy("i", "j")
    )
    gram = np.zeros((_ONE + 1, _ONE + 1))
    for i, j, total in entry_pairs.agg(F.expr("sum(weight * a * b)")).collect():
        gram[i, j] = gram[j, i] = total
    total_weight = gram[_ONE, _ONE]
    means = gram[_ONE] / gram[_ONE, _ONE]
    covariance = gram / total_weight - np.outer(means, means)
    total_variance = max(means[_DISTANCE], _NO_SPREAD)
    ridge = total_variance * penalty / total_weight
    label_covariance = covariance[:_DISTANCE, _LABEL]
    hessian = basis.T @ covariance[:_DISTANCE, :_DISTANCE] @ basis + ridge * np.eye(
        basis.shape[1]
    )
    step_sizes = basis @ np.linalg.solve(hessian, basis.T @ label_covariance)
    error = max(covariance[_LABEL, _LABEL] - step_sizes @ label_covariance, _NO_SPREAD)
    return _SubspaceFit(
        step_sizes,
        *map(
            float,
            (
                means[_LABEL] - step_sizes @ means[:_DISTANCE],
                total_weight,
                total_variance,
                ridge,
                error,
            ),
        ),
    )


def fit_robust_ridge(
    cells: DataFrame, labels: DataFrame, penalty: float = 1.0, passes: int = 12
) -> LinearModel:
    """Fit an outlier-robust ridge regression in at most ``passes`` iterations.

    ``cells`` has the columns (row key, feature, value), with all values in a common unit, and ``labels`` has
    (row key, label). Every feature of a labelled row gets its own coefficient. ``penalty`` is expressed as an
    equivalent number of rows, so it regularises small datasets and has little effect on large ones.
    """
    labels = materialize(
        labels.toDF("key", "label").selectExpr("key", "double(label) AS label"),
        mean=F.avg("label"),
    )
    cells = materialize(
        cells.toDF("key", "input", "value").join(labels.frame, "key", "left_semi")
    )
    ranked_features = number_rows(
        cells.frame.groupBy("input").count(), [F.desc("count"), "input"], "rank"
    )
    coefficients = ranked_features.selectExpr(
        "input", f"int(rank % {_LANES}) AS lane", "0D AS slope", "0D AS previous"
    )
    mean_label = labels.metrics["mean"]
    weighted_rows = labels.frame.selectExpr("*", "1D AS weight", "1D AS next_weight")
    weighted_rows = weighted_rows.withColumn("residual", F.col("label") - mean_label)
    fit = _SubspaceFit(
        np.empty(0), mean_label, labels.rows, spread=0.0, ridge=0.0, error=np.inf
    )
    stale_tables = []

    for _ in range(passes if cells.rows else 0):
        weighted_cells = cells.frame.join(weighted_rows, "key")
        previous_error = fit.error
        directions = _search_directions(
            coefficients, weighted_cells, fit.mass, fit.ridge
        )
        directions_table = materialize(directions, centre=F.expr("sum(mean * mean)"))
        projected = materialize(
            _project_rows(
                weighted_cells,
                directions_table.frame,
                directions_table.metrics["centre"],
            )
        )
        for table in stale_tables:
            table.release()
        basis = _orthonormal_basis(directions_table.frame)
        next_weight = F.col("next_weight")
        stale_tables = [directions_table, projected]
        for _ in range(_IRLS_ITERATIONS):
            fit = _fit_subspace(
                projected.frame,
                weight := next_weight,
                basis,
                penalty / directions_table.rows,
            )
            next_weight = fit.next_weight()

        weighted_rows = projected.frame.withColumns(
            {"weight": weight, "next_weight": next_weight, "residual": fit.residual()}
        )
        step_sizes = double_array_literal(fit.lengths.reshape(_LANES, -1))[
            F.col("lane")
        ]
        slope = F.aggregate(
            F.zip_with("directions", step_sizes, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        coefficients = directions_table.frame.select(
            "input", "lane", slope.alias("slope"), F.expr("directions[1] AS previous")
        )
        if abs(previous_error - fit.error) <= _CONVERGENCE_TOLERANCE * fit.error:
            break
    return LinearModel(coefficients.select("input", "slope"), fit.intercept, mean_label)
