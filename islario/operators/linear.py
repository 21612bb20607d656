"""Principal component analysis (PCA). Spark aggregates the moments, so the driver collects no individual rows.

Each fitted component is a plain column expression, so scoring needs neither ML vectors nor Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.runtime.scratch import materialize


def _compute_moments(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and covariance matrix of the ``features`` columns."""
    row_count, *means = df.agg(F.count("*"), *map(F.avg, features)).first()
    num_features = len(features)
    if not row_count:
        return 0, np.zeros(num_features), np.zeros((num_features, num_features))
    centred = df.selectExpr(
        *(
            f"{name} - ({mean!r}D) AS {name}"
            for name, mean in zip(features, means, strict=True)
        )
    )
    # Grouping by matrix row keeps the number of aggregate expressions linear in the number of columns.
    by_matrix_row = centred.select(
        "*", F.posexplode(F.array(*features)).alias("_index", "_value")
    ).groupBy("_index")
    covariance_rows = by_matrix_row.agg(
        *(F.expr(f"avg(_value * {name})") for name in features)
    ).collect()
    return row_count, np.array(means), np.array(sorted(covariance_rows))[:, 1:]


def _projection(
    features: Sequence[str], means: np.ndarray, weights: np.ndarray
) -> Column:
    terms = zip(features, means.tolist(), weights.tolist(), strict=True)
    return F.expr(
        " + ".join(
            [
                "0D",
                *(
                    f"({name} - ({mean!r}D)) * ({weight!r}D)"
                    for name, mean, weight in terms
                ),
            ]
        )
    )


def with_pca_scores(
    df: DataFrame, features: Sequence[str], axes: int, positive: str
) -> DataFrame:
    """Add ``score_1``, ``score_2``, etc.: the centred features projected onto the top ``axes`` principal components.

    Each component's sign is chosen so that the feature ``positive`` has a non-negative loading. If there are no
    more rows than ``axes``, the components are undefined and the result is empty.
    """
    points = materialize(df).frame
    row_count, means, covariance = _compute_moments(points, features)
    components = np.linalg.eigh(covariance).eigenvectors.T[::-1][:axes]
    components = components * np.where(
        components[:, [features.index(positive)]] < 0, -1, 1
    )
    scores = {
        f"score_{n}": _projection(features, means, component)
        for n, component in enumerate(components, start=1)
    }
    return points.withColumns(scores).filter(F.lit(row_count > axes))
