"""K-means whose passes are native aggregations over all rows.

A single start can settle far from the best clustering. So many starts advance together: a pass pairs each point with
the centres of every start that is still moving, and one aggregation gives all their next centres.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.functions.columns import with_pushdown_barrier, double_array_literal
from islario.runtime.scratch import materialize

# A start is final once a further pass would move at most this share of the rows.
_CONVERGENCE_TOLERANCE = 0.002


def _squared_distances(features: Sequence[str], centres: str, k: int) -> Column:
    """The distances to the ``k`` centres that the named column lists, ordinate by ordinate."""

    def to_centre(number: int) -> str:
        gaps = (
            f"({name} - {centres}[{number * len(features) + axis}])"
            for axis, name in enumerate(features)
        )
        return " + ".join(f"{gap} * {gap}" for gap in gaps)

    return F.expr(f"array({', '.join(map(to_centre, range(k)))})")


def _nearest_cluster_index(distances: str) -> Column:
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _with_distances(
    points: DataFrame, features: Sequence[str], **centres: np.ndarray
) -> DataFrame:
    """Each point once per ``_start``, with its squared distances to each named array of starts by centres by axes."""
    starts, k, _ = next(iter(centres.values())).shape
    paired = points.withColumn("_start", F.expr(f"explode(sequence(0, {starts - 1}))"))
    for name, own in centres.items():
        paired = paired.withColumn(
            name,
            with_pushdown_barrier(
                double_array_literal(own.reshape(starts, -1))[F.col("_start")]
            ),
        )
        paired = paired.withColumn(
            name, with_pushdown_barrier(_squared_distances(features, name, k))
        )
    return paired


def _init_centroids(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, salt: int
) -> None:
    """Place the infinite ``centres``, one per pass and start, on points drawn by their squared distance (k-means++)."""
    while len(lacking := np.flatnonzero(np.isinf(centres).any(axis=(1, 2)))):
        draw = F.xxhash64(
            F.lit(salt), F.lit(int(np.isinf(centres).sum())), "_start", *features
        )
        wait = -F.log((F.shiftrightunsigned(draw, 12) + 0.5) / 2.0**52)
        odds = F.expr(
            "_copies * coalesce(nullif(array_min(_now), double('Infinity')), 1)"
        )
        entrants = _with_distances(points, features, _now=centres[lacking]).filter(
            odds > 0
        )
        drawn = (
            entrants.groupBy("_start")
            .agg(*(F.max_by(name, odds / wait) for name in features))
            .collect()
        )
        if not drawn:
            return
        for start, *point in drawn:
            own = centres[lacking[start]]
            own[np.isinf(own[:, 0]).argmax()] = point


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    starts: int = 24,
    max_passes: int = 200,
) -> DataFrame:
    """Add each row's ``cluster``, from 0, and its Euclidean ``distance`` to the mean of that cluster's rows.

    There are ``k`` clusters, or one per distinct point if those are fewer. Equal points share a cluster. Each of the
    ``starts`` is run and scored on all rows; it is an error if one has not settled after ``max_passes``.
    """
    stored = materialize(df)
    if not stored.rows:
        return stored.frame.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    distinct = materialize(
        stored.frame.groupBy(*features).agg(F.count("*").alias("_copies"))
    )
    centres = np.full((starts, min(k, distinct.rows), len(features)), np.inf)
    previous = centres.copy()
    costs = np.zeros(starts)
    moving = np.arange(starts)

    for number in range(max_passes):
        seeded = np.isinf(centres[moving]).any(axis=(1, 2))
        _init_centroids(distinct.frame, features, centres, number)
        paired = _with_distances(
            distinct.frame, features, _now=centres[moving], _before=previous[moving]
        )
        clusters = paired.groupBy("_start", _nearest_cluster_index("_now")).agg(
            F.sum(
                F.col("_copies")
                * (
                    _nearest_cluster_index("_now") != _nearest_cluster_index("_before")
                ).cast("int")
            ),
            F.sum(F.col("_copies") * F.array_min("_now")),
            *(F.expr(f"sum(_copies * {name}) / sum(_copies)") for name in features),
        )
        totals = np.zeros((len(moving), 2))
        means = np.full_like(centres[moving], np.inf)
        for start, cluster, moved, cost, *mean in sorted(clusters.collect()):
            totals[start] += moved, cost
            means[start, cluster] = mean
        costs[moving] = totals[:, 1]
        unsettled = seeded | (totals[:, 0] > _CONVERGENCE_TOLERANCE * stored.rows)
        moving = moving[unsettled]
        previous[moving], centres[moving] = centres[moving], means[unsettled]
        if not len(moving):
            best = [costs.argmin()]
            final = _with_distances(
                stored.frame, features, _now=centres[best], _before=previous[best]
            )
            assigned = final.withColumn("cluster", _nearest_cluster_index("_before"))
            return assigned.select(
                *df.columns, "cluster", F.expr("sqrt(_now[cluster]) AS distance")
            )
    raise RuntimeError(f"k-means did not settle in {max_passes} passes")
