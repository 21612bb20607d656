"""Exact k-nearest neighbour search in low dimensions.

A k-d tree partitions the space at medians into cells with similar point counts, so dense regions get small cells.
A first pass over each cell computes an upper bound on each point's search radius. The point is then routed only to
the cells within that radius, and the best candidates are merged. Within a task, a local k-d tree limits distance
computations to small leaves.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.operators.aggregates import top_n_per_group
from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import get_max_parallelism, task_rows

# A k-d tree node: either a leaf's cell ID or (axis, threshold, subtree <= threshold, subtree > threshold).
Cells = int | tuple[int, float, "Cells", "Cells"]

_MAX_LEAF_POINTS = 96

# Caps the child cells per split, which bounds the sample size. Cells that are still oversized are split again.
_FAN_OUT = 4096
_SAMPLE_PER_CELL = 24


def _build_kd_tree(
    points: np.ndarray, leaf_size: int, cell_ids: Iterator[int]
) -> Cells:
    if len(points) > leaf_size:
        axis = int(
            np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1).argmax()
        )
        values = points[:, axis]
        below_max = values[values < values.max()]
        if len(below_max):
            threshold = float(min(np.median(values), below_max.max()))
            is_left = values <= threshold
            return (
                axis,
                threshold,
                _build_kd_tree(points[is_left], leaf_size, cell_ids),
                _build_kd_tree(points[~is_left], leaf_size, cell_ids),
            )
    return next(cell_ids)


def _cells_within_radius(
    tree: Cells, points: np.ndarray, radius: np.ndarray | float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell ID with the indices of the points inside the cell or closer to it than their ``radius``."""
    squared_radius = np.broadcast_to(np.square(radius), len(points))
    stack = [(tree, np.arange(len(points)), np.zeros(points.shape))]
    while stack:
        node, indices, squared_offsets = stack.pop()
        if isinstance(node, int):
            yield node, indices
            continue
        axis, threshold, left, right = node
        offset = points[indices, axis] - threshold
        for child, is_outside in ((left, offset > 0), (right, offset <= 0)):
            child_squared_offsets = squared_offsets.copy()
            child_squared_offsets[is_outside, axis] = offset[is_outside] ** 2
            in_range = ~is_outside | (
                child_squared_offsets.sum(axis=1) < squared_radius[indices]
            )
            if in_range.any():
                stack.append(
                    (child, indices[in_range], child_squared_offsets[in_range])
                )


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, [axis]] - b[:, axis]) ** 2 for axis in range(a.shape[1])))


def _reach(points: np.ndarray, k: int) -> np.ndarray:
    """Return a search radius for each point that contains at least ``k`` of the points."""
    radius = np.full(len(points), np.inf)
    if len(points) >= k:
        leaves = _cells_within_radius(
            _build_kd_tree(points, _MAX_LEAF_POINTS, count()), points, 0.0
        )
        leaf_order = np.concatenate([indices for _, indices in leaves])
        for indices in np.array_split(
            leaf_order, max(len(leaf_order) // max(4 * _MAX_LEAF_POINTS, k), 1)
        ):
            radius[indices] = np.partition(
                _pairwise_distances(points[indices], points[indices]), k - 1
            )[:, k - 1]
    return radius * (1 + 1e-9)


def _knn_search(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, point indices and distances for up to ``k`` nearest points within each query's radius."""
    tree = _build_kd_tree(points, _MAX_LEAF_POINTS, count())
    indices_by_leaf = dict(_cells_within_radius(tree, points, 0.0))
    best_distances = np.full((len(queries), k), np.inf)
    best_indices = np.zeros((len(queries), k), int)
    for leaf, query_indices in _cells_within_radius(tree, queries, radius):
        distances = np.hstack(
            [
                best_distances[query_indices],
                _pairwise_distances(
                    queries[query_indices], points[indices_by_leaf[leaf]]
                ),
            ]
        )
        indices = np.hstack(
            [
                best_indices[query_indices],
                np.tile(indices_by_leaf[leaf], (len(query_indices), 1)),
            ]
        )
        nearest = np.argpartition(distances, k - 1)[:, :k]
        best_distances[query_indices], best_indices[query_indices] = np.take_along_axis(
            distances, nearest, 1
        ), np.take_along_axis(indices, nearest, 1)
    in_range = np.isfinite(best_distances) & (best_distances <= radius[:, None])
    return np.nonzero(in_range)[0], best_indices[in_range], best_distances[in_range]


def _route_to_child_cells(
    df: DataFrame, splits: DataFrame, features: list[str]
) -> DataFrame:
    """Route each row whose ``_cell`` appears in ``splits`` to every child cell within its ``_reach`` radius."""

    def route(points_pdf: pd.DataFrame, split_pdf: pd.DataFrame) -> pd.DataFrame:
        if points_pdf.empty:
            return pd.DataFrame()
        tree = json.loads(split_pdf["_cells"].iat[0])
        points = points_pdf[features].to_numpy()
        child_ids, row_indices = zip(
            *_cells_within_radius(tree, points, points_pdf["_reach"].to_numpy()),
            strict=True,
        )
        routed_pdf = points_pdf.iloc[np.concatenate(row_indices)]
        return routed_pdf.assign(
            _part=np.repeat(child_ids, list(map(len, row_indices)))
        )

    salted = df.join(splits.drop("_cells"), "_cell").withColumn(
        "_slice", F.pmod(F.xxhash64(*features), "_slices")
    )
    replicated_splits = splits.withColumn(
        "_slice", F.expr("explode(sequence(0L, _slices - 1))")
    )
    cogrouped = salted.groupBy("_cell", "_slice").cogroup(
        replicated_splits.toDF(*replicated_splits.columns).groupBy("_cell", "_slice")
    )
    routed = cogrouped.applyInPandas(route, f"{salted.schema.toDDL()}, _part long")
    reassigned = routed.withColumn("_cell", F.xxhash64("_cell", "_part")).select(
        *df.columns
    )
    return reassigned.unionByName(df.join(splits, "_cell", "left_anti"))


def partition_into_cells(
    points: MaterializedTable, features: list[str], limit: int, fan_out: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``_cell`` of at most ``limit`` points; return the points and each level's splits from cell 0.

    As with range partitioning, sampling only affects how balanced the splits are. No point may occur more than
    ``limit`` times.
    """

    def split_cell(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        tree = _build_kd_tree(
            sample_pdf[features].to_numpy(),
            max(len(sample_pdf) // sample_pdf["_parts"].iat[0], 1),
            count(),
        )
        return sample_pdf[["_cell", "_slices"]].head(1).assign(_cells=json.dumps(tree))

    partitioned = points.frame.selectExpr("*", "0L AS _cell", "0D AS _reach")
    levels = []
    while (
        oversized_cells := materialize(
            partitioned.groupBy("_cell").count().where(f"count > {limit}")
        )
    ).rows:
        split_counts = {
            "_slices": F.expr(f"ceil(count / {limit})"),
            "_parts": F.expr(f"least(2 * _slices, {fan_out})"),
        }
        points_to_split = partitioned.join(
            oversized_cells.frame.withColumns(split_counts), "_cell"
        )
        is_sampled = (
            F.pmod(F.xxhash64(F.lit(len(levels)), *features), "count")
            < F.col("_parts") * _SAMPLE_PER_CELL
        )
        splits = (
            points_to_split.where(is_sampled)
            .groupBy("_cell")
            .applyInPandas(split_cell, "_cell long, _slices long, _cells string")
        )
        levels.append(materialize(splits).frame)
        partitioned = materialize(
            _route_to_child_cells(partitioned, levels[-1], features)
        ).frame
    return partitioned, levels


def find_nearest_neighbours(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    num_neighbours: int,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return each row's nearest other rows as ``place``, ``peer`` and ``distance``. ``key`` must be a unique integer."""
    features, k = list(features), num_neighbours + 1
    feature_schema = ", ".join(f"{name} double" for name in features)
    points = materialize(
        df.select(key, *(F.col(name).cast("double") for name in features))
    ).frame
    # No row needs more than k neighbours from a group of identical points, and the whole group shares one query.
    capped_points = materialize(top_n_per_group(points, features, [key], k, "_copy"))
    rows_per_core = max(
        2 * capped_points.rows // get_max_parallelism(df.sparkSession),
        2 * _MAX_LEAF_POINTS,
    )
    max_cell_size = max(min(task_rows(df.sparkSession), rows_per_core), k)
    partitioned, levels = partition_into_cells(
        capped_points, features, max_cell_size, fan_out
    )

    def build_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        return cell_pdf[features].assign(
            _reach=_reach(cell_pdf[features].to_numpy(), k), _cell=0
        )[cell_pdf["_copy"] == 1]

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        query_points = queries_pdf[features]
        query_indices, neighbour_indices, distances = _knn_search(
            query_points.to_numpy(),
            queries_pdf["_reach"].to_numpy(),
            cell_pdf[features].to_numpy(),
            k,
        )
        return query_points.iloc[query_indices].assign(
            peer=cell_pdf[key].to_numpy()[neighbour_indices], distance=distances
        )

    queries = partitioned.groupBy("_cell").applyInPandas(
        build_queries, f"{feature_schema}, _reach double, _cell long"
    )
    for splits in levels:
        queries = _route_to_child_cells(materialize(queries).frame, splits, features)
    cogrouped = queries.groupBy("_cell").cogroup(
        partitioned.toDF(*partitioned.columns).groupBy("_cell")
    )
    candidates = cogrouped.applyInPandas(
        search_cell, f"{feature_schema}, peer long, distance double"
    )
    neighbours = points.join(candidates.hint("merge"), features).where(
        F.col(key) != F.col("peer")
    )
    return top_n_per_group(
        neighbours, [key], ["distance", "peer"], num_neighbours, "place"
    ).select(key, "place", "peer", "distance")
