"""Spatial partitioning of a map into *patches*: rectangles that each hold about one task's worth of vertices.

Rings are clipped to the patches they intersect and shuffled as packed arrays rather than one row per edge. Within its
patch, a clipped ring encloses the same area as the original, so patches can be processed independently.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import get_max_parallelism, task_rows
from islario.spatial.noding import snap_ordinate

# Sample every nth vertex of a polygon to choose patch boundaries. The layout does not affect the results.
_STRIDE = 8
_PACKED_PATCH_SCHEMA = (
    "patch long, rim array<double>, points array<double>, "
    "sizes array<long>, features array<long>, opens array<boolean>, holes array<boolean>"
)


class Patch(NamedTuple):
    """Rings stored as flat arrays.

    ``points`` and ``ring`` are indexed by vertex; ``polygon``, ``feature`` and ``is_hole`` are indexed by ring.
    """

    points: np.ndarray
    ring: np.ndarray
    polygon: np.ndarray
    feature: np.ndarray
    is_hole: np.ndarray

    def following(self) -> np.ndarray:
        """Return, for each vertex, the index of the next vertex in its ring."""
        next_idx = np.arange(1, len(self.ring) + 1)
        ring_starts = np.flatnonzero(np.diff(self.ring, prepend=-1))
        next_idx[ring_starts - 1] = np.roll(ring_starts, 1)
        return next_idx

    def clipped(self, axis: int, boundary: float, side: int) -> "Patch":
        """Clip to the half-plane below (``side`` -1) or above (1) ``boundary`` (Sutherland and Hodgman, 1974)."""
        signed_dist = side * (self.points[:, axis] - boundary)
        next_idx = self.following()
        keep_ring = np.zeros(len(self.feature), bool)
        keep_ring[self.ring[signed_dist > 0]] = True
        crossing_idx = np.flatnonzero(
            np.sign(signed_dist) * np.sign(signed_dist[next_idx]) < 0
        )
        # Interpolate from the inside endpoint so that all rings sharing an edge get exactly the same intersection.
        inside_idx, outside_idx = np.where(
            signed_dist[crossing_idx] > 0,
            [crossing_idx, next_idx[crossing_idx]],
            [next_idx[crossing_idx], crossing_idx],
        )
        fraction = signed_dist[inside_idx] / (
            signed_dist[inside_idx] - signed_dist[outside_idx]
        )
        intersections = (
            self.points[inside_idx]
            + (self.points[outside_idx] - self.points[inside_idx]) * fraction[:, None]
        )
        intersections[:, axis] = boundary
        retained_idx = np.flatnonzero((signed_dist >= 0) & keep_ring[self.ring])
        insert_idx = np.searchsorted(retained_idx, crossing_idx, "right")
        return self._replace(
            points=np.insert(
                self.points[retained_idx], insert_idx, intersections, axis=0
            ),
            ring=np.insert(
                self.ring[retained_idx], insert_idx, self.ring[crossing_idx]
            ),
        )


def deduplicate_polygons(
    shapes: DataFrame, snap: float, layers: int = 1
) -> MaterializedTable:
    """Snap and deduplicate polygons per layer, keeping the highest ``feature_id`` and the number of ``copies``.

    A feature's layer is its id modulo ``layers``. Empty polygons are dropped.
    """

    def snap_ordinates(axis: int) -> Column:
        return F.transform(
            F.flatten("rings"), lambda vertex: snap_ordinate(vertex[axis], snap)
        )

    exploded = shapes.select("feature_id", F.explode_outer("polygons").alias("rings"))
    flattened = exploded.filter("exists(rings, ring -> size(ring) > 0)").withColumns(
        {
            "sizes": F.transform("rings", F.array_size),
            "xs": snap_ordinates(0),
            "ys": snap_ordinates(1),
        }
    )
    grouped = flattened.groupBy(
        F.pmod("feature_id", F.lit(layers)).alias("layer"), "sizes", "xs", "ys"
    )
    deduplicated = grouped.agg(
        F.max("feature_id").alias("feature_id"), F.count("*").alias("copies")
    )
    return materialize(
        deduplicated.drop("layer"), positions=F.expr("zeroifnull(sum(size(xs)))")
    )


def _interval_index_sql(splits: Sequence[float], offset: int = 0) -> str:
    """Build a SQL binary search that counts the sorted ``splits`` less than ``x``."""
    if not splits:
        return str(offset)
    mid = len(splits) // 2
    left_sql = _interval_index_sql(splits[:mid], offset)
    right_sql = _interval_index_sql(splits[mid + 1 :], offset + mid + 1)
    return f"IF(x <= double('{splits[mid]!r}'), {left_sql}, {right_sql})"


def _layout(
    polygons: DataFrame, patches_per_axis: int
) -> tuple[list[float], dict[int, list[float]]]:
    """Compute split points for at most ``patches_per_axis`` columns, each with at most that many patches."""
    if patches_per_axis < 2:
        return [], {}
    indexed = polygons.selectExpr(
        "xs", "ys", f"explode(sequence(0, size(xs) - 1, {_STRIDE})) AS index"
    )
    samples = indexed.selectExpr("xs[index] AS x", "ys[index] AS y")
    quantiles = [i / patches_per_axis for i in range(1, patches_per_axis)]
    x_splits = sorted(
        set(samples.select(F.percentile_approx("x", quantiles)).first()[0])
    )
    column_splits = samples.groupBy(
        F.expr(f"{_interval_index_sql(x_splits)} AS place")
    ).agg(F.percentile_approx("y", quantiles))
    return x_splits, {
        column_idx: sorted(set(y_splits))
        for column_idx, y_splits in column_splits.collect()
    }


def _split_patch(
    patch: Patch, axis: int, splits: Sequence[float], margin: float
) -> Iterator[tuple[int, list, Patch]]:
    """Yield the index, bounds and clipped patch for each non-empty interval between the split points."""
    bounds = [-math.inf, *splits, math.inf]
    stack = [(0, len(splits) + 1, patch)]
    while stack:
        start, end, part = stack.pop()
        if not len(part.ring):
            continue
        if (mid := (start + end) // 2) == start:
            yield start, [bounds[start] - margin, bounds[end] + margin], part
        else:
            stack.append((start, mid, part.clipped(axis, bounds[mid] + margin, -1)))
            stack.append((mid, end, part.clipped(axis, bounds[mid] - margin, 1)))


def _values(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False)


def _patch_from_polygons(batch: pa.RecordBatch) -> Patch:
    sizes, xs, ys = (_values(batch[name]) for name in ("sizes", "xs", "ys"))
    polygon = np.repeat(
        np.arange(len(batch)), batch["sizes"].value_lengths().to_numpy()
    )
    ring = np.repeat(np.arange(len(sizes)), sizes)
    feature = batch["feature_id"].to_numpy()[polygon]
    if not np.isfinite(points := np.column_stack([xs, ys])).all():
        raise ValueError("The map has a position that is not finite")
    return Patch(points, ring, polygon, feature, np.diff(polygon, prepend=-1) == 0)


def _serialize_patch(
    patch_id: int, bounds: list[float], patch: Patch
) -> pa.RecordBatch:
    rings, sizes = np.unique(patch.ring, return_counts=True)
    array_columns = {
        "rim": bounds,
        "points": patch.points.ravel(),
        "sizes": sizes,
        "features": patch.feature[rings],
        "opens": np.diff(patch.polygon[rings], prepend=-1) > 0,
        "holes": patch.is_hole[rings],
    }
    return pa.record_batch(
        {
            "patch": [patch_id],
            **{name: [values] for name, values in array_columns.items()},
        }
    )


def _deserialize_patch(table: pa.Table) -> Patch:
    names = "points", "sizes", "features", "opens", "holes"
    points, sizes, features, is_polygon_start, is_hole = (
        _values(table[name].combine_chunks()) for name in names
    )
    return Patch(
        points.reshape(-1, 2),
        np.repeat(np.arange(len(sizes)), sizes),
        is_polygon_start.cumsum(),
        features,
        is_hole,
    )


def map_patches(
    polygons: MaterializedTable,
    func: Callable[[Patch, np.ndarray], pa.Table],
    schema: str,
    margin: float = 0.0,
) -> DataFrame:
    """Partition the output of ``deduplicate_polygons`` into patches, apply ``func`` to each and add the ``patch`` id.

    ``func`` also receives the patch's lower and upper bounds per axis, which extend ``margin`` into adjacent patches.
    """
    spark = polygons.frame.sparkSession
    patches_per_axis = math.ceil(
        math.sqrt(polygons.metrics["positions"] / task_rows(spark))
    )
    x_splits, y_splits_by_column = _layout(polygons.frame, patches_per_axis)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column_idx, x_bounds, column in _split_patch(
                _patch_from_polygons(batch), 0, x_splits, margin
            ):
                for row_idx, y_bounds, patch in _split_patch(
                    column, 1, y_splits_by_column.get(column_idx, []), margin
                ):
                    yield _serialize_patch(
                        column_idx * patches_per_axis + row_idx,
                        x_bounds + y_bounds,
                        patch,
                    )

    def process_patch(table: pa.Table) -> pa.Table:
        result = func(
            _deserialize_patch(table), np.reshape(table["rim"][0].as_py(), (2, 2))
        )
        return result.append_column("patch", pa.repeat(table["patch"][0], len(result)))

    # Packed rows are compute-heavy for their size, so set the partition count explicitly instead of relying on AQE.
    partitioned = polygons.frame.mapInArrow(
        partition_batches, _PACKED_PATCH_SCHEMA
    ).repartition(min(patches_per_axis**2, get_max_parallelism(spark)) or 1, "patch")
    return partitioned.groupBy("patch").applyInArrow(
        process_patch, f"{schema}, patch long"
    )
