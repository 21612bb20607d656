"""Spatial joins implemented as equi-joins on a hierarchical grid index.

Each bounding box is indexed at the level whose cells are about its own size, so a cell holds few boxes even when
feature density varies. A smaller box or a point finds them by probing its cell at every coarser level. Many long,
adjacent shapes can still skew a cell. Skewed cells are split into ``bundles``, each with its own join key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.runtime.scratch import MaterializedTable, materialize
from islario.runtime.session import task_rows
from islario.spatial.bundles import BoundingCapsule, split_cells_into_bundles

BBOX_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]
# Bounding capsules for a shape that fills its bounding box, and for a point.
BBOX_CAPSULE = BoundingCapsule(*BBOX_COLUMNS, "least(max_x - min_x, max_y - min_y)")
_POINT_CAPSULE = BoundingCapsule("x", "y", "x", "y", "0")

# Cells at level n have side length 4 ** n.
_FINEST_LEVEL = -15
_GRID_LEVEL_SQL = f"int(ceil(log2(greatest(max_x - min_x, max_y - min_y, pow(4, {_FINEST_LEVEL}))) / 2))"


def _explode_grid_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per ``_cell`` it intersects at its ``_grid`` level."""
    exploded = boxes.selectExpr("*", "pow(4, -_grid) AS _scale")
    for axis in "xy":
        cell_range = f"sequence(floor(min_{axis} * _scale), floor(max_{axis} * _scale))"
        exploded = exploded.selectExpr("*", f"explode({cell_range}) AS _cell_{axis}")
    # Two boxes may share several cells. Exactly one of those is in the first column of either box and also in
    # the first row of either. This bitmask lets the join deduplicate pairs by keeping only that cell.
    first_cell_mask = "int(_cell_x = floor(min_x * _scale)) + 2 * int(_cell_y = floor(min_y * _scale)) AS _firsts"
    return exploded.selectExpr(
        *boxes.columns, "xxhash64(_grid, _cell_x, _cell_y) AS _cell", first_cell_mask
    ).drop("_grid")


def _find_skewed_cells(build_side: DataFrame) -> MaterializedTable:
    """Return the cells whose box pair count exceeds the per-task row limit, each with the extent of its boxes."""
    bounds = (F.expr(f"{name[:3]}({name}) AS {name}") for name in BBOX_COLUMNS)
    cell_stats = build_side.groupBy("_cell").agg(F.count("*").alias("boxes"), *bounds)
    return materialize(
        cell_stats.filter(
            f"boxes > {math.isqrt(2 * task_rows(build_side.sparkSession))}"
        )
    )


@dataclass(frozen=True)
class Grids:
    """A hierarchical grid index, defined by its levels and the bounding capsule (``spine``) of the indexed shapes.

    The choice of levels affects performance only. With a custom capsule, a join may prune candidates that intersect a
    shape's bounding box but lie outside its capsule.
    """

    levels: tuple[int, ...]
    spine: BoundingCapsule = BBOX_CAPSULE

    @classmethod
    def fitted_to(
        cls, boxes: DataFrame, capsule: BoundingCapsule = BBOX_CAPSULE
    ) -> "Grids":
        """Choose grid levels for ``boxes``, merging sparse levels at either end since each level adds a row per probe.

        The finest level is merged while the number of pairs among its boxes is at most the total box count, and the
        coarsest while the number of cells its boxes would then cover is at most that count.
        """
        # Safe to collect: the number of levels is bounded by the exponent range of a double.
        counts = dict(
            boxes.selectExpr(f"{_GRID_LEVEL_SQL} AS level")
            .groupBy("level")
            .count()
            .collect()
        )
        levels = sorted(counts)
        total = sum(counts.values())

        def count_boxes_up_to(max_level: int) -> int:
            return sum(count for level, count in counts.items() if level <= max_level)

        def estimate_cells_above(max_level: int) -> int:
            return sum(
                count * 16 ** (level - max_level)
                for level, count in counts.items()
                if level > max_level
            )

        while len(levels) > 1 and count_boxes_up_to(levels[0]) <= math.isqrt(total):
            levels.pop(0)
        while len(levels) > 1 and estimate_cells_above(levels[-2]) <= total:
            levels.pop()
        return cls(tuple(levels or [0]), capsule)

    def overlapping_pairs(self, boxes: DataFrame) -> DataFrame:
        """Self-join distinct rows on box intersection, once per pair. Right-side columns are prefixed ``other_``."""
        left_cols, right_cols = (
            ", ".join(prefix + name for name in boxes.columns)
            for prefix in ("", "other_")
        )
        indexed = self._with_level(boxes)
        return self._meet(indexed, self.spine, indexed, "other_").filter(
            f"_level < other__level OR ({left_cols}) < ({right_cols})"
        )

    def points_in_boxes(self, points: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join each point (``x``, ``y``) to every box that contains it. Box columns are prefixed ``box_``."""
        point_boxes = points.selectExpr(
            "*",
            *(f"{name[-1]} AS {name}" for name in BBOX_COLUMNS),
            f"{self.levels[0]} AS _level",
        )
        joined = self._meet(
            point_boxes, _POINT_CAPSULE, self._with_level(boxes), "box_"
        )
        return joined.select(
            *points.columns, *(f"box_{name}" for name in boxes.columns)
        )

    def around(self, boxes: DataFrame, query_boxes: DataFrame) -> DataFrame:
        """Return the boxes that share a coarsest-level cell with any of ``query_boxes``, possibly with duplicates."""
        box_cells, query_cells = (
            _explode_grid_cells(side.selectExpr("*", f"{self.levels[-1]} AS _grid"))
            for side in (boxes, query_boxes)
        )
        return box_cells.join(
            query_cells.select("_cell").distinct(), "_cell", "left_semi"
        ).select(*boxes.columns)

    def _with_level(self, boxes: DataFrame) -> DataFrame:
        return boxes.selectExpr(
            "*",
            f"least(greatest({_GRID_LEVEL_SQL}, {self.levels[0]}), {self.levels[-1]}) AS _level",
        )

    def _meet(
        self,
        probe_boxes: DataFrame,
        probe_capsule: BoundingCapsule,
        build_boxes: DataFrame,
        prefix: str,
    ) -> DataFrame:
        probe_side = probe_boxes.selectExpr(
            "*", f"explode(array({', '.join(map(str, self.levels))})) AS _grid"
        )
        sides = _explode_grid_cells(
            probe_side.filter("_grid >= _level")
        ), _explode_grid_cells(build_boxes.selectExpr("*", "_level AS _grid"))
        if (skewed_cells := _find_skewed_cells(sides[1])).rows:
            non_skewed = (
                side.join(skewed_cells.frame, "_cell", "left_anti") for side in sides
            )
            sides = map(
                DataFrame.unionByName,
                non_skewed,
                split_cells_into_bundles(
                    *sides, skewed_cells.frame, probe_capsule, self.spine
                ),
            )
        probe_side, build_side = sides
        # Force a sort-merge join: the planner cannot estimate cells per box and might broadcast the exploded rows.
        build_side = build_side.toDF(
            *(name if name == "_cell" else prefix + name for name in build_side.columns)
        ).hint("merge")
        overlap = " AND ".join(
            f"min_{a} <= {prefix}max_{a} AND {prefix}min_{a} <= max_{a}" for a in "xy"
        )
        return probe_side.join(build_side, "_cell").filter(
            f"(_firsts | {prefix}_firsts) = 3 AND {overlap}"
        )
