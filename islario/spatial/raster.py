"""Scanline rasterisation, with cost proportional to the number of edges and filled cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from islario.runtime.session import get_max_parallelism
from islario.spatial.shapes import (
    directed_edges,
    explode_rings,
    normalize_edge_direction,
    with_polygons,
)

_CHUNK_SIZE = 4096


def _explode_range(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Explode the range ``[start, end)`` into one row per integer, in chunks to limit array size."""
    chunks = df.filter(f"{start} < {end}").selectExpr(
        "*", f"explode(sequence({start}, {end} - 1, {_CHUNK_SIZE})) AS _from"
    )
    return chunks.selectExpr(
        *df.columns,
        f"explode(sequence(_from, least(_from + {_CHUNK_SIZE}, {end}) - 1)) AS {output_col}",
    )


def rasterize(
    features: DataFrame, cells_per_unit: float, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per grid cell whose centre is inside a polygon's exterior ring, using the even-odd rule.

    Each row has ``cell_x`` and ``cell_y``, plus the ``feature_id`` and ``keep_cols`` of the topmost covering feature.
    """

    def next_cell_index_sql(ordinate: str) -> str:
        return f"ceil(({ordinate}) * {cells_per_unit}D - 0.5D)"

    exteriors = explode_rings(
        with_polygons(features.select("feature_id", *keep_cols, "geometry"))
    ).filter("ring_idx = 0")
    edges = normalize_edge_direction(directed_edges(exteriors))
    crossings = _explode_range(
        edges,
        next_cell_index_sql("least(y1, y2)"),
        next_cell_index_sql("greatest(y1, y2)"),
        "cell_y",
    )
    fraction_sql = f"least(greatest(((cell_y + 0.5D) / {cells_per_unit}D - y1) / nullif(y2 - y1, 0), 0), 1)"
    scanline_key = ["feature_id", "polygon_idx", "cell_y"]
    crossings = crossings.selectExpr(
        *scanline_key,
        *keep_cols,
        f"{next_cell_index_sql(f'x1 + (x2 - x1) * {fraction_sql}')} AS _enter",
    )

    # A few crossings can expand into many cells, so fix the partition count instead of deriving it from data size.
    crossings = crossings.repartition(
        get_max_parallelism(features.sparkSession), *scanline_key
    )
    scanline_window = Window.partitionBy(*scanline_key).orderBy("_enter")
    spans = crossings.withColumns(
        {
            "_leave": F.lead("_enter").over(scanline_window),
            "_inside": F.row_number().over(scanline_window) % 2 == 1,
        }
    )
    cells = _explode_range(
        spans.filter("_inside"), "_enter", "_leave", "cell_x"
    ).groupBy("cell_x", "cell_y")
    topmost_values = [F.max_by(name, "feature_id").alias(name) for name in keep_cols]
    return cells.agg(F.max("feature_id").alias("feature_id"), *topmost_values)
