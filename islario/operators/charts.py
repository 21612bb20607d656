"""Chart layout operators that compute mark positions and leave rendering to any plotting tool.

Labels are ordered by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from islario.functions.numbers import is_present, nan_to_null
from islario.operators.ordering import number_rows, ordered_category, running_totals
from islario.runtime.scratch import MaterializedTable, materialize


def scale_discrete(df: DataFrame, col: str, out: str) -> DataFrame:
    """Assign each label a zero-based palette index, in ascending label order."""
    return ordered_category(df, col, out, descending=False).withColumn(
        out, F.col(out).cast("int")
    )


def scale_continuous(df: DataFrame, value: str, out: str) -> DataFrame:
    """Min-max scale values to [0, 1] over the whole table; 0.5 if all are equal, and nulls are preserved.

    The ``value`` column is evaluated eagerly for its min and max. Materialize the table first if that is expensive.
    """
    low, high = df.agg(F.min(nan_to_null(value)), F.max(nan_to_null(value))).first()
    scaled = F.lit(0.5) if low == high else (F.col(value) - low) / (high - low)
    return df.withColumn(out, F.when(is_present(value), scaled))


def assign_axis_positions(
    table: DataFrame | MaterializedTable, col: str, out: str
) -> DataFrame:
    """Assign the labels of a categorical axis consecutive positions from 1, in ascending order."""
    return ordered_category(table, col, out, descending=False).withColumn(
        out, F.col(out) + 1
    )


def order_line_points(df: DataFrame, x: str, y: str, series: str) -> DataFrame:
    """Add ``point_idx``, the drawing order of the points in each series: by ``x``, then ``y``."""
    return number_rows(df, [x, y], "point_idx", [series])


def dodge_bars(df: DataFrame, x: str, fill: str, width: float = 0.9) -> DataFrame:
    """Position bars side by side, dividing ``width`` equally among the ``fill`` labels present at each ``x``.

    Adds ``x_pos``, ``slot`` (from 1), ``xmin``, ``xmax`` and the palette index ``fill_slot``. The layout is computed
    on the distinct label pairs; rows missing either label are dropped.
    """
    bars = materialize(df.select(x, fill).dropna().distinct())
    x_window = Window.partitionBy(x)
    bar_width = width / F.count("*").over(x_window)
    layout_df = (
        scale_discrete(assign_axis_positions(bars, x, "x_pos"), fill, "fill_slot")
        .withColumn("slot", F.row_number().over(x_window.orderBy(fill)))
        .withColumn(
            "xmin", F.col("x_pos") - width / 2 + (F.col("slot") - 1) * bar_width
        )
        .withColumn("xmax", F.col("xmin") + bar_width)
    )
    layout_cols = [F.col("x_pos").cast("int"), "slot", "xmin", "xmax", "fill_slot"]
    return df.join(materialize(layout_df).frame, [x, fill]).select(
        *df.columns, *layout_cols
    )


def stack_bars(df: DataFrame, x: str, y: str, fill: str) -> DataFrame:
    """Stack each bar's rows with the last ``fill`` label at the base; negative values stack downwards from zero.

    Adds ``segment_idx`` (from 0), ``y_start`` and ``y_end``.
    """
    height = F.col(y)
    totals = {
        "segment_idx": F.lit(1),
        "_up": F.greatest(height, F.lit(0)),
        "_down": F.least(height, F.lit(0)),
    }
    stacked = running_totals(df, [F.desc(fill), F.asc(y)], totals, [x])
    start = F.when(height < 0, F.col("_down")).otherwise(F.col("_up"))
    return stacked.withColumns({"y_start": start, "y_end": start + height}).drop(
        "_up", "_down"
    )


def stack_extents(df: DataFrame, x: str, y: str) -> DataFrame:
    """Compute the ``bottom`` and ``top`` of each bar of ``stack_bars`` without sorting its rows."""
    bars = df.filter(F.isnotnull(y)).groupBy(x)
    return bars.agg(
        F.sum(F.least(y, F.lit(0))).alias("bottom"),
        F.sum(F.greatest(y, F.lit(0))).alias("top"),
    )


def polygon_paths(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a vertex table into one drawable path per key: ``xs`` and ``ys`` in ``vertex_idx`` order.

    The keys must identify a single outline. Duplicate vertices, such as those produced by a join, are removed.
    """
    path = F.sort_array(F.collect_set(F.struct("vertex_idx", "x", "y")))
    paths = vertices.groupBy(*keys).agg(path.alias("_path"))
    return paths.select(
        *keys, F.col("_path.x").alias("xs"), F.col("_path.y").alias("ys")
    )


def facet_panels(
    df: DataFrame,
    by: str,
    x: str | tuple[str, str],
    y: str | tuple[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per label of ``by``, with its ``panel`` number (from 1), axis ranges and any extra aggregates.

    Each axis is a column name, or a pair of lower and upper bound columns for marks that have an extent.
    """
    ranges = []
    for name, axis in (("x", x), ("y", y)):
        low, high = (axis, axis) if isinstance(axis, str) else axis
        ranges += [F.min(low).alias(f"min_{name}"), F.max(high).alias(f"max_{name}")]
    panels = df.groupBy(by).agg(*ranges, *extra_aggs)
    panel_number = (F.col("panel") + 1).cast("int").alias("panel")
    return number_rows(panels, [by], "panel").select(
        by, panel_number, *panels.columns[1:]
    )
