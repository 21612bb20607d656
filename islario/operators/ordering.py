"""Row numbering, ranking and running totals over groups of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName
from islario.operators.windows import OrderedWindow, is_evenly_distributed
from islario.runtime.scratch import MaterializedTable, materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry of ``totals`` with its sum over the group's preceding rows (0 for the first row).

    Ties on ``order_by`` are broken arbitrarily. ``df`` is materialized eagerly, once, and a standard window is
    used only if its groups turn out to be small.
    """
    window = OrderedWindow(partition_by, order_by, totals=list(totals))
    materialized = materialize(df.withColumns(dict(totals)))
    if materialized.fits_one_task:
        return (
            replace(window, partition_by=["_block", *partition_by])
            .apply(materialized.as_one_block())
            .drop("_block")
        )
    if partition_by and is_evenly_distributed(materialized.frame, partition_by):
        return window.apply(materialized.frame)
    return window.apply_in_blocks(materialized)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    out: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group."""
    return running_totals(df, order_by, {out: F.lit(1)}, partition_by)


def sequential_id(
    df: DataFrame, order_by: Sequence[ColumnOrName], out: str
) -> DataFrame:
    """Assign sequential string IDs (``'0'``, ``'1'``, ...) in the given order."""
    return number_rows(df, order_by, out).withColumn(out, F.col(out).cast("string"))


def _with_file_positions(scan: DataFrame) -> DataFrame:
    metadata = scan.metadataColumn("_metadata")
    return scan.select(
        F.struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )


def number_rows_in_file_order(table: DataFrame, out: str) -> DataFrame:
    """Add zero-based row numbers in write order, which a multi-file scan does not preserve.

    Only the per-file row counts are sorted, unless a filter has left gaps in the row indices. A table that is not
    a Parquet scan is first materialized as is.
    """
    table = table.drop(out)
    try:
        with_positions = _with_file_positions(table)
    except AnalysisException:
        with_positions = _with_file_positions(materialize(table).frame)
    # Part numbers in file names are only padded to five digits, so longer names must sort last.
    file_order = [F.length("file"), "file"]
    file_counts = with_positions.groupBy("file").agg(
        F.count("*").alias("rows"), F.max("index").alias("last")
    )
    file_stats = materialize(file_counts, gaps=F.expr("bool_or(last >= rows)"))
    if file_stats.metrics["gaps"]:
        return number_rows(with_positions, [*file_order, "index"], "number").select(
            "row.*", F.col("number").alias(out)
        )
    offsets = running_totals(file_stats.frame, file_order, {"before": F.col("rows")})
    return with_positions.join(offsets, "file").select(
        "row.*", F.expr("before + index").alias(out)
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct non-null values of ``col``."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct()


def sort_labels(df: DataFrame, col: str, descending: bool = True) -> DataFrame:
    """Sort by code point, in which ``'Z'`` precedes ``'a'`` and ``'Tinajo'`` precedes ``'Tías'``."""
    return df.orderBy(F.desc(col) if descending else F.asc(col))


def ordered_category(
    table: DataFrame | MaterializedTable, col: str, out: str, descending: bool = True
) -> DataFrame:
    """Add the zero-based dense rank of each row's label, or null if the label is null.

    Only the distinct labels are sorted, and the table is scanned a second time to join their ranks. Materialize it
    first if it is expensive to compute; a materialized table that fits in one task is ranked directly.
    """
    sort_order = F.desc_nulls_last(col) if descending else F.asc_nulls_last(col)
    df = table.frame if isinstance(table, MaterializedTable) else table
    if isinstance(table, MaterializedTable) and table.fits_one_task:
        rank = (
            F.dense_rank()
            .over(Window.partitionBy("_block").orderBy(sort_order))
            .cast("long")
            - 1
        )
        return table.as_one_block().select(
            *df.columns, F.when(F.isnotnull(col), rank).alias(out)
        )
    return df.join(
        number_rows(distinct_values(df, col), [sort_order], out), col, "left"
    ).select(*df.columns, out)
