"""Iterative proportional fitting (raking) of a two-way table with a large number of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.operators.aggregates import with_group_total
from islario.runtime.scratch import materialize

# Up to this many columns, the scaling factors are inlined in the query plan as literals.
MAX_INLINE_COLUMNS = 64


def _scale_to_target(
    cells: DataFrame, key: str, target_col: str, out: str, small_groups: bool = False
) -> DataFrame:
    with_totals = with_group_total(cells, [key], out, "_sum", small_groups)
    return with_totals.withColumn(
        out, F.col(out) * F.col(target_col) / F.col("_sum")
    ).drop("_sum")


def _column_factors(
    pivoted: DataFrame, column_targets: list[float], passes: int
) -> tuple[list[float], list[float]]:
    """Return the cumulative column scaling factors before and after the last pass.

    Row factors are derived from the column factors, so each pass is a single aggregation with no shuffle of the rows.
    """
    previous_factors = factors = [1.0] * len(column_targets)
    for _ in range(passes):
        row_sum = " + ".join(
            f"_base_{index} * {factor!r}D" for index, factor in enumerate(factors)
        )
        scaled = pivoted.selectExpr("*", f"_row_target / ({row_sum}) AS _factor")
        [column_sums] = scaled.selectExpr(
            *(f"sum(_base_{index} * _factor)" for index in range(len(column_targets)))
        ).collect()
        previous_factors, factors = factors, [
            target / total
            for target, total in zip(column_targets, column_sums, strict=True)
        ]
    return previous_factors, factors


def _rake_inline(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    base_col: str,
    target_col: str,
    out: str,
    passes: int,
    column_targets: dict,
) -> DataFrame:
    base_sums = [
        F.sum(F.when(F.col(column_key) == label, F.col(base_col)).otherwise(0.0)).alias(
            f"_base_{index}"
        )
        for index, label in enumerate(column_targets)
    ]
    pivoted = (
        cells.groupBy(row_key)
        .agg(F.sum(target_col).alias("_row_target"), *base_sums)
        .drop(row_key)
        .persist()
    )
    try:
        previous_factors, final_factors = _column_factors(
            pivoted, list(column_targets.values()), passes
        )
    finally:
        pivoted.unpersist()

    def lookup_factor(factors: list[float]) -> Column:
        return F.map_from_arrays(F.lit(list(column_targets)), F.lit(factors))[
            F.col(column_key)
        ]

    cells = with_group_total(
        cells, [row_key], target_col, "_row_target", small_groups=True
    )
    cells = cells.withColumn(out, F.col(base_col) * lookup_factor(previous_factors))
    cells = _scale_to_target(cells, row_key, "_row_target", out, small_groups=True)
    return cells.withColumn(
        out, F.col(out) * lookup_factor(final_factors) / lookup_factor(previous_factors)
    )


def _rake_by_joins(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    base_col: str,
    target_col: str,
    out: str,
    passes: int,
) -> DataFrame:
    cells = with_group_total(
        with_group_total(cells, [row_key], target_col, "_row_target"),
        [column_key],
        target_col,
        "_column_target",
    )
    cells = cells.withColumn(out, F.col(base_col).cast("double"))
    checkpoint = None
    for _ in range(passes):
        previous_checkpoint = checkpoint
        checkpoint = materialize(cells)
        if previous_checkpoint:
            previous_checkpoint.release()
        cells = _scale_to_target(checkpoint.frame, row_key, "_row_target", out)
        cells = _scale_to_target(cells, column_key, "_column_target", out)
    return cells


def rake(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    base_col: str,
    target_col: str,
    out: str,
    passes: int,
) -> DataFrame:
    """Scale ``base_col`` to match the row and column totals of ``target_col`` while preserving its odds ratios.

    ``cells`` must be unique on ``row_key`` and ``column_key``, with positive base and target values. Each of the
    ``passes`` scales the rows to their targets and then the columns, so the final column totals are exact.
    """
    cells = materialize(cells).frame
    column_targets = dict(
        sorted(
            cells.groupBy(column_key)
            .agg(F.sum(target_col))
            .take(MAX_INLINE_COLUMNS + 1)
        )
    )
    if not (column_targets and passes):
        return cells.withColumn(out, F.col(base_col).cast("double"))
    if len(column_targets) <= MAX_INLINE_COLUMNS:
        fitted = _rake_inline(
            cells,
            row_key,
            column_key,
            base_col,
            target_col,
            out,
            passes,
            column_targets,
        )
    else:
        fitted = _rake_by_joins(
            cells, row_key, column_key, base_col, target_col, out, passes
        )
    return fitted.select(*cells.columns, out)
