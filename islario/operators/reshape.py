"""Column renames, unions and diffs of whole DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.functions.numbers import sum_or_zero
from islario.operators.grouping import aggregate_by_key


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two names can be swapped. Columns missing from ``df`` are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets of rows, using a single shuffle.

    Returns one row: ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed``.
    """
    combined = before.withColumn("_after", F.lit(0)).unionByName(
        after.withColumn("_after", F.lit(1))
    )
    count_exprs = F.expr("sum(1 - _after) AS _old"), F.expr("sum(_after) AS _new")
    hashable_cols = [name for name, dtype in before.dtypes if "map<" not in dtype]
    row_counts = aggregate_by_key(
        combined,
        hashable_cols,
        lambda df: df.groupBy(*before.columns).agg(*count_exprs),
    )
    return row_counts.agg(
        sum_or_zero("_old").alias("rows_before"),
        sum_or_zero("_new").alias("rows_after"),
        sum_or_zero(F.expr("greatest(_new - _old, 0)")).alias("rows_added"),
        sum_or_zero(F.expr("greatest(_old - _new, 0)")).alias("rows_removed"),
    )
