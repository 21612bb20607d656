"""Build a version history (SCD Type 2) from a log of published values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.operators.windows import OrderedWindow, is_evenly_distributed
from islario.runtime.scratch import materialize


def build_version_history(
    log_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per change of a key's value: ``version`` (from 1), the value, ``valid_from`` and ``valid_to``.

    Timestamp ties are resolved by taking the maximum value. Consecutive duplicates do not create a new version,
    but reverting to an earlier value does. Keys may have any number of log entries.
    """
    is_balanced = is_evenly_distributed(log_df, keys)

    def apply_window(df: DataFrame, **columns: list[str]) -> DataFrame:
        window = OrderedWindow(keys, [time_col], **columns)
        return (
            window.apply(df) if is_balanced else window.apply_in_blocks(materialize(df))
        )

    # Without hot keys, the aggregation and both windows share a single shuffle.
    deduplicated = (
        (log_df.repartition(*keys) if is_balanced else log_df)
        .groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    with_previous = apply_window(
        deduplicated.withColumn("_before", F.col(value_col)), previous=["_before"]
    )
    changes = with_previous.filter(~F.col("_before").eqNullSafe(F.col(value_col)))
    changes = changes.selectExpr(
        *keys, value_col, time_col, "1 AS version", f"{time_col} AS valid_to"
    )
    versions = apply_window(changes, totals=["version"], following=["valid_to"])
    return versions.selectExpr(
        *keys,
        "int(version + 1) AS version",
        value_col,
        f"{time_col} AS valid_from",
        "valid_to",
    )
