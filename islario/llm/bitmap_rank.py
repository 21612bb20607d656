"""Rank ids within each group using compressed bitmaps instead of sorting rows.

Each group's ids are the set bits of a bitmap, split into *containers* of 64 64-bit words. Empty words and containers
are omitted: a container stores a ``mask`` of its non-empty words, those ``words``, and a ``directory`` of cumulative
bit counts before each word. Dense ids cost about two bits each, and sparse ids a few words. A rank is the number of
set bits before the container, plus a directory entry, plus one popcount.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.operators.joins import join_aggregate
from islario.operators.ordering import number_rows, running_totals
from islario.runtime.scratch import MaterializedTable, materialize

_CUMULATIVE_BIT_COUNTS_SQL = """
    aggregate(words, array(0L),
        (sums, word) -> array_append(sums, element_at(sums, -1) + bit_count(word.bits) + word.surplus))"""


def _bitmap_or_sql(position_col: str) -> str:
    """Build a SQL aggregate that sets the bit indexed by the low six bits of each ``position_col`` value."""
    return f"bit_or(shiftleft(1L, int({position_col} & 63)))"


def _count_bits_below(word_col: str, position_col: str) -> Column:
    """Count the set bits of ``word_col`` below the bit indexed by the low six bits of ``position_col``."""
    return F.expr(f"bit_count({word_col} & ~shiftleft(-1L, int({position_col} & 63)))")


def _build_bitmap_index(ids_df: DataFrame) -> MaterializedTable:
    """Build one row per ``_owner`` and ``_container``, with the group's count of ids ``before`` that container.

    Each task builds partial words from its own rows, and these are merged with bitwise OR. A word's ``surplus`` counts
    duplicate rows, whose bit was already set by another row.
    """
    bits_sql = _bitmap_or_sql("_id")
    mask_sql = _bitmap_or_sql("_word")
    words_df = ids_df.groupBy("_owner", "_container", "_word").agg(
        F.expr(f"{bits_sql} AS bits"),
        F.expr(f"count(1) - bit_count({bits_sql}) AS surplus"),
    )
    containers_df = words_df.groupBy("_owner", "_container").agg(
        F.expr(f"{mask_sql} AS mask"),
        F.expr("sort_array(collect_list((_word, bits, surplus))) AS words"),
    )
    directory_df = containers_df.withColumn(
        "directory", F.expr(_CUMULATIVE_BIT_COUNTS_SQL)
    )
    index_df = running_totals(
        directory_df,
        ["_container"],
        {"before": F.element_at("directory", -1)},
        ["_owner"],
    )
    return materialize(
        index_df, repeats=F.expr("bool_or(array_max(words.surplus) > 0)")
    )


def with_id_ranks(
    df: DataFrame,
    group_col: str,
    key_col: str,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: each row's zero-based rank within ``group_col``, by ascending integer ``key_col``.

    Null group values form their own group, and null keys rank first. A bitmap cannot distinguish duplicate keys, so
    only rows in words with duplicates are sorted, by key and then by the ``ties`` columns. ``df`` is scanned more
    than once and should be materialised.
    """
    ids_df = df.select(
        F.struct("*").alias("row"),
        F.struct(group_col).alias("_owner"),
        F.coalesce(F.col(key_col).cast("long"), F.lit(-(2**63))).alias("_id"),
    ).withColumns(
        {"_word": F.shiftright("_id", 6), "_container": F.shiftright("_id", 12)}
    )
    index = _build_bitmap_index(ids_df)
    joined_df = join_aggregate(ids_df, index.frame, ["_owner", "_container"])
    joined_df = joined_df.withColumn(
        "at", _count_bits_below("mask", "_word")
    ).selectExpr(
        *ids_df.columns,
        "before + directory[at] AS before",
        "words[at].bits AS bits",
        "words[at].surplus AS surplus",
    )
    ranked_df = joined_df.filter("surplus = 0").withColumn(
        "within", _count_bits_below("bits", "_id")
    )
    if index.metrics["repeats"]:
        sort_cols = [F.col("row")[name] for name in (key_col, *ties)]
        ranked_df = ranked_df.unionByName(
            number_rows(
                joined_df.filter("surplus > 0"),
                sort_cols,
                "within",
                ["_owner", "_word"],
            )
        )
    return ranked_df.select("row.*", F.expr("before + within").alias(output_col))
