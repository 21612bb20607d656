"""Fuzzy matching of misspelt names to reference names, using an equi-join instead of an all-pairs comparison.

Two edits leave one of a reference name's three segments intact and nearly in place (Li, Deng, Wang and Feng,
"Pass-Join", 2011), so the segments serve as blocking keys. With that segment removed, the remainders of both names
are still within two edits, so oversized blocks are split recursively on the segments of the remainder.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.functions.text import normalize_place_name
from islario.runtime.scratch import materialize

MAX_EDITS = 2

# A block is split again while it has more than this many names on both sides of the join.
_MAX_BLOCK_SIZE = 16


def _refine_blocking_keys(names: DataFrame) -> DataFrame:
    """Move each segment of ``rest`` into ``key``. Segments are thirds of a reference remainder of length ``size``."""
    # The middle segment of a query name may be shifted by one character.
    offsets = "posexplode(array(0, third - 1, third, third + 1, length(rest) - third)) AS (choice, at)"
    segments = names.withColumn("third", F.expr("int(size DIV 3)")).selectExpr(
        "*", offsets
    )
    segments = segments.filter(
        "at BETWEEN 0 AND length(rest) - third AND (sought OR choice % 2 = 0)"
    )
    return segments.selectExpr(
        "text",
        "sought",
        "xxhash64(key, size, (choice + 2) DIV 3, substring(rest, at + 1, third)) AS key",
        "concat(left(rest, at), substring(rest, at + third + 1)) AS rest",
        "size - third AS size",
    )


def candidate_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return a superset of the (query ``text``, reference ``known``) pairs within two edits; may contain duplicates."""
    sizes = f"explode(sequence(greatest(length(text) - {MAX_EDITS}, 0), length(text) + {MAX_EDITS})) AS size"
    names = query_df.selectExpr("text", "true AS sought", sizes).union(
        reference_df.selectExpr("text", "false", "length(text)")
    )
    names = names.selectExpr("*", "0L AS key", "text AS rest")
    pairs = []
    while True:
        keyed_df = materialize(_refine_blocking_keys(names)).frame
        min_side_count = F.expr(
            "least(count_if(sought), count_if(NOT sought)) AS fewer"
        )
        hot_keys = materialize(
            keyed_df.filter("size >= 3")
            .groupBy("key")
            .agg(min_side_count)
            .filter(f"fewer > {_MAX_BLOCK_SIZE}")
        )
        final_blocks = keyed_df.join(hot_keys.frame, "key", "left_anti")
        reference_keys = final_blocks.filter("NOT sought").selectExpr(
            "key", "text AS known"
        )
        pairs.append(
            final_blocks.filter("sought")
            .join(reference_keys, "key")
            .select("text", "known")
        )
        if not hot_keys.rows:
            return reduce(DataFrame.union, pairs)
        names = keyed_df.join(hot_keys.frame, "key", "left_semi").distinct()


def fuzzy_match_names(
    names: DataFrame, name_col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Add each row's nearest reference name and its edit ``distance``, or nulls if none is within two edits.

    Names are compared after ``normalize_place_name``, and ties go to the first name by code point. The search is exact.
    """
    normalized_df = names.withColumn("_text", normalize_place_name(name_col))
    lookup_df = reference_df.groupBy(
        normalize_place_name(reference_col).alias("_known")
    ).agg(F.min(reference_col).alias(reference_col))
    candidates = candidate_pairs(
        normalized_df.select("_text").distinct().toDF("text"),
        lookup_df.select("_known").toDF("text"),
    )
    distance = F.levenshtein("_text", "_known", MAX_EDITS)
    matches = (
        candidates.distinct()
        .toDF("_text", "_known")
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )
    best_matches = (
        matches.join(lookup_df, "_known")
        .groupBy("_text")
        .agg(F.min(F.struct("distance", reference_col)).alias("_best"))
    )
    return normalized_df.join(best_matches, "_text", "left").select(
        *names.columns, f"_best.{reference_col}", "_best.distance"
    )
