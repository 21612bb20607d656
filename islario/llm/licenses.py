"""License detection by diagonal voting, using only native Spark expressions.

Every n-gram of ``k`` words in a document is hashed and joined to the matching template n-grams. Each hit votes for its
*diagonal*: its position in the document minus its position in the template. A verbatim match puts all its votes on one
diagonal, while inserted or deleted words shift the remaining votes to a nearby one. Neighbouring diagonals are
therefore merged, and the span they cover is verified against the template by edit distance.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from islario.llm.corpus import ROW_KEY, row_key, text_or_empty
from islario.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCH_KEY = [*ROW_KEY, "doc_id", "template"]


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _ngram_hash(width: int) -> Column:
    return F.xxhash64(
        F.lit(width), *(F.get("words", F.col("at") + i) for i in range(width))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    rows = [
        {"template": i, "base": template in BASE_PHRASES, **template._asdict()}
        for i, template in enumerate(templates)
    ]
    templates_df = create_local_df(
        spark,
        rows,
        "template int, base boolean, label string, text string, exact boolean",
    )
    size_columns = {
        "n_words": F.size("words"),
        "width": F.least(F.size("words"), F.lit(k)),
    }
    return (
        templates_df.withColumn("words", tokenize_words(F.col("text")))
        .withColumns(size_columns)
        .filter("n_words > 0")
    )


def _collect_diagonal_votes(
    docs: DataFrame, templates_df: DataFrame, k: int, margin: int
) -> DataFrame:
    """Collect the matching template ``offsets`` and the surrounding document words for each diagonal.

    Carrying this context avoids shuffling full texts for verification. The document's word count, ``text_words``, is
    carried too, so every document gets at least one row, with a null template if nothing matched.
    """
    widths = [
        row.width for row in templates_df.select("width").distinct().collect()
    ] or [k]
    template_hash = F.coalesce(
        *(F.when(F.col("width") == width, _ngram_hash(width)) for width in widths)
    )
    positions = templates_df.withColumn(
        "at", F.expr("explode(sequence(0, n_words - width))")
    )
    template_ngrams = positions.select(
        "template", "n_words", F.col("at").alias("offset"), template_hash.alias("gram")
    )

    tokenized = docs.select(
        "doc_id", *row_key(), tokenize_words(text_or_empty()).alias("words")
    )
    # Use posexplode_outer so the optimiser doesn't repeat the tokenisation in a filter for empty arrays.
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("at", "word"))
    doc_ngrams = exploded.withColumn(
        "gram", F.explode(F.array(*map(_ngram_hash, widths)))
    )
    hits = doc_ngrams.join(F.broadcast(template_ngrams), "gram", "left").filter(
        "template IS NOT NULL OR zeroifnull(at) = 0"
    )
    hits = hits.withColumns(
        {"diagonal": F.expr("at - offset"), "text_words": F.size("words")}
    )
    context_words = F.slice(
        "words",
        F.greatest(F.col("diagonal") - margin, F.lit(0)) + 1,
        F.col("n_words") + 2 * margin,
    )
    hits_with_context = hits.withColumn("context", F.concat_ws(" ", context_words))
    by_diagonal = hits_with_context.groupBy(
        *_MATCH_KEY, "text_words", "diagonal", "context"
    )
    return by_diagonal.agg(F.collect_set("offset").alias("offsets"))


def _merge_diagonals(
    votes: DataFrame, templates_df: DataFrame, max_drift: int
) -> DataFrame:
    # Back-to-back matches of a template have diagonals a full template length apart; cap the gap so they aren't merged.
    max_gaps = templates_df.selectExpr(
        "template", f"IF(exact, 0, least({max_drift}, n_words DIV 2)) AS reach"
    )
    window = Window.partitionBy(*_MATCH_KEY).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("reach")
    flagged = votes.join(F.broadcast(max_gaps), "template").withColumn(
        "apart", is_new_band
    )
    banded = flagged.withColumn("band", F.count_if("apart").over(window))
    return banded.groupBy(*_MATCH_KEY, "band").agg(
        F.expr("size(array_distinct(flatten(collect_list(offsets)))) AS votes"),
        F.expr("min(diagonal + array_min(offsets)) AS first_hit"),
        F.expr("max(diagonal + array_max(offsets)) AS last_hit"),
        F.expr("max(struct(size(offsets), diagonal, context)) AS best"),
    )


def _find_verified_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    k: int,
    max_drift: int,
    min_votes: float,
    min_similarity: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified spans and each document's word count, ``n_words``."""
    margin = 2 * max_drift
    templates_df = _build_template_table(docs.sparkSession, templates, k)
    votes = materialize(_collect_diagonal_votes(docs, templates_df, k, margin)).frame
    bands = _merge_diagonals(votes, templates_df, max_drift).join(
        F.broadcast(templates_df), "template"
    )
    candidates = bands.filter(
        f"votes >= IF(exact, 1, {min_votes}) * (n_words - width + 1)"
    )
    context_start = f"greatest(best.diagonal - {margin}, 0)"
    with_start = candidates.withColumn(
        "start", F.expr(f"greatest(first_hit, {context_start})").cast("long")
    )
    span_expr = f"slice(split(best.context, ' '), int(start - {context_start} + 1), int(last_hit + width - start))"
    span_text = F.concat_ws(" ", "span")
    template_text = F.concat_ws(" ", "words")
    similarity = 1 - F.levenshtein(span_text, template_text) / F.greatest(
        F.length(span_text), F.length(template_text)
    )
    scored = with_start.withColumn("span", F.expr(span_expr)).withColumn(
        "similarity", similarity
    )
    spans = scored.filter(f"similarity >= IF(exact, 1, {min_similarity})").selectExpr(
        *ROW_KEY,
        "doc_id",
        "label",
        "base",
        "start",
        "size(span) AS n_words",
        "similarity",
    )
    return spans, votes.groupBy(*ROW_KEY).agg(F.max("text_words").alias("n_words"))


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
    min_votes: float = 0.4,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``base``, ``start``, ``n_words`` and ``similarity`` for each template match.

    Word positions are zero-based. A template shorter than ``k`` words is a single n-gram. A non-exact template matches
    if diagonals at most ``max_drift`` apart cover at least the fraction ``min_votes`` of its n-grams, and the span's
    similarity (1 minus the normalised edit distance) is at least ``min_similarity``. Null and empty texts have no
    spans, and the spans of duplicate rows are returned once. Templates are broadcast, and no group is larger than one
    document's hits.
    """
    return _find_verified_spans(
        docs, templates, k, max_drift, min_votes, min_similarity
    )[0].drop(*ROW_KEY)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
    min_votes: float = 0.4,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Aggregate ``find_license_spans`` for every input row, including duplicates and rows with a null id or text.

    ``n_words`` is the document's word count. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    base phrase matches, ``labels`` lists all matched labels and ``score`` is the highest similarity. Rows without a
    match have null positions, empty label lists and a score of 0. Empty input produces no rows.
    """
    spans, word_counts = _find_verified_spans(
        docs, templates, k, max_drift, min_votes, min_similarity
    )
    summary = spans.groupBy(*ROW_KEY).agg(
        F.expr("count_if(base) AS n_base"),
        F.expr("min(start) FILTER (WHERE base) AS first_word"),
        F.expr("max(start) FILTER (WHERE base) AS last_word"),
        F.expr("collect_set(label) FILTER (WHERE base) AS base_labels"),
        F.expr("collect_set(label) AS labels"),
        F.expr("max(similarity) AS score"),
    )
    return join_aggregate(
        docs.select("doc_id", *row_key()),
        word_counts.join(summary, ROW_KEY, "left"),
        ROW_KEY,
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "zeroifnull(n_base) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "zeroifnull(score) AS score",
    )
