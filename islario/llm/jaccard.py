"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, run as a metric-space join.

Unrelated texts share no shingles, so they are all at distance 1 from any pivot and pivots cannot separate them. The
initial regions therefore come from prefix filtering: two sets can match only if they share one of their few rarest
shingles, and each connected component of that relation is a region. The recursive join in ``metric_join`` then
partitions large regions by pivot, while small regions, which are the majority, become leaves immediately. Identical
sets are deduplicated beforehand.

Shingles are compared by a 64-bit hash of their words.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.llm.corpus import ROW_KEY, select_documents_by_key, doc_id_sort_fields
from islario.llm.lookup import (
    BLOCK_BYTES,
    TEXT_COLUMNS,
    TextBlock,
    explode_copies,
    build_keyed_texts,
    with_corpus_counts,
)
from islario.llm.metric_join import TASK_LOAD, MetricJoin
from islario.llm.ragged import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_bounds,
    lower_ascii,
    mix64,
    iter_batch_ranges,
    run_start_mask,
    hash_words,
)
from islario.operators.graph import connected_components
from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize

_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle ``hashes`` of each text, in ascending order."""

    hashes: Ragged


def _hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = word_hashes
    for offset in range(1, size):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[offset:]
    return mix64(hashes)


def shingle_sets(texts: Ragged, size: int) -> ShingleSets:
    """Build each text's set of ``size``-word shingles, lowercasing A-Z. A text with fewer words, if any, is one shingle."""
    sets = []
    for batch_start, batch_end in iter_batch_ranges(texts.bounds, _BATCH_BYTES):
        word_hashes = hash_words(lower_ascii(texts.between(batch_start, batch_end)))
        shingle_hashes = _hash_shingles(word_hashes.values, size)
        for start, num_words in zip(
            word_hashes.bounds.tolist(), word_hashes.lengths.tolist(), strict=False
        ):
            if num_words >= size:
                sorted_hashes = np.sort(
                    shingle_hashes[start : start + num_words - size + 1]
                )
                sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
            else:
                sets.append(
                    _hash_shingles(
                        word_hashes.values[start : start + num_words], num_words
                    )
                )
    return ShingleSets(
        Ragged(
            np.concatenate(sets),
            lengths_to_bounds([len(shingles) for shingles in sets]),
        )
    )


def _compute_sets_and_prefixes(
    block: TextBlock, found: ShingleSets, counts: np.ndarray, threshold: Fraction
) -> list:
    """Compute each text's set size, plus its set and prefix if it has enough shared shingles to reach ``threshold``."""
    sets = found.hashes
    frequencies = Ragged(counts, found.hashes.bounds)
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    shared_counts = np.diff(lengths_to_bounds(counts > 1)[sets.bounds])
    elements = [None] * len(sets)
    prefixes = [None] * len(sets)
    for row in np.flatnonzero((shared_counts >= min_overlap) & (min_overlap > 0)):
        shingles = sets[row]
        row_frequencies = frequencies[row]
        prefix_indices = np.argsort(row_frequencies, kind="stable")[
            : len(shingles) - min_overlap[row] + 1
        ]
        elements[row], prefixes[row] = shingles.tobytes(), shingles[
            prefix_indices[row_frequencies[prefix_indices] > 1]
        ].view(np.int64)
    return [
        *block.rows.columns,
        sets.lengths,
        shared_counts,
        elements,
        pa.array(prefixes, pa.list_(pa.int64())),
    ]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace. A text that is null or has no words has an empty set and matches nothing, not
    even other empty texts. Rows with null or duplicate ids are treated as separate documents. ``task_load`` and
    ``block_bytes`` control task size and do not affect results. Empty input returns no rows.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    task_load: int = TASK_LOAD
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        components_df = explode_copies(self._with_keepers(docs))
        return components_df.selectExpr(
            "doc_id", "n_shingles", "keeper.doc_id AS component_id"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping the document with the smallest id in each component, with all columns."""
        return select_documents_by_key(
            docs,
            self._with_keepers(docs).select("keeper._id", "keeper._hash").distinct(),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching class pairs, with ``class_a`` < ``class_b``, and each row's ``class_id``.

        A class groups identical shingle sets and is identified by its smallest id. The number of pairs is quadratic
        in the size of a near-duplicate cluster.
        """
        nodes_df, edges_df = self._join(docs, spanning=False)
        class_ids_df = nodes_df.groupBy("node").agg(F.min("doc_id").alias("class_id"))
        edges_df = edges_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        class_pairs_df = edges_df.join(class_ids_df.toDF("a", "one"), "a").join(
            class_ids_df.toDF("b", "other"), "b"
        )
        membership_df = explode_copies(
            join_aggregate(nodes_df, class_ids_df, ["node"])
        ).select("doc_id", "class_id")
        return (
            class_pairs_df.selectExpr(
                "least(one, other) AS class_a", "greatest(one, other) AS class_b"
            ),
            membership_df,
        )

    def _join(self, docs: DataFrame, spanning: bool) -> tuple[DataFrame, DataFrame]:
        """Return the texts, each with the ``node`` id of its shingle set, and the edges between nodes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        shingled_df = with_corpus_counts(
            build_keyed_texts(docs),
            partial(shingle_sets, size=self.shingle_words),
            partial(_compute_sets_and_prefixes, threshold=threshold),
            f"{TEXT_COLUMNS}, n_shingles long, shared long, elements binary, prefix array<long>",
            self.block_bytes,
        )
        # Materialise the generated node ids before using them, so that a task retry cannot change them.
        id_cols = {
            "node": F.monotonically_increasing_id(),
            "digest": F.unhex(F.sha2("elements", 256)),
        }
        texts_df = materialize(shingled_df.withColumns(id_cols)).frame
        candidates_df = texts_df.filter("digest IS NOT NULL")
        classes_df = materialize(
            candidates_df.groupBy("digest").agg(F.min("node").alias("node"))
        ).frame
        distinct_sets_df = candidates_df.join(classes_df, "node", "left_semi")

        # Connect the nodes that share a prefix shingle as a star graph, which needs only one edge per node.
        postings_df = distinct_sets_df.select(
            "node", F.explode("prefix").alias("shingle")
        )
        star_centers_df = postings_df.groupBy("shingle").agg(
            F.min("node").alias("centre"), F.count("*").alias("holders")
        )
        star_edges_df = join_aggregate(
            postings_df, star_centers_df.filter("holders > 1"), ["shingle"]
        ).select("node", "centre")
        regions_df = connected_components(star_edges_df).toDF("node", "region")
        edges_df = MetricJoin(threshold, spanning, self.task_load).links(
            candidates_df.join(regions_df, "node")
        )

        output_cols = ["doc_id", *ROW_KEY, "copies", "n_shingles", "node"]
        candidate_nodes_df = (
            candidates_df.drop("node").join(classes_df, "digest").select(*output_cols)
        )
        return (
            candidate_nodes_df.unionByName(
                texts_df.filter("digest IS NULL").select(*output_cols)
            ),
            edges_df,
        )

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        nodes_df, edges_df = self._join(docs, spanning=True)
        labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
        labelled_df = materialize(
            labelled_df.withColumn("label", F.coalesce("label", "node"))
        ).frame
        representatives_df = labelled_df.groupBy("label").agg(
            F.min(F.struct(*doc_id_sort_fields(), *ROW_KEY)).alias("keeper")
        )
        return join_aggregate(labelled_df, representatives_df, ["label"])
