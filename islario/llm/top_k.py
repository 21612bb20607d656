"""Exact score-at-a-time top-k inner-product search on an impact-ordered index (based on Anh and Moffat, 2006).

Each dimension's postings are sorted by magnitude and split into segments of equal quantised impact. A query processes
the segments of all dimensions in descending order of impact and adds them to score accumulators. The remaining
segments give an upper bound on how much any score can still increase. The query terminates early once that bound
excludes all but a few rows from the top k, and those candidates are rescored exactly.

Each row is shuffled once, to its shard. Each shard is indexed once, and the queries stream through it in batches.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from islario.llm.corpus import map_sorted_groups
from islario.llm.ragged import Ragged, run_bounds
from islario.runtime.scratch import materialize

_IMPACT_LEVELS = 64
# Each shard adds a fixed cost per query, so shards are added for idle cores only if they get about this many rows.
_MIN_SHARD_ROWS = 4096
# Early termination is checked after these fractions of the postings. It applies once at most
# 1 / _RESCORE_DIVISOR of the rows remain candidates.
_EARLY_STOP_CHECKPOINTS = (0.5, 0.625, 0.75, 0.875, 1.0)
_RESCORE_DIVISOR = 8
# Rows with a larger component are indexed separately, so they don't force arbitrary-precision scoring on other rows.
_MAX_TYPICAL_MAGNITUDE = 2.0**24
# ``excess`` flags overflow: -1, 0 or 1 for a score below, within or above the int64 range.
_SEARCH_RESULT_SCHEMA = "query_id long, key long, vec_id long, excess long, score long"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null embedding, or a null or non-finite component, are dropped. Values saturate at the int64 limits.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_df = embeddings.select("vec_id", "embedding").filter(is_finite)
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


class ImpactIndex:
    """Impact-ordered postings for one shard, built from an integer matrix. Ties are broken by row order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        num_rows, num_dims = vectors.shape
        self.rows = np.ascontiguousarray(
            np.argsort(-np.abs(vectors.T), axis=1, kind="stable")
        )
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1)
        self.magnitudes = np.pad(np.abs(self.values), ((0, 0), (0, 1)))

        step = self.magnitudes.max(initial=0) // _IMPACT_LEVELS + 1
        levels = -(-self.magnitudes[:, :num_rows] // step).ravel()
        bounds = run_bounds(
            levels + np.repeat(np.arange(num_dims), num_rows) * (_IMPACT_LEVELS + 1)
        )
        self.segment_dims = bounds[:-1] // num_rows
        self.segment_levels = levels[bounds[:-1]]
        self.segment_sizes = np.diff(bounds)
        self.peaks = np.maximum(
            vectors.max(axis=0).astype(float), -vectors.min(axis=0).astype(float)
        )
        self.postings_read = 0

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return sorted candidate row indices that are guaranteed to include the query's top ``k``."""
        num_rows, num_dims = self.vectors.shape
        weights = np.abs(query)
        impacts = weights[self.segment_dims] * self.segment_levels
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        if num_rows <= k or not len(order):
            return np.arange(min(num_rows, k))
        dims = self.segment_dims[order]
        sizes = self.segment_sizes[order]
        cumulative_sizes = np.cumsum(sizes)

        accumulators = np.zeros(num_rows, np.int64)
        cursors = np.zeros(num_dims, np.int64)
        for end in (
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[-1] * np.array(_EARLY_STOP_CHECKPOINTS),
            )
            + 1
        ):
            # Within each dimension, the segments between two checkpoints are contiguous.
            next_cursors = np.bincount(dims[:end], sizes[:end], num_dims).astype(
                np.int64
            )
            for dim in np.flatnonzero(next_cursors > cursors):
                unread = slice(cursors[dim], next_cursors[dim])
                np.add.at(
                    accumulators,
                    self.rows[dim, unread],
                    self.values[dim, unread] * query[dim],
                )
            cursors = next_cursors
            max_remaining_gain = weights @ self.magnitudes[np.arange(num_dims), cursors]
            score_threshold = (
                self.vectors[np.argpartition(accumulators, -k)[-k:]] @ query
            ).min()
            candidates = np.flatnonzero(
                accumulators + max_remaining_gain >= score_threshold
            )
            if len(candidates) <= max(k, num_rows // _RESCORE_DIVISOR):
                break
        self.postings_read += int(cursors.sum())
        return candidates

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and their exact scores, highest first.

        If any score could overflow int64, all rows are scored with arbitrary-precision integers.
        """
        if np.abs(query.astype(float)) @ self.peaks < 2.0**62:
            candidates = self.possible_members(query, k)
        else:
            candidates = np.arange(len(self.vectors))
            query = query.astype(object)
        scores = self.vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_indices], scores[top_indices]


def _to_matrix(vectors: Ragged) -> np.ndarray:
    width = vectors.lengths.max()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrix


class _IndexedShard:
    """A shard with one index per bucket of vector length and magnitude, so outliers don't slow down other rows."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        vectors = Ragged.from_lists(rows["vector"])
        is_outlier = np.zeros(len(ids), bool)
        is_outlier[
            vectors.owners()[
                np.abs(vectors.values.astype(np.float32)) > _MAX_TYPICAL_MAGNITUDE
            ]
        ] = True
        bucket_ids = 2 * np.frexp(vectors.lengths)[1] + is_outlier
        buckets = [
            np.flatnonzero(bucket_ids == bucket_id)
            for bucket_id in np.unique(bucket_ids)
        ]
        self.indexes = [
            (ids[bucket], ImpactIndex(_to_matrix(vectors.take_many(bucket))))
            for bucket in buckets
        ]

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the id, overflow flag and score of each index's top ``k`` rows, excluding rows with the query's id."""
        for ids, index in self.indexes:
            resized_query = np.zeros(index.vectors.shape[1], np.int64)
            resized_query[: len(query)] = query[: len(resized_query)]
            rows, scores = index.search(
                resized_query,
                k + ids.searchsorted(query_id, "right") - ids.searchsorted(query_id),
            )
            neighbours = np.flatnonzero(ids[rows] != query_id)[:k]
            for vec_id, score in zip(
                ids[rows[neighbours]], scores[neighbours].tolist(), strict=True
            ):
                overflow = (score >= 2**63) - (score < -(2**63))
                yield vec_id, overflow, 0 if overflow else score


def _search_shard(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[np.ndarray]:
    shard = None
    for is_query, group in groupby(batches, lambda batch: batch["is_query"][0].as_py()):
        if not is_query:
            shard = _IndexedShard(pa.Table.from_batches(group))
        elif shard:
            for query_batch in group:
                ids, keys = (
                    query_batch["vec_id"].to_numpy(),
                    query_batch["key"].to_numpy(),
                )
                queries = Ragged.from_lists(query_batch["vector"])
                hits = [
                    (qid, keys[i], *hit)
                    for i, qid in enumerate(ids)
                    for hit in shard.best(qid, queries[i], k)
                ]
                yield np.array(hits, np.int64).reshape(-1, 5).T


def top_k(
    queries: DataFrame, rows: DataFrame, k: int, shard_cells: int = 1 << 22
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``, as produced by ``quantise``. Rows with the query's own id
    are excluded, and ties are broken by ascending id. Shorter vectors are treated as zero-padded, whatever the
    difference in length. Duplicate candidates are ranked separately, while duplicate queries are deduplicated. A query
    without candidates produces no rows, and neither does an empty input. Components of any magnitude are scored
    exactly; the job fails only if a returned score would overflow int64. Rows with a null id are ignored. Each task
    indexes about ``shard_cells`` components at a time.
    """
    queries, rows = (
        df.selectExpr("bigint(vec_id) AS vec_id", "vector").dropna()
        for df in (queries, rows)
    )
    unique_queries = materialize(queries.distinct())
    corpus = materialize(rows, cells=F.expr("sum(size(vector) + 1)"))
    spark = rows.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(corpus.rows / _MIN_SHARD_ROWS)
    )
    num_shards = max(
        math.ceil((corpus.metrics["cells"] or 1) / shard_cells), parallelism
    )

    sharded_rows_df = corpus.with_row_hash("key").selectExpr(
        "*", "0 AS is_query", f"int(pmod(key, {num_shards})) AS shard"
    )
    replicated_queries_df = unique_queries.with_row_hash("key").selectExpr(
        "*", "1 AS is_query", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    partitioned_df = sharded_rows_df.union(replicated_queries_df).repartitionById(
        num_shards, "shard"
    )
    hits_df = map_sorted_groups(
        partitioned_df,
        "shard",
        "is_query",
        partial(_search_shard, k=k),
        _SEARCH_RESULT_SCHEMA,
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(
        F.desc("excess"), F.desc("score"), "vec_id"
    )
    ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    score_expr = "IF(excess = 0, score, raise_error('A score does not fit 64 bits; quantise with a smaller scale')) AS score"
    return ranked_df.selectExpr("query_id", "rank", "vec_id", score_expr)
