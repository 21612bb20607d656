"""Tests comparing top-k search with brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from islario.llm.top_k import ImpactIndex, quantise, top_k
from islario.runtime.session import create_local_df
from tests.support import assert_same_rows, collect_rows, session_with_conf


def embeddings(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "score": 1, "vector": 2}
        for vec_id, vector in rows
    ]
    return create_local_df(
        spark, records, "vec_id long, embedding array<float>, score int, vector int"
    )


@pytest.mark.parametrize("spread", [0.4, 3, 1e6])
@pytest.mark.parametrize("density", [0.05, 1])
def test_index_returns_top_k_and_breaks_ties_by_row_order(spread, density):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(0, spread, (3000, 24)) * (rng.random((3000, 24)) < density))
        .round()
        .astype(np.int64)
    )
    vectors[::3] = vectors[0]
    index = ImpactIndex(vectors)
    for query in [*vectors[:40], -vectors[0], 0 * vectors[0]]:
        rows, scores = index.search(query, 5)
        assert (
            rows.tolist() == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
        )
        assert scores.tolist() == (vectors[rows] @ query).tolist()


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(1).normal(0, 32, (5000, 64)).astype(np.int64)
    assert 5 < len(ImpactIndex(vectors).possible_members(vectors[0], 5)) < 700


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    rows = list(
        enumerate(
            np.random.default_rng(2)
            .normal(0, 0.01, (300, 6))
            .astype(np.float32)
            .tolist()
        )
    )
    rows += [(300 + n, rows[0][1]) for n in range(100)]
    rows += [rows[10], rows[11], (-10, [1.0]), (410, []), (411, [0.01] * 3000)]
    invalid_rows = [
        (None, [1.0]),
        (420, None),
        (430, [1.0, None]),
        (440, [math.nan]),
        (450, [-math.inf, 9.0]),
    ]
    quantised_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in {row for row in quantised_rows if row[0] % 10 == 0}:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in quantised_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:5], start=1)
        ]
    vectors = quantise(
        embeddings(
            session_with_conf(spark, {"execution.arrow.maxRecordsPerBatch": 9}),
            rows + invalid_rows,
        )
    )
    assert_same_rows(
        top_k(vectors.filter("vec_id % 10 = 0"), vectors, 5, shard_cells=500), expected
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, 16384), (1, 1, 0, 16384)])]
)
def test_returns_all_other_rows_when_fewer_than_k(spark, count, expected):
    vectors = quantise(embeddings(spark, [(n, [0.5]) for n in range(count)]))
    assert sorted(collect_rows(top_k(vectors, vectors, 5))) == expected


def test_overflow_raises_only_for_returned_scores(spark):
    vectors = quantise(
        embeddings(spark, enumerate([[2e7, 0], [0.5, 1], [0.25, 1], [-2e7, 0]]))
    )
    query_df = vectors.filter("vec_id = 0")
    assert sorted(collect_rows(top_k(query_df, vectors, 2))) == [
        (0, 1, 1, 655_360_000_000),
        (0, 2, 2, 327_680_000_000),
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_k(query_df, vectors, 3).collect()


def test_score_is_exact_when_large_terms_cancel(spark):
    vectors = quantise(embeddings(spark, enumerate([[2e7, 2e7, 1], [2e7, -2e7, 1]])))
    assert collect_rows(top_k(vectors.filter("vec_id = 0"), vectors, 5)) == [
        (0, 1, 1, 65_536)
    ]
