"""Compare the Jaccard similarity join with a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from islario.llm import jobs, metric_join
from islario.llm.corpus import map_batches
from islario.llm.jaccard import NearDuplicateDetector
from islario.llm.metric_join import MetricJoin
from islario.llm.ragged import Ragged, lengths_to_bounds
from islario.llm.voronoi import (
    IntersectionCounter,
    RegionJoin,
    choose_pivots,
    assign_regions,
)
from islario.runtime.session import create_local_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

JACCARD_THRESHOLD = Fraction(3, 4)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets, threshold=JACCARD_THRESHOLD):
    overlapping_pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    return {
        (a, b)
        for a, b in overlapping_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def partition(num_nodes, edges):
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    return components


def brute_force_clusters(rows):
    sets = [shingles(text) for _, text in rows]
    for (doc_id, _), shingle_set, component in zip(
        rows, sets, partition(len(rows), find_similar_pairs(sets)), strict=True
    ):
        yield doc_id, len(shingle_set), min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )


def make_clusters_and_chains(seed):
    rng = random.Random(seed)
    chain = [
        set(range(start, start + 40)) for start in range(0, 400, rng.choice([3, 5]))
    ]
    clustered_sets = [
        set(rng.sample(range(1000 * n, 1000 * n + 40), rng.randint(28, 38)))
        for n in [1, 1, 2, 3] * 25
    ]
    return chain + clustered_sets + [{9000 + n} for n in range(10)]


def as_ragged(sets):
    return Ragged(
        np.array([x for elements in sets for x in sorted(elements)], np.uint64),
        lengths_to_bounds(list(map(len, sets))),
    )


def test_region_assignment_colocates_similar_pairs_and_separates_clusters():
    sets = make_clusters_and_chains(0)
    candidates = np.arange(0, len(sets), 9)
    distances = 1 - np.divide(*IntersectionCounter(as_ragged(sets)).of(candidates))
    region_mask = assign_regions(
        distances[choose_pivots(distances[:, candidates], JACCARD_THRESHOLD)],
        JACCARD_THRESHOLD,
    )
    assert all(
        (region_mask[:, a] & region_mask[:, b]).any()
        for a, b in find_similar_pairs(sets)
    )
    assert (
        len(sets) < region_mask.sum() < 2 * len(sets)
        and region_mask.sum(axis=1).max() < len(sets) / 2
    )


@pytest.mark.parametrize(
    "threshold", [JACCARD_THRESHOLD, Fraction(1, 2), Fraction(9, 10)]
)
@pytest.mark.parametrize("seed", range(4))
def test_region_join_matches_brute_force(seed, threshold):
    sets = make_clusters_and_chains(seed)

    def find_edges(component_ids):
        return {
            (a, b)
            for a, neighbors in RegionJoin(
                as_ragged(sets), threshold, component_ids
            ).links()
            for b in neighbors
        }

    expected = find_similar_pairs(sets, threshold)
    spanning_edges = find_edges(np.arange(len(sets)))
    assert find_edges(None) == expected
    assert len(spanning_edges) < len(sets) and partition(
        len(sets), spanning_edges
    ) == partition(len(sets), expected)


def test_spans_dense_cluster_without_probing_every_set():
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(60), 60 - n % 9)) | set(range(100 * n, 100 * n + n % 23))
        for n in range(1, 1001)
    ]
    probe_results = list(
        RegionJoin(as_ragged(sets), JACCARD_THRESHOLD, np.arange(len(sets))).links()
    )
    isolated_nodes = set(range(len(sets))).difference(*find_similar_pairs(sets))
    assert len(probe_results) < len(sets) and isolated_nodes
    assert (
        sum(len(neighbors) for _, neighbors in probe_results)
        == len(sets) - len(isolated_nodes) - 1
    )


@pytest.mark.parametrize("spanning", [False, True])
def test_regions_exceeding_task_load_are_split_and_tiled(spark, spanning):
    sets = make_clusters_and_chains(1)
    rows = [
        {"region": 0, "node": i, "elements": as_ragged([elements]).values.tobytes()}
        for i, elements in enumerate(sets)
    ]
    sets_df = create_local_df(spark, rows, "region long, node long, elements binary")
    sets_df = sets_df.selectExpr("*", "octet_length(elements) DIV 8 AS shared")
    edges_df = MetricJoin(JACCARD_THRESHOLD, spanning, task_load=3000).links(sets_df)
    edges = {tuple(sorted(edge)) for edge in edges_df.collect()}
    expected = find_similar_pairs(sets)
    assert edges <= expected if spanning else edges == expected
    assert partition(len(sets), edges) == partition(len(sets), expected)


def test_components_match_brute_force_on_edge_cases(spark):
    tokens = [f"w{n}" for n in range(300)]
    texts = [
        replace_random_words(generate_text(n % 4, 150), n, n % 7) for n in range(60)
    ]
    texts += [" ".join(tokens[start : start + 74]) for start in (0, 10, 20, 31)]
    texts += [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = list(brute_force_clusters(rows))
    assert [component for _, _, component in expected[60:64]] == [60, 60, 60, 63]
    assert_same_rows(
        NearDuplicateDetector(block_bytes=30_000).components(documents(spark, rows)),
        expected,
    )


def test_near_duplicate_cluster_exceeding_task_load_stays_connected(spark):
    rows = [
        (n, replace_random_words(generate_text(0, 200), n, 1 + n % 9))
        for n in range(400)
    ]
    expected = list(brute_force_clusters(rows))
    assert 100 < sum(component == 0 for *_, component in expected) < 300
    assert_same_rows(
        NearDuplicateDetector(task_load=20_000).components(documents(spark, rows)),
        expected,
    )


def test_join_input_rows_scale_linearly_for_templated_documents(spark, monkeypatch):
    def make_templated_text(seed):
        rng = random.Random(seed)
        return " ".join(
            f"slot{i}-{rng.randrange(20)}" if i % 21 == 10 else f"word{i}"
            for i in range(210)
        )

    def map_batches_spy(df, *args, grouped_by=None):
        join_input_counts.extend([df.count()] if grouped_by else [])
        return map_batches(df, *args, grouped_by=grouped_by)

    join_input_counts = []
    monkeypatch.setattr(metric_join, "map_batches", map_batches_spy)
    for num_docs in (400, 800):
        rows = [(n, make_templated_text(n)) for n in range(num_docs)]
        expected = list(brute_force_clusters(rows))
        assert_same_rows(
            NearDuplicateDetector(task_load=20_000).components(documents(spark, rows)),
            expected,
        )
    assert len({component for *_, component in expected}) < 790
    assert (
        join_input_counts[0] < 7 * 400
        and join_input_counts[1] < 2.1 * join_input_counts[0]
    )


def test_pairs_returns_all_edges_between_distinct_sets(spark):
    texts = [
        replace_random_words(generate_text(n % 2, 120), n, n % 5) for n in range(30)
    ]
    sets = [shingles(text) for text in texts]
    edges_df, membership_df = NearDuplicateDetector().pairs(
        documents(spark, enumerate(texts))
    )
    assert_same_rows(
        membership_df,
        [(i, sets.index(shingle_set)) for i, shingle_set in enumerate(sets)],
    )
    assert_same_rows(
        edges_df,
        [
            edge
            for edge in find_similar_pairs(sets)
            if all(sets.index(sets[i]) == i for i in edge)
        ],
    )


def test_empty_input_returns_no_components(spark):
    assert collect_rows(NearDuplicateDetector().components(documents(spark, []))) == []


def test_near_duplicate_job_matches_brute_force(spark, tiny_dir):
    rows = collect_rows(jobs.read_documents(spark, tiny_dir).select("doc_id", "text"))
    assert_same_rows(
        jobs.near_duplicate_components(spark, tiny_dir), brute_force_clusters(rows)
    )
