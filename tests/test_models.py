"""Check iterative, ML and approximate algorithms against brute-force references and held-out data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from islario.domain.income import (
    current_values,
    build_income_profiles,
    select_published_values,
)
from islario.domain.vocabulary import INCOME_TYPES
from islario.operators import graph, raking
from islario.operators.breaks import compute_natural_breaks
from islario.operators.clustering import kmeans
from islario.operators.fuzzy import candidate_pairs, fuzzy_match_names
from islario.operators.graph import connected_components, impute_from_neighbours
from islario.operators.linear import with_pca_scores
from islario.operators.nearest import partition_into_cells, find_nearest_neighbours
from islario.operators.regression import fit_robust_ridge
from islario.plans import audits, boundaries, income, maps, models
from islario.runtime.scratch import materialize
from islario.sources.tables import (
    TABLE_SCHEMAS,
    read_boundaries,
    read_education,
    read_observations,
    read_table,
)
from tests.builders import table
from tests.support import assert_same_rows, collect_rows

FEATURE_COLUMNS = ["a", "b", "c"]


def points_table(spark, points):
    rows = [(key, *point) for key, point in enumerate(points.tolist())]
    return table(spark, rows, "id long, a double, b double, c double")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_profiles(spark, data_dir):
    rows = sorted(
        collect_rows(build_income_profiles(read_observations(spark, data_dir), 2023))
    )
    return [row[0] for row in rows], np.array([row[1:] for row in rows])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for index, char_b in enumerate(b):
            row.append(
                min(
                    prev_row[index] + (char_a != char_b),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_fuzzy_match_equals_brute_force_for_short_and_long_names(spark):
    rng = random.Random(11)
    alphabet = "abç\N{VOLCANO}"

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    reference_names = [
        "".join(rng.choices(alphabet, k=size))
        for size in [1, 2, *[6] * 12, 78, 79, 80, 81, 82, 83, 130]
    ]
    query_names = {"", *(add_typos(name) for name in reference_names for _ in range(8))}
    best_matches = {
        name: min(
            (edit_distance(name, candidate), candidate) for candidate in reference_names
        )
        for name in query_names
    }
    expected = [
        (name, candidate, edits) if edits <= 2 else (name, None, None)
        for name, (edits, candidate) in best_matches.items()
    ]
    input_dfs = table(spark, zip(query_names), "name string"), table(
        spark, zip(reference_names), "known string"
    )
    assert_same_rows(
        fuzzy_match_names(input_dfs[0], "name", input_dfs[1], "known"), expected
    )


@pytest.mark.parametrize("prefix", [20, 80])
def test_candidate_pairs_stay_selective_with_common_prefix(spark, prefix):
    rng = random.Random(18)
    reference_names = [
        "".join(rng.choices("abcdefghij", k=10)).rjust(prefix + 10, "x")
        for _ in range(300)
    ]
    query_names = [name[1:-3] + "z" + name[-2:] for name in reference_names]
    candidates = set(
        collect_rows(
            candidate_pairs(
                *(
                    table(spark, zip(names), "text string")
                    for names in (query_names, reference_names)
                )
            )
        )
    )
    assert (
        set(zip(query_names, reference_names, strict=True)) <= candidates
        and len(candidates) < 300 * 30
    )


def test_connected_components_of_chains_stars_and_cycles(spark, either_task_size):
    chain = random.Random(12).sample(range(1000, 2000), 300)
    edges = [
        *pairwise(chain),
        *((-5, leaf) for leaf in range(60)),
        (70, 71),
        (71, 72),
        (72, 70),
        (71, 70),
        (80, 80),
    ]
    components = defaultdict(set)
    for node, label in connected_components(
        table(spark, edges, "a long, b long")
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        {70, 71, 72},
        {-5, *range(60)},
        set(chain),
    ]
    assert all(label in members for label, members in components.items())


def reference_propagate_values(values, edges):
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    known = {key: (value, 0) for key, value in values.items() if value is not None}
    for iteration in range(1, len(values) - len(known) + 1):
        neighbour_values_by_key = {
            (node, layer): [
                known[neighbour, layer][0]
                for neighbour in adjacency[node]
                if (neighbour, layer) in known
            ]
            for node, layer in values.keys() - known.keys()
        }
        known |= {
            key: (sum(neighbour_values) / len(neighbour_values), iteration)
            for key, neighbour_values in neighbour_values_by_key.items()
            if neighbour_values
        }
    return [(*key, *known.get(key, (None, None))) for key in values]


def test_imputation_propagates_across_large_missing_region(spark, watch_writes):
    rng = random.Random(13)
    writes = watch_writes(graph)
    edges = [
        (a, b)
        for a, b in combinations(range(30), 2)
        if b - a in (1, 5, 6) and rng.random() < 0.8
    ] + [(40, 41)]
    observed = {(0, "far"): 1.0, (3, "far"): 4.0} | {
        (node, "near"): rng.random() for node in range(0, 30, 2)
    }
    values = {
        (node, layer): observed.get((node, layer))
        for node in [*range(30), 40, 41, 42]
        for layer in ("far", "near")
    }
    nodes_df = table(
        spark,
        [(*key, value) for key, value in values.items()],
        "node long, layer string, v double",
    )
    imputed_df = impute_from_neighbours(
        nodes_df, table(spark, edges, "a long, b long"), "node", "layer", "v"
    )
    expected = reference_propagate_values(values, edges)
    assert_same_rows(imputed_df, expected)
    frontier_sizes = Counter(iteration for *_, iteration in expected if iteration)
    assert [write.rows for write in writes[2:]] == [
        frontier_sizes[iteration] for iteration in range(1, len(frontier_sizes) + 2)
    ]


def test_map_gap_fill(spark, data_dir):
    current_df = current_values(read_observations(spark, data_dir), 2023)
    observed = {(row.codigo, row.tipo_renta): row.valor for row in current_df.collect()}
    codes = {row.codigo for row in read_boundaries(spark, data_dir).collect()} - {None}
    values = {
        (code, kind): observed.get((code, kind))
        for code in codes
        for kind in INCOME_TYPES
    }
    edges = [
        row[:2] for row in boundaries.municipality_neighbours(spark, data_dir).collect()
    ]
    assert_same_rows(
        maps.map_gap_fill(spark, data_dir), reference_propagate_values(values, edges)
    )


@pytest.mark.parametrize("columns", [4, raking.MAX_INLINE_COLUMNS + 1])
def test_raking_narrow_and_wide_tables(spark, columns):
    rng = np.random.default_rng(14)
    cell_mask = np.vstack([np.ones(columns, bool), rng.random((5, columns)) < 0.8])
    base, target = rng.integers(1, 50, (2, *cell_mask.shape)) * cell_mask
    fitted = base.astype(float)
    for _ in range(3):
        fitted *= (target.sum(axis=1) / fitted.sum(axis=1))[:, None]
        fitted *= target.sum(axis=0) / fitted.sum(axis=0)
    cells = [
        (r, c, int(base[r, c]), int(target[r, c]), float(fitted[r, c]))
        for r, c in np.argwhere(cell_mask).tolist()
    ]
    df = table(
        spark, [cell[:4] for cell in cells], "r long, c long, base long, target long"
    )
    assert_same_rows(
        raking.rake(df, "r", "c", "base", "target", "fitted", passes=3), cells
    )


def min_within_class_sse(values, num_classes):
    values = np.sort(values)
    segment_sse = {
        (a, b): values[a:b].var() * (b - a)
        for a, b in combinations(range(len(values) + 1), 2)
    }
    min_sse = {0: 0.0}
    for _ in range(num_classes):
        min_sse |= {
            end: min(min_sse[a] + segment_sse[a, end] for a in min_sse if a < end)
            for end in range(1, len(values) + 1)
        }
    return min_sse[len(values)]


def assert_natural_breaks(rows, groups):
    assert {row[0] for row in rows} == groups.keys()
    for name, values in groups.items():
        classes = sorted(row[1:] for row in rows if row[0] == name)
        class_members = [
            [value for value in values if low <= value <= high]
            for _, low, high, _ in classes
        ]
        assert classes == [
            (n, min(members), max(members), len(members))
            for n, members in enumerate(class_members, start=1)
        ]
        assert len(classes) == min(5, len(set(values))) and sum(
            map(len, class_members)
        ) == len(values)
        assert all(max(lower) < min(upper) for lower, upper in pairwise(class_members))
        assert sum(
            np.var(members) * len(members) for members in class_members
        ) <= 1.05 * min_within_class_sse(values, 5)


def test_natural_breaks_with_outliers_and_duplicates(spark):
    rng = random.Random(15)
    groups = {
        "outliers": [rng.gauss(20, 0.01) for _ in range(150)] + [1e12, -1e6],
        "long tail": [rng.lognormvariate(0, 4) for _ in range(150)],
        "repeats": [7.0] * 100 + [rng.random() for _ in range(20)],
        "few": [1.0, 1.0, 2.0, 2.000001],
        "one": [3.0],
    }
    df = table(
        spark,
        [(name, value) for name in groups for value in [*groups[name], None]],
        "k string, v double",
    )
    assert_natural_breaks(
        collect_rows(compute_natural_breaks(df, "k", [*groups, "absent"], "v", 5)),
        groups,
    )


def test_choropleth_natural_breaks(spark, data_dir):
    groups = defaultdict(list)
    for row in current_values(
        read_observations(spark, data_dir), 2023, INCOME_TYPES
    ).collect():
        groups[row.tipo_renta].append(row.valor)
    assert_natural_breaks(
        collect_rows(maps.choropleth_natural_breaks(spark, data_dir)), groups
    )


def assert_nearest_neighbours(rows, keys, points):
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )
    index = {key: i for i, key in enumerate(keys)}
    num_neighbours = min(5, len(keys) - 1)
    sorted_distances = np.sort(distances, axis=1)
    assert sorted(row[:2] for row in rows) == [
        (key, rank) for key in keys for rank in range(1, num_neighbours + 1)
    ]
    assert len({(key, neighbour) for key, _, neighbour, _ in rows}) == len(rows)
    for key, rank, neighbour, distance in rows:
        assert (
            abs(distance - distances[index[key], index[neighbour]])
            + abs(distance - sorted_distances[index[key], rank - 1])
            < 1e-9
        )


def test_nearest_neighbours_are_exact_with_clusters_duplicates_and_outliers(
    spark, either_task_size
):
    rng = np.random.default_rng(16)
    clusters = [
        rng.normal(0, 1, (500, 3)),
        rng.normal(2, 1e-4, (300, 3)),
        rng.integers(0, 4, (200, 3)),
    ]
    points = np.vstack([*clusters, np.full((400, 3), 0.1), rng.normal(0, 500, (9, 3))])
    assert_nearest_neighbours(
        collect_rows(
            find_nearest_neighbours(
                points_table(spark, points), "id", FEATURE_COLUMNS, 5
            )
        ),
        range(len(points)),
        points,
    )


def test_oversized_cells_are_split_recursively(spark):
    points = np.random.default_rng(19).normal(0, 1, (1500, 3))
    df = points_table(spark, points)
    assignments_df, levels = partition_into_cells(
        materialize(df), FEATURE_COLUMNS, limit=200, fan_out=3
    )
    assert (
        len(levels) > 1
        and assignments_df.groupBy("_cell").count().agg(F.max("count")).first()[0]
        <= 200
    )
    assert_nearest_neighbours(
        collect_rows(find_nearest_neighbours(df, "id", FEATURE_COLUMNS, 5, fan_out=2)),
        range(len(points)),
        points,
    )


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark, count):
    points = np.eye(3)[:count]
    assert_nearest_neighbours(
        collect_rows(
            find_nearest_neighbours(
                points_table(spark, points), "id", FEATURE_COLUMNS, 5
            )
        ),
        range(count),
        points,
    )


def test_similar_municipalities(spark, data_dir):
    assert_nearest_neighbours(
        collect_rows(models.similar_municipalities(spark, data_dir)),
        *load_profiles(spark, data_dir),
    )


def lloyd_inertia(points, k, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    for _ in range(50):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[sq_distances.argmin(axis=1) == n].mean(axis=0)
                for n in np.unique(sq_distances.argmin(axis=1))
            ]
        )
    return sq_distances.min(axis=1).sum()


def assert_well_clustered(rows, points):
    k = min(4, len(np.unique(points, axis=0)))
    clusters, distances = (
        np.array([row[name] for row in sorted(rows)])
        for name in ("cluster", "distance")
    )
    assert set(clusters) == set(range(k))
    centroid_distances = np.linalg.norm(
        points[:, None] - [points[clusters == n].mean(axis=0) for n in range(k)], axis=2
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert (distances**2).sum() <= 1.05 * min(
        lloyd_inertia(points, k, seed) for seed in range(20)
    ) + 1e-12


@pytest.mark.parametrize(
    "points",
    [
        np.vstack(
            [
                np.random.default_rng(17).normal(0, 1, (6000, 3)),
                np.ones((3000, 3)),
                [[300, 0, 0], [0, 300, 0]],
            ]
        ),
        np.repeat(np.eye(3)[:2], 5, axis=0),
        np.ones((1, 3)),
    ],
    ids=["two far points among thousands", "fewer points than clusters", "one row"],
)
def test_kmeans(spark, points):
    assert_well_clustered(
        kmeans(points_table(spark, points), FEATURE_COLUMNS, 4).collect(), points
    )


def test_income_profile_clusters(spark, data_dir):
    assert_well_clustered(
        models.income_profile_clusters(spark, data_dir).collect(),
        load_profiles(spark, data_dir)[1],
    )


def test_pca_scores_match_svd(spark, sample_dir):
    codes, profiles = load_profiles(spark, sample_dir)
    centred = profiles - profiles.mean(axis=0)
    axes = np.linalg.svd(centred).Vh[:2]
    scores = centred @ (axes * np.sign(axes[:, [-1]])).T
    expected = [
        (code, *pair) for code, pair in zip(codes, scores.tolist(), strict=True)
    ]
    assert_same_rows(models.income_mix_components(spark, sample_dir), expected)


def test_pca_requires_three_rows_and_allows_zero_variance(spark):
    assert (
        with_pca_scores(
            points_table(spark, np.eye(3)[:2]), FEATURE_COLUMNS, 2, "c"
        ).count()
        == 0
    )
    scores = with_pca_scores(
        points_table(spark, np.ones((3, 3))), FEATURE_COLUMNS, 2, "c"
    )
    assert collect_rows(scores.select("score_1", "score_2")) == [(0, 0)] * 3


def fitted(df, **options):
    """Fit robust ridge on the ``inputs`` map and label ``y``; return the model and the absolute ``error`` per ``id``."""
    features_df = df.select("id", F.explode("inputs"))
    model = fit_robust_ridge(features_df, df.select("id", "y"), **options)
    return model, model.predict(df, features_df, "estimate").selectExpr(
        "id", "abs(estimate - y) AS error"
    )


def test_ridge_handles_constant_and_duplicate_features(spark):
    df = spark.range(1000).selectExpr(
        "id", "map(0, id / 10, 1, id / 10, 2, 0.1D) AS inputs", "3 + id / 5 AS y"
    )
    assert fitted(df, penalty=1e-6)[1].agg(F.max("error")).first()[0] < 1e-5
    assert fitted(df.where("id = 5"))[1].first().error == pytest.approx(0, abs=1e-6)


def test_ridge_is_robust_to_feature_and_label_outliers(spark):
    df = spark.range(200).selectExpr(
        "id", "map(0, IF(id < 4, 9000D, id)) AS inputs", "IF(id > 195, -9000, id) AS y"
    )
    assert (
        fitted(df)[1].where("id BETWEEN 4 AND 195").agg(F.max("error")).first()[0] < 2
    )


def test_ridge_recovers_coefficients_of_600_sparse_features(spark):
    rng = np.random.default_rng(0)
    coefficients = rng.normal(size=600)
    feature_maps = [
        dict(zip(rng.choice(600, 6).tolist(), rng.random(6).tolist(), strict=True))
        for _ in range(6000)
    ]
    rows = [
        (
            row_id,
            list(features.items()),
            5 + coefficients[list(features)] @ list(features.values()),
        )
        for row_id, features in enumerate(feature_maps)
    ]
    model, _ = fitted(
        table(spark, rows, "id long, inputs map<int, double>, y double"), passes=5
    )
    assert [
        coef for _, coef in sorted(collect_rows(model.coefficients))
    ] == pytest.approx(coefficients, abs=0.02)


def relative_absolute_error(rows):
    train_mean = np.mean([row.actual for row in rows if row.role == "train"])
    held_out = [row for row in rows if row.role == "test"]
    assert len(held_out) >= 30 and all(0 <= row.predicted <= 100 for row in rows)
    return sum(abs(row.predicted - row.actual) for row in held_out) / sum(
        abs(train_mean - row.actual) for row in held_out
    )


def test_model_is_robust_to_duplicate_census_rows(spark, sample_dir, tmp_path):
    census_df = read_education(spark, sample_dir)
    duplicates_df = (
        census_df.orderBy(F.xxhash64(*census_df.columns))
        .limit(20)
        .selectExpr("*", "explode(sequence(1, 1500))")
    )
    census_df.union(duplicates_df.select(census_df.columns)).write.parquet(
        str(tmp_path / "education_counts.parquet")
    )
    (tmp_path / "income_observations.parquet").symlink_to(
        sample_dir / "income_observations.parquet"
    )
    assert (
        relative_absolute_error(
            models.income_from_education_model(spark, tmp_path).collect()
        )
        < 0.7
    )


def test_model_beats_mean_baseline_on_held_out_rows_without_leakage(
    spark, sample_dir, tmp_path
):
    rows = models.income_from_education_model(spark, sample_dir).collect()
    assert relative_absolute_error(rows) < 0.5

    is_held_out = F.expr(
        "try_cast(substring_index(territorio_code, '_', 1) AS long) % 5 = 0"
    )
    corrupted_label = F.when(is_held_out, 1.0).otherwise(F.col("obs_value"))
    corrupted_df = read_observations(spark, sample_dir).withColumn(
        "obs_value", corrupted_label
    )
    corrupted_df.write.parquet(str(tmp_path / "income_observations.parquet"))
    (tmp_path / "education_counts.parquet").symlink_to(
        sample_dir / "education_counts.parquet"
    )
    rerun_df = models.income_from_education_model(spark, tmp_path)
    assert_same_rows(
        rerun_df.select("codigo", "predicted"),
        [(row.codigo, row.predicted) for row in rows],
    )


def test_level_shares_keep_all_levels_without_clipping(spark):
    rows = [
        (f"{code} A", None, None, f"level {n}", "2023", 1, "35", 1)
        for code in (1, 2)
        for n in range(400 * code)
    ]
    rows.append(("3 A", None, None, "level 0", "2023", 10**9, "35", 1))
    _, shares = models.level_shares(
        table(spark, rows, TABLE_SCHEMAS["education_counts"]), 2023
    )
    totals = shares.groupBy("codigo").agg(F.count("*"), F.sum("share"))
    assert_same_rows(totals, [(1, 400, 1.0), (2, 800, 1.0), (3, 1, 1.0)])


def test_model_assigns_every_census_municipality_to_a_split(spark, awkward_dir):
    rows = models.income_from_education_model(spark, awkward_dir).collect()
    assert sorted(row.codigo for row in rows) == [
        12,
        7006,
        35001,
        35002,
        35003,
        35004,
        35005,
        35099,
    ]
    for row in rows:
        assert row.role == (
            "unlabelled"
            if row.actual is None
            else "train" if row.codigo % 5 else "test"
        )
        assert 0 <= row.predicted <= 100


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in select_published_values(read_observations(spark, data_dir)).collect():
        groups[row.anio, row.tipo_renta].append(row.valor)
    rows = collect_rows(income.approx_income_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for year, kind, count, *estimates in rows:
        values = np.array(groups[year, kind])
        for probability, estimate in zip(
            [0.05, 0.25, 0.5, 0.75, 0.95], estimates, strict=True
        ):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.01) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * count - 1


def test_source_profile_has_exact_counts_and_approximate_cardinality(spark, data_dir):
    table_names = ("income_observations", "education_counts")
    sources = {
        name: read_table(spark, data_dir, name).toArrow().to_pandas()
        for name in table_names
    }
    rows = collect_rows(audits.approx_source_profile(spark, data_dir))
    assert len(rows) == 16
    for source, column_name, row_count, missing_count, distinct_count in rows:
        column = sources[source][column_name]
        assert (row_count, missing_count) == (len(column), column.isna().sum())
        assert distinct_count == pytest.approx(column.nunique(), rel=0.03)
