"""Tests comparing rank-one updates and whitening with NumPy's dense eigendecomposition."""

import numpy as np
import pytest

from islario.llm import jobs, spectrum, whitening
from islario.llm.spectrum import Spectrum, rank_one_update, solve_secular_gaps
from islario.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    compute_table_spectrum,
    with_deviation,
)
from tests.builders import table
from tests.support import assert_same_rows, collect_rows

RNG = np.random.default_rng(0)
POINTS = (
    RNG.normal(size=(300, 12))
    * np.geomspace(100, 0.01, 12)
    @ np.linalg.qr(RNG.normal(size=(12, 12)))[0]
    + 1e5
)


def vectors(spark, rows, partitions=3):
    """Build a DataFrame of vectors with extra columns that collide with the operator's internal column names."""
    records = [
        (vec_id, row if row is None else list(row), 7, 7, 7)
        for vec_id, row in enumerate(rows)
    ]
    schema = "vec_id long, vector array<double>, part int, count int, mean int"
    return table(spark, records, schema).repartition(partitions)


def scatter_matrix(points):
    return (points - points.mean(axis=0)).T @ (points - points.mean(axis=0))


def assert_eigendecomposition(eigenvalues, eigenvectors, matrix, tolerance=1e-12):
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvectors))).max(initial=0)
        < 1e-12
    )
    assert (
        np.abs(eigenvectors.T * eigenvalues @ eigenvectors - matrix).max()
        <= tolerance * np.abs(matrix).max()
    )
    assert (np.diff(eigenvalues) >= 0).all()


def test_secular_roots_interlace_poles_even_when_nearly_equal():
    poles = np.array([0, 1e-9, 1, 1 + 1e-12, 50])
    z = np.array([1e-7, 3, 1e-6, 2, 1e-7])
    gaps = solve_secular_gaps(poles, z * z)
    assert (gaps.diagonal() < 0).all() and (gaps.diagonal(1) > 0).all()
    assert poles - gaps.diagonal() == pytest.approx(
        np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z)), abs=1e-13
    )


@pytest.mark.parametrize("seed", range(60))
def test_rank_one_update_handles_repeated_eigenvalues_and_zero_components(seed):
    rng = np.random.default_rng(seed)
    eigenvalues = np.sort(
        rng.choice([0, 1, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-8, 3, 1e6], 9)
    )
    eigenvectors = np.linalg.qr(rng.normal(size=(11, 11)))[0][:9]
    subspace_vector = (
        rng.normal(size=9) * rng.choice([0, 1e-17, 1e-9, 1, 1, 1e4], 9)
    ) @ eigenvectors
    vector = subspace_vector + seed % 2 * rng.normal(size=11)
    assert_eigendecomposition(
        *rank_one_update(eigenvalues, eigenvectors, vector),
        eigenvectors.T * eigenvalues @ eigenvectors + np.outer(vector, vector),
    )


@pytest.mark.parametrize("lot_cells", [0, 1000])
@pytest.mark.parametrize("block", [1, 7, 300])
def test_spectrum_matches_scatter_matrix_for_any_block_size(
    monkeypatch, block, lot_cells
):
    monkeypatch.setattr(spectrum, "_LOT_CELLS", lot_cells)
    partial_spectra = [
        Spectrum.empty(12).with_blocks(
            np.split(subset, range(block, len(subset), block))
        )
        for subset in (POINTS[:5], POINTS[5:])
    ]
    assert len(partial_spectra[0].values) <= 5
    full_spectrum = partial_spectra[0].merged(partial_spectra[1])
    assert full_spectrum.count == 300 and full_spectrum.mean == pytest.approx(
        POINTS.mean(axis=0), abs=1e-9
    )
    assert_eigendecomposition(
        full_spectrum.values, full_spectrum.axes, scatter_matrix(POINTS), 1e-11
    )


def test_small_batches_of_high_dimensional_vectors_share_rank_one_updates(monkeypatch):
    points = RNG.normal(size=(3000, 100)) + 1e5
    update_calls = []
    monkeypatch.setattr(
        spectrum,
        "rank_one_update",
        lambda *args: update_calls.append(1) or rank_one_update(*args),
    )
    full_spectrum = Spectrum.empty(100).with_blocks(np.split(points, 60))
    assert len(update_calls) == 101
    assert_eigendecomposition(
        full_spectrum.values, full_spectrum.axes, scatter_matrix(points), 1e-10
    )


def test_multilevel_partition_merge_is_accurate_before_refinement(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_SPECTRA_PER_MERGE", 3)
    full_spectrum = compute_table_spectrum(
        vectors(spark, POINTS, partitions=11).select("vector"), 12
    )
    assert_eigendecomposition(
        full_spectrum.values, full_spectrum.axes, scatter_matrix(POINTS), 1e-11
    )


def test_invalid_vectors_are_ignored_and_short_vectors_are_padded(spark):
    points = np.vstack(
        [POINTS[:40] - 1e5, POINTS[:3] - 1e5, np.eye(12)[0], np.zeros(12)]
    )
    df = vectors(
        spark,
        [
            *points[:-2],
            [1.0],
            [],
            None,
            [None] * 12,
            [np.nan] * 30,
            [np.inf] + [0.0] * 11,
        ],
    )
    model = fit_whitening(df, 3)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix(points) / len(points))
    assert model.explained == pytest.approx(
        eigenvalues[:-4:-1] / eigenvalues.sum(), rel=1e-10
    )
    whitened = [
        row[1]
        for row in sorted(collect_rows(df.select("vec_id", model.apply("vector"))))
    ]
    expected = (
        (points - points.mean(axis=0))
        @ eigenvectors[:, :-4:-1]
        / np.sqrt(eigenvalues[:-4:-1])
    )
    assert (
        np.abs(whitened[:45]) == pytest.approx(np.abs(expected), abs=1e-9)
        and whitened[45:] == [None] * 4
    )
    assert (
        identity_error(df, model)
        < 1e-10
        < 0.1
        < identity_error(df.filter("vec_id < 5"), model)
    )


def test_fit_handles_repeated_eigenvalues_and_zero_variance_direction(spark):
    df = vectors(
        spark,
        [
            [x, y, z, x + y]
            for x in (-1.0, 1.0)
            for y in (-1.0, 1.0)
            for z in (-1.0, 1.0)
        ],
    )
    model = fit_whitening(df, 8)
    assert (
        model.variances == pytest.approx([3, 1, 1])
        and identity_error(df, model) < 1e-12
    )


def test_single_high_dimensional_vector_adds_one_component(spark):
    model = fit_whitening(
        vectors(spark, [[1.0, 0.0], [0.0, 1.0], [2.0, 2.0], [0.0] * 200_000 + [9.0]]), 8
    )
    assert model.axes.shape == (3, 200_001)


@pytest.mark.parametrize("rows", [[], [None], [[]], [[0.5, 0.25]], [[0.1, 0.7]] * 5])
def test_zero_variance_input_has_no_components(spark, tmp_path, rows):
    vectors(spark, rows).selectExpr("vec_id", "vector AS embedding").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_rows(jobs.whitened_embeddings(spark, tmp_path)) == []


def test_retains_rows_with_null_ids_or_extreme_values(spark, tmp_path):
    rows = [
        (None, [0.5, 0.0]),
        (1, [0.25, 0.0]),
        (1, [0.25, 0.0]),
        (2, [3e38, 0.0]),
        (3, None),
    ]
    table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = jobs.whitened_embeddings(spark, tmp_path).select(
        "vec_id", "component", "n", "deviation", "whitened"
    )
    assert_same_rows(
        result,
        [
            *((vec_id, 1, 4, None, -(3**-0.5)) for vec_id in (None, 1, 1)),
            (2, 1, 4, None, 3**0.5),
        ],
    )


def test_deviation_is_null_on_int64_overflow(spark):
    df = table(spark, [([-(2**31), 1],), ([0],), ([2**31, 2],)], "vector array<long>")
    assert collect_rows(with_deviation(df).select("n", "deviation")) == [
        (3, None),
        (3, 9),
        (3, None),
    ]


def test_job_matches_dense_computation(spark, tiny_dir):
    input_df = jobs.read_table(spark, tiny_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    ids, embeddings = zip(*sorted(collect_rows(input_df)), strict=True)
    x = np.floor(1024 * np.array(embeddings)).astype(np.int64) + 100_000
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix(x) / len(x))
    expected = (
        (x - x.mean(axis=0)) @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])
    )

    result = (
        jobs.whitened_embeddings(spark, tiny_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(x), 8) for name in result.column_names
    }
    assert (
        (actual["vec_id"].T == ids).all()
        and (actual["component"] == range(1, 9)).all()
        and (actual["n"] == len(x)).all()
    )
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        (actual["whitened"] * expected).sum(axis=0)
    ) == pytest.approx(expected, abs=1e-9)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_incremental_fit_with_saved_model_matches_full_fit(spark, tmp_path):
    batches = [
        [[], []],
        POINTS[:90, :7] - 1e5,
        [None],
        POINTS[90:] - 99_950,
        [POINTS[0] - 1e5] * 3,
    ]
    model = None
    for batch in batches:
        fitted = fit_whitening(vectors(spark, batch, partitions=1), 4, earlier=model)
        fitted.save(spark, tmp_path / "model")
        model = Whitening.load(spark, tmp_path / "model")
        assert np.array_equal(model.axes, fitted.axes) and np.array_equal(
            model.spectrum.axes, fitted.spectrum.axes
        )

    points = np.array(
        [
            np.pad(row, (0, 12 - len(row)))
            for batch in batches
            for row in batch
            if row is not None
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix(points) / len(points))
    assert model.spectrum.count == len(points) and model.mean == pytest.approx(
        points.mean(axis=0), abs=1e-10
    )
    assert model.variances == pytest.approx(eigenvalues[:-5:-1], rel=1e-11)
    assert model.total_variance == pytest.approx(eigenvalues.sum(), rel=1e-11)
    assert np.abs(model.axes @ eigenvectors[:, :-5:-1]) == pytest.approx(
        np.eye(4), abs=1e-9
    )


def test_saved_model_whitens_new_vectors_consistently(spark, tmp_path):
    for name, rows in (
        ("corpus", POINTS),
        ("queries", [*POINTS[:2], None, [np.nan] * 12]),
    ):
        embeddings = vectors(spark, rows, partitions=1).withColumnRenamed(
            "vector", "embedding"
        )
        embeddings.write.parquet(str(tmp_path / name / "embeddings.parquet"))
    model_path = str(tmp_path / "model")
    corpus = sorted(
        collect_rows(
            jobs.whitened_vectors(
                spark, tmp_path / "corpus", components=5, save_model=model_path
            )
        )
    )
    whitened = np.array([row[1] for row in corpus])
    assert scatter_matrix(whitened) / 300 == pytest.approx(
        np.eye(5), abs=1e-9
    ) and corpus[0][2:] == (7, 7, 7)
    queries = [
        row[1]
        for row in sorted(
            collect_rows(
                jobs.whitened_vectors(spark, tmp_path / "queries", model=model_path)
            )
        )
    ]
    assert np.array(queries[:2]) == pytest.approx(whitened[:2], abs=1e-12) and queries[
        2:
    ] == [None, None]
    jobs.whitened_vectors(
        spark,
        tmp_path / "queries",
        model=model_path,
        extend=True,
        save_model=f"{model_path}2",
    )
    assert [
        Whitening.load(spark, path).spectrum.count
        for path in (model_path, f"{model_path}2")
    ] == [300, 302]
