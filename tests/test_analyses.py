"""Tests for the five analyses and their chart layouts, using synthetic data small enough to verify by hand."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from islario.domain import analyses
from islario.operators import charts
from islario.sources.tables import TABLE_SCHEMAS
from tests.builders import box, polygon, shape, table
from tests.support import assert_same_rows

OBSERVATIONS = [
    ("Canarias", "ES70", 2022, "Pensiones", 20.0),
    ("Canarias", "ES70", 2022, "Sueldos y salarios", 60.0),
    ("Canarias", "ES70", 2023, "Pensiones", None),
    ("Canarias", "ES70", 2023, "Sueldos y salarios", 62.5),
    ("Gran Canaria", "ES705", 2023, "Pensiones", 19.0),
    ("Agaete", "35001", 2022, "Pensiones", 24.0),
    ("Agaete", "35001", 2023, "Pensiones", 25.0),
    ("Agaete", "35001", 2023, "Sueldos y salarios", 55.0),
    ("Agüimes", "35002_2007", 2023, "Pensiones", 15.0),
    ("Agüimes", "35002_2007", 2023, "Sueldos y salarios", float("nan")),
    ("San Bartolomé", "35018", 2023, "Pensiones", 12.0),
]


def observations(spark, *extra_rows):
    schema = "territorio_es string, territorio_code string, time_period_code long, medidas_es string, obs_value double"
    return table(spark, [*OBSERVATIONS, *extra_rows], schema)


@pytest.fixture
def boundaries(spark):
    def make_triangle(x):
        return [[[x, 0], [x + 1, 0], [x, 1], [x, 0]]]

    rows = [
        (1, 35001, "Agaete", polygon(box(0, 0, 4), box(1, 1))),
        (2, 35019, "San Bartolomé de Tirajana", shape("Point", [20, 20])),
        (
            3,
            35002,
            "Agüimes",
            shape("MultiPolygon", [make_triangle(5), make_triangle(7)]),
        ),
        (4, 38001, "Adeje", shape("Polygon", make_triangle(-2.5))),
        (5, 35018, "San Bartolomé", None),
    ]
    return table(spark, rows, TABLE_SCHEMAS["boundaries"])


@pytest.fixture
def education(spark):
    rows = [
        ("35028 Tías", "Educación superior", "2023-01-01", 10),
        ("35028 Tías", "Educación superior", "2023-01-01", 20),
        (
            "35028 Tías",
            "Primera etapa de Educación Secundaria y similar",
            "2023-01-01",
            10,
        ),
        ("35028 Tías", "Total", "2023-01-01", 999),
        ("35028 Tías", "No cursa estudios", "2023-01-01", 500),
        ("35028 Tías", None, "2023-01-01", 7),
        ("35028 Tías", "Educación superior", "2022-01-01", 8),
        ("35028 Tías", "Educación superior", "sin fecha", 9),
        ("35029 Tinajo", "Educación superior", "2023-01-01", None),
        (
            "38001 Adeje",
            "Cursa estudios pero no hay información sobre los mismos",
            "2023-01-01",
            4,
        ),
        (None, "Educación superior", "2023-01-01", 2),
    ]
    return table(
        spark,
        rows,
        "municipio string, nivel_estudios string, periodo string, total long",
    )


def test_trend_drops_missing_values_and_reports_missing_years(spark):
    observations_df = observations(spark, ("Canarias", "ES70", None, "Pensiones", 1.0))
    paths = charts.order_line_points(
        analyses.measure_trend(observations_df), "anio", "valor", "tipo_renta"
    )
    assert_same_rows(
        charts.scale_discrete(paths, "tipo_renta", "colour").drop("territorio"),
        [
            (2022, "Pensiones", 20.0, 0, 0),
            (2022, "Sueldos y salarios", 60.0, 0, 1),
            (2023, "Sueldos y salarios", 62.5, 1, 1),
        ],
    )
    assert_same_rows(
        analyses.undated_values(observations_df),
        [("Canarias", "ES70", None, "Pensiones", 1.0)],
    )


def test_grouped_bars_split_width_within_each_year(spark):
    bars = charts.dodge_bars(
        analyses.measure_by_period(observations(spark)), "anio", "tipo_renta"
    )
    assert_same_rows(
        bars.select("anio", "valor", "slot", "xmin", "xmax"),
        [
            ("2022", 20.0, 1, 0.55, 1.0),
            ("2022", 60.0, 2, 1.0, 1.45),
            ("2023", 62.5, 1, 1.55, 2.45),
        ],
    )


def test_choropleth_has_every_vertex_in_every_panel(spark, boundaries):
    vertices = analyses.choropleth(observations(spark), boundaries)
    rows = vertices.collect()
    assert Counter(row.poly_id for row in rows) == {"0": 25, "2": 20, "3": 20, "4": 20}
    assert Counter(
        (row.poly_id, row.categoria, row.valor) for row in rows if row.valor is not None
    ) == {
        ("0", "Pensiones", 25.0): 5,
        ("0", "Sueldos y salarios", 55.0): 5,
        ("2", "Pensiones", 15.0): 4,
        ("3", "Pensiones", 15.0): 4,
    }
    panels = charts.facet_panels(vertices, "categoria", "x", "y").drop("categoria")
    assert_same_rows(
        panels, [(panel_number, -2.5, 8.0, 0.0, 4.0) for panel_number in range(1, 6)]
    )
    fills = (
        charts.scale_continuous(vertices, "valor", "fill")
        .select("valor", "fill")
        .distinct()
    )
    assert_same_rows(fills, [(15.0, 0.0), (25.0, 0.25), (55.0, 1.0), (None, None)])


def test_territory_code_variant_duplicates_vertices_but_not_paths(spark, boundaries):
    df = observations(
        spark,
        ("Agüimes", "35002_1912", 2023, "Pensiones", 15.0),
        ("?", "s/c", 2023, "Pensiones", 1.0),
    )
    vertices = analyses.choropleth(df, boundaries)
    paths = charts.polygon_paths(vertices, ["poly_id", "categoria", "valor"]).collect()
    assert (vertices.count(), len(paths)) == (93, 20)
    assert all(
        (path.xs, path.ys) == ([5, 6, 5, 5], [0, 0, 1, 0])
        for path in paths
        if path.poly_id == "2"
    )
    assert [
        row.territorio_code for row in analyses.unmappable_observations(df).collect()
    ] == ["s/c"]


def test_continuous_scale_maps_constant_values_to_midpoint(spark):
    df = table(spark, [(3.0,), (3.0,), (None,)], "v double")
    assert_same_rows(
        charts.scale_continuous(df, "v", "fill"), [(3.0, 0.5), (3.0, 0.5), (None, None)]
    )


def test_island_composition_matches_full_names(spark):
    names = [
        ("Gran Canaria", name)
        for name in ("Agaete", "Agaete", "Agüimes", "San Bartolomé de Tirajana")
    ]
    municipalities = table(
        spark, [*names, ("Lanzarote", "San Bartolomé")], "isla string, nombre string"
    )
    composition = analyses.area_composition(observations(spark), municipalities)
    segments = charts.stack_bars(composition, "municipio", "valor", "tipo_renta")
    assert_same_rows(
        segments.select("municipio", "tipo_renta", "y_start", "y_end"),
        [
            ("Agaete", "Pensiones", 55.0, 80.0),
            ("Agaete", "Sueldos y salarios", 0.0, 55.0),
            ("Agüimes", "Pensiones", 0.0, 15.0),
        ],
    )


@given(
    segments=st.lists(
        st.tuples(st.sampled_from("aab"), st.sampled_from("xyz"), st.integers(-9, 9)),
        min_size=12,
    )
)
def test_stacked_segments_are_contiguous(spark, either_task_size, segments):
    df = table(spark, segments, "bar string, fill string, height double")
    stack_ends = Counter()
    for row in sorted(
        charts.stack_bars(df, "bar", "height", "fill").collect(),
        key=lambda row: row.segment_idx,
    ):
        stack_key = row.bar, row.height < 0
        assert (row.y_start, row.y_end) == (
            stack_ends[stack_key],
            stack_ends[stack_key] + row.height,
        )
        stack_ends[stack_key] = row.y_end


def test_level_shares_include_all_provinces_without_province_column(
    spark, education, either_task_size
):
    assert_same_rows(
        analyses.category_shares(education),
        [
            ("nan", "Educación superior", 2, 2, 100.0, 0),
            ("Tías", "Educación superior", 30, 40, 75.0, 1),
            ("Tías", "Secundaria (primera etapa)", 10, 40, 25.0, 1),
            ("Tinajo", "Educación superior", 0, 0, None, 2),
            ("Adeje", "Sin información", 4, 4, 100.0, 3),
        ],
    )


def test_level_shares_filter_by_province_when_column_exists(spark, education):
    shares = analyses.category_shares(
        education.withColumn("codigo_provincia", F.substring("municipio", 1, 2))
    )
    assert_same_rows(
        shares.select("municipio", "municipio_rank"),
        [("Tías", 0), ("Tías", 0), ("Tinajo", 1)],
    )
