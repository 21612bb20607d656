"""Check job outputs against hand-computed expected rows. All names and figures are synthetic."""

import json
from datetime import datetime
from functools import partial

import pytest

from islario.domain.vocabulary import INCOME_TYPES
from islario.plans import (
    audits,
    boundaries,
    education,
    extracts,
    income,
    layouts,
    maps,
    report,
    stores,
)
from tests.builders import (
    INCOME_HEADER,
    box,
    feature_collection,
    polygon,
    shape,
    write_table,
)
from tests.support import assert_same_rows, collect_rows

PENSIONS = "Pensiones"
WAGES = "Sueldos y salarios"
NAN = float("nan")
REGISTER = [
    ("1", "1", "Norte", "1", "0", "Alta"),
    ("1", "1", "Norte", "2", "0", "Baja"),
    ("1", "2", "Sur", "3", "0", "Cala"),
    ("2", "2", "Sur", "4", "0", "Alta"),
]


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def make_observation(
    code,
    value,
    year=2023,
    kind=PENSIONS,
    name="Alta",
    published=1,
    extract=1,
    note=None,
):
    return name, str(code), year, kind, value, note, extract, day(published)


def make_income_breakdown(code, values):
    return [
        make_observation(code, value, kind=kind)
        for kind, value in zip(INCOME_TYPES, values, strict=False)
    ]


def make_yearly_series(code, values_by_year):
    return [
        make_observation(code, value, year) for year, value in values_by_year.items()
    ]


def people(
    label, level, total, sex="Hombres", nationality="Española", period="2023", section=1
):
    return str(label), sex, nationality, level, period, total, "35", section


def make_boundary_rows(*features):
    return [
        (feature_id, code, "place", geometry)
        for feature_id, (code, geometry) in enumerate(features, start=1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the territory register and the given input tables."""

    def run_job(job, columns, **tables):
        for name, rows in {"territories": REGISTER, **tables}.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return job(spark, tmp_path).select(*columns.split())

    return run_job


def test_income_share_sum_check(run):
    rows = (
        make_income_breakdown(1, [20] * 5)
        + make_income_breakdown(2, [25] * 4 + [NAN])
        + make_income_breakdown(3, [120, -20, 0, 0, 0])
        + make_income_breakdown(4, [20] * 4 + [20.5])
    )
    rows += (
        make_income_breakdown(5, [20] * 4 + [20.25])
        + make_income_breakdown(6, [20, 20, 90, 20, 20])
        + [make_observation(6, 20, published=2)]
    )
    result = run(
        audits.income_share_sum_check,
        "codigo types valor_sum problem",
        income_observations=rows,
    )
    assert_same_rows(
        result,
        [
            (2, 4, 100.0, "incomplete"),
            (3, 5, 100.0, "out_of_range"),
            (4, 5, 100.5, "bad_sum"),
        ],
    )


def test_income_join_key_collisions(run):
    entries = [
        ("1", 5),
        ("1_a", 5),
        (2, None),
        (2, NAN),
        (3, 1),
        (3, None),
        (3, 1),
        (4, 1),
        ("ES70", 1),
        ("ES70", 1),
    ]
    columns = "codigo row_count code_forms distinct_values cause"
    result = run(
        audits.income_join_key_collisions,
        columns,
        income_observations=[make_observation(*entry) for entry in entries],
    )
    assert_same_rows(
        result,
        [(1, 2, 2, 1, "code_forms"), (2, 2, 1, 1, "repeats"), (3, 3, 1, 2, "values")],
    )


def test_code_coverage_audit(run):
    result = run(
        audits.code_coverage_audit,
        "codigo register_rows income_rows features education_rows complete",
        territories=REGISTER[:2],
        income_observations=[
            make_observation("011_x", None),
            make_observation(11, 1, year=None),
            make_observation(99, 1),
            make_observation("ES70", 1),
        ],
        boundaries=make_boundary_rows((11, None), (12, None), (12, None), (None, None)),
        education_counts=[people("11 Alta", None, None), people("Alta", "A", 1)],
    )
    assert_same_rows(
        result,
        [(11, 1, 2, 1, 1, True), (12, 1, 0, 2, 0, False), (99, 0, 1, 0, 0, False)],
    )


def test_island_name_join_audit(run):
    rows = [
        make_observation(11, 1),
        make_observation(11, None),
        make_observation(12, 1, name="Baja"),
        make_observation(13, 1, name="cala"),
    ]
    rows += [make_observation("ES70", 1, name="Baja")]
    columns = "isla territorio_code territorio_es problem row_count"
    expected = [
        ("Sur", "11", "Alta", "name_only", 2),
        ("Sur", "13", "cala", "code_only", 1),
    ]
    expected += [("Norte", "ES70", "Baja", "name_only", 1)]
    assert_same_rows(
        run(audits.island_name_join_audit, columns, income_observations=rows), expected
    )


def test_education_subtotal_check(run):
    def make_section_rows(section_id, subtotal, *detail_counts):
        subtotal_row = people(11, "A", subtotal, "Total", "Total", section=section_id)
        return [subtotal_row, people(11, "A", 50, "Total", section=section_id)] + [
            people(11, "A", total, sex=None, section=section_id)
            for total in detail_counts
        ]

    rows = (
        make_section_rows(1, 10, 4, 6)
        + make_section_rows(2, 10, 3, 3, None)
        + make_section_rows(3, 10, None)
        + make_section_rows(4, None, 1)
    )
    columns = "seccion_id anio subtotal detail_sum withheld difference"
    assert_same_rows(
        run(audits.education_subtotal_check, columns, education_counts=rows),
        [(2, 2023, 10, 6, 1, 4)],
    )


def test_education_label_collisions(run):
    labels = ["11 Alta", "11 Alta ", "24 Alta", "12 Baja", "12 BAJA", "13 Cala", "Cala"]
    columns = "municipio codigo row_count codes_for_name names_for_code"
    result = run(
        audits.education_label_collisions,
        columns,
        education_counts=[people(label, "A", 1) for label in labels],
    )
    expected = [
        ("Alta", 11, 2, 2, 1),
        ("Alta", 24, 1, 2, 1),
        ("Baja", 12, 1, 1, 2),
        ("BAJA", 12, 1, 1, 2),
    ]
    assert_same_rows(result, expected)


def test_income_delivery_changes(run):
    def make_income_file(file_id, published, values_by_code):
        records = "".join(
            f"\nAlta,{code},2023,{PENSIONS},{value}"
            for code, value in values_by_code.items()
        )
        return file_id, "file", day(published), INCOME_HEADER + records

    result = run(
        audits.income_delivery_changes,
        "codigo old_valor new_valor outcome",
        income_observations=[
            make_observation(1, 10),
            make_observation(2, 20),
            make_observation(4, 40),
        ],
        income_files=[
            make_income_file(1, 9, {1: 10, 2: 21, 3: 30, 4: "NA"}),
            make_income_file(2, 8, {1: 99}),
        ],
    )
    assert_same_rows(
        result,
        [(1, 10.0, 10.0, "same"), (2, 20.0, 21.0, "revised"), (3, None, 30.0, "new")],
    )


def test_population_weighted_income(run):
    census = [
        people(11, "Total", 100),
        people(12, "Total", 150),
        people(12, "Total", 150),
        people(13, "Total", 0),
    ]
    census += [
        people(11, "Total", 900, sex="Total"),
        people(11, "A", 900),
        people(11, "Total", 900, period="2022"),
    ]
    result = run(
        income.population_weighted_income,
        "isla anio tipo_renta municipalities people weighted_valor",
        income_observations=[
            make_observation(11, 10),
            make_observation(12, 30),
            make_observation(13, 50),
            make_observation(24, 70),
        ],
        education_counts=census,
    )
    assert_same_rows(result, [("Norte", 2023, PENSIONS, 2, 400, 25.0)])


def test_municipal_income_trends(run):
    region_rows = [
        make_observation("ES70", 50, 2021, name="Canarias"),
        make_observation("ES70", 10, 2021, name="Canarias", published=2),
    ]
    rows = make_yearly_series(1, {2020: 10, 2021: 13, 2023: 20}) + region_rows
    columns = "anio valor yearly_change region_valor region_gap"
    expected = [
        (2020, 10.0, None, None, None),
        (2021, 13.0, 3.0, 10.0, 3.0),
        (2023, 20.0, None, None, None),
    ]
    assert_same_rows(
        run(income.municipal_income_trends, columns, income_observations=rows), expected
    )


def test_income_wide_table(run):
    rows = make_income_breakdown(1, [1, 2, 40, NAN, 40]) + [
        make_observation(1, 99, kind="Otra"),
        make_observation(2, 99, kind="Otra"),
    ]
    columns = "codigo otras_prestaciones otros_ingresos pensiones desempleo sueldos leading_type"
    result = run(income.income_wide_table, columns, income_observations=rows)
    assert_same_rows(result, [(1, 1.0, 2.0, 40.0, None, 40.0, PENSIONS)])


def test_income_series_outliers(run):
    series_by_code = {
        1: [10, 11, 12, 13, 14, 120],
        2: [10, 10, 10, 10, 99],
        3: [10, 11, 12, 99],
    }
    rows = [
        row
        for code, series in series_by_code.items()
        for row in make_yearly_series(code, dict(enumerate(series, start=2015)))
    ]
    result = run(
        income.income_series_outliers,
        "codigo anio valor median_valor mad score",
        income_observations=rows,
    )
    assert_same_rows(result, [(1, 2020, 120.0, 12.5, 1.5, 107.5 / (1.4826 * 1.5))])


def test_income_series_gap_fill(run):
    rows = (
        make_yearly_series(1, {2016: 10, 2017: NAN, 2020: 18})
        + make_yearly_series(2, {2019: 5})
        + make_yearly_series(3, {2022: 7})
    )
    result = run(
        income.income_series_gap_fill,
        "codigo anio valor filled",
        income_observations=rows,
    )
    observed = [
        (1, 2016, 10.0, False),
        (1, 2020, 18.0, False),
        (2, 2019, 5.0, False),
        (3, 2022, 7.0, False),
    ]
    assert_same_rows(result, [*observed, (1, 2019, 16.0, True)])


def test_income_trend_forecast(run):
    rows = make_yearly_series(
        1, {2018: 1, 2019: 3, 2021: 3, 2022: 9}
    ) + make_yearly_series(2, {2020: 1, 2021: 2, 2022: 3})
    result = run(
        income.income_trend_forecast,
        "codigo anio forecast years_used",
        income_observations=rows,
    )
    assert_same_rows(result, [(1, 2023, 4 + 3 * 1.6, 4), (1, 2024, 4 + 4 * 1.6, 4)])


def test_education_shares_by_group(run):
    rows = [
        people(11, "A", 1),
        people(11, "B", 3, nationality=None),
        people(11, "A", None, "Mujeres"),
    ]
    rows += [people(11, "A", 50, "Total"), people(11, "No cursa estudios", 50)]
    columns = "breakdown grupo nivel_estudios valor total_grupo porcentaje"
    expected = [
        ("sexo", "Hombres", "A", 1, 4, 25.0),
        ("sexo", "Hombres", "B", 3, 4, 75.0),
    ]
    expected += [
        ("sexo", "Mujeres", "A", 0, 0, None),
        ("nacionalidad", "Española", "A", 1, 1, 100.0),
    ]
    assert_same_rows(
        run(education.education_shares_by_group, columns, education_counts=rows),
        expected,
    )


def test_education_territory_rollup(run):
    rows = [
        people(11, "A", 1),
        people(13, "B", 3),
        people(24, "A", 1),
        people(99, "A", 50),
    ]
    columns = "tier area nivel_estudios valor porcentaje"
    result = run(education.education_territory_rollup, columns, education_counts=rows)
    expected_by_tier = {
        "municipio": [
            ("11", "A", 1, 100.0),
            ("13", "B", 3, 100.0),
            ("24", "A", 1, 100.0),
        ],
        "isla": [
            ("Norte", "A", 1, 100.0),
            ("Sur", "A", 1, 25.0),
            ("Sur", "B", 3, 75.0),
        ],
        "provincia": [("1", "A", 1, 25.0), ("1", "B", 3, 75.0), ("2", "A", 1, 100.0)],
        "region": [("Canarias", "A", 2, 40.0), ("Canarias", "B", 3, 60.0)],
    }
    assert_same_rows(
        result,
        [
            (tier, *row)
            for tier, tier_rows in expected_by_tier.items()
            for row in tier_rows
        ],
    )


def test_indicator_long_table(run):
    result = run(
        education.indicator_long_table,
        "source codigo indicator porcentaje people published_at",
        income_observations=[
            make_observation(1, 9),
            make_observation(1, 7, published=2),
        ],
        education_counts=[people(2, "A", 1), people(2, "B", 3), people(2, "Total", 4)],
    )
    shares = [
        ("education", 2, "A", 25.0, 1, None),
        ("education", 2, "B", 75.0, 3, None),
    ]
    assert_same_rows(result, [("income", 1, PENSIONS, 7.0, None, day(2)), *shares])


def test_income_education_correlation(run):
    census = [
        people(code, level, total)
        for code in (1, 2, 3)
        for level, total in (("A", code), ("B", 10 - code))
    ]
    rows = [
        make_observation(1, 10),
        make_observation(2, 30),
        make_observation(3, 20),
        *(make_observation(code, 5, kind=WAGES) for code in (1, 2, 3)),
    ]
    result = run(
        education.income_education_correlation,
        "tipo_renta nivel_estudios municipalities correlation",
        income_observations=rows,
        education_counts=[*census, people(1, "C", 0), people(2, "C", 0)],
    )
    zero_variance_rows = [(WAGES, "A", 3, None), (WAGES, "B", 3, None)]
    assert_same_rows(
        result, [(PENSIONS, "A", 3, 0.5), (PENSIONS, "B", 3, -0.5), *zero_variance_rows]
    )


def test_boundary_area_centroid(run):
    features = make_boundary_rows(
        (None, polygon(box(0, 0, 4)[::-1], box(0, 0, 2)[:-1])),
        (2, shape("Point", [1, 1])),
    )
    columns = "feature_id codigo area perimeter centroid_x centroid_y"
    result = run(boundaries.boundary_area_centroid, columns, boundaries=features)
    assert_same_rows(result, [(1, None, 12.0, 24.0, 7 / 3, 7 / 3)])


def test_island_outline_edges(run):
    east_triangle = polygon([[2, 0], [3, 0], [2, 1]])
    features = make_boundary_rows(
        *[(11, polygon(box(0, 0)))] * 2,
        (12, polygon(box(1, 0))),
        (13, east_triangle),
        (99, polygon(box(0, 1))),
    )
    outlines = {
        ("Norte", 11): [(0, 0, 1, 0), (0, 0, 0, 1), (0, 1, 1, 1)],
        ("Norte", 12): [(1, 0, 2, 0), (2, 0, 2, 1), (1, 1, 2, 1)],
        ("Sur", 13): [(2, 0, 3, 0), (2, 0, 2, 1), (2, 1, 3, 0)],
    }
    result = run(
        boundaries.island_outline_edges, "isla codigo x1 y1 x2 y2", boundaries=features
    )
    assert_same_rows(
        result,
        [
            (*key, *map(float, edge))
            for key, edges in outlines.items()
            for edge in edges
        ],
    )


@pytest.fixture
def four_in_a_row():
    values_by_kind = {
        PENSIONS: [0, 0, 10, 10, 77],
        WAGES: [0, 10, 0, 10],
        "Otros ingresos": [3, 3],
    }
    rows = [
        make_observation(code, value, kind=kind)
        for kind, values in values_by_kind.items()
        for code, value in enumerate(values)
    ]
    features = make_boundary_rows(
        *((code, polygon(box(x, 0))) for code, x in enumerate([0, 1, 2, 3, 9])),
        (0, polygon(box(0, 0))),
    )
    return {"income_observations": rows, "boundaries": features}


def test_income_spatial_autocorrelation(run, four_in_a_row):
    result = run(
        maps.income_spatial_autocorrelation,
        "tipo_renta municipalities pairs morans_i",
        **four_in_a_row,
    )
    assert_same_rows(
        result,
        [(PENSIONS, 4, 3, 1 / 3), (WAGES, 4, 3, -1.0), ("Otros ingresos", 2, 1, None)],
    )


def test_income_hot_spots(run, four_in_a_row):
    expected_by_kind = {
        PENSIONS: [
            (-1.0, -1.0, "cold"),
            (-1.0, 0.0, None),
            (1.0, 0.0, None),
            (1.0, 1.0, "hot"),
        ],
        WAGES: [(-1.0, 1.0, "outlier"), (1.0, -1.0, "outlier")] * 2,
        "Otros ingresos": [(None, None, None)] * 2,
    }
    result = run(
        maps.income_hot_spots,
        "tipo_renta codigo score neighbour_score pattern",
        **four_in_a_row,
    )
    assert_same_rows(
        result,
        [
            (kind, code, *row)
            for kind, rows in expected_by_kind.items()
            for code, row in enumerate(rows)
        ],
    )


def test_category_orders(run):
    result = run(
        layouts.category_orders,
        "dimension label row_count slot reverse_rank",
        income_observations=[
            make_observation(1, 1, kind=None, name=name)
            for name in ("a", "Á", "Z", "a", None)
        ],
        education_counts=[
            people("11 Alta", "A", 1),
            people("24 Alta", None, 1),
            (None, *people(0, "A", 1)[1:]),
        ],
    )
    expected_income = [
        ("territorio", "Z", 1, 0, 2),
        ("territorio", "a", 2, 1, 1),
        ("territorio", "Á", 1, 2, 0),
    ]
    expected_education = [
        ("municipio", "Alta", 2, 0, 1),
        ("municipio", "nan", 1, 1, 0),
        ("nivel_estudios", "A", 2, 0, 0),
    ]
    assert_same_rows(result, expected_income + expected_education)


def test_boundary_ring_check(run):
    self_intersecting_ring = [[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]
    multipolygon = shape(
        "MultiPolygon",
        [[box(0, 0)], [self_intersecting_ring, [[1, 1], [2, 2], [1, 1]]]],
    )
    features = make_boundary_rows(
        (1, polygon(box(0, 0, 4), box(1, 1)[:-1])),
        (None, multipolygon),
        (3, polygon([])),
    )
    columns = (
        "feature_id polygon_idx ring_idx positions too_short is_open self_crossing"
    )
    expected = [(1, 0, 1, 4, False, True, False), (2, 1, 0, 5, False, False, True)]
    expected += [(2, 1, 1, 3, True, False, False), (3, 0, 0, 0, True, False, False)]
    assert_same_rows(
        run(boundaries.boundary_ring_check, columns, boundaries=features), expected
    )


def test_boundary_overlaps(run):
    with_hole = polygon(box(0, 0, 6), box(1, 1))
    nested = polygon(box(1, 1, 2))
    adjacent = polygon(box(6, 0))
    features = make_boundary_rows(
        (1, with_hole), (2, nested), (3, adjacent), (3, adjacent)
    )
    result = run(
        boundaries.boundary_overlaps, "feature_id hidden_by area", boundaries=features
    )
    assert_same_rows(result, [(1, 2, 3.0), (3, 4, 1.0)])


def test_boundary_crosswalk(run):
    def make_boundary_file(file_id, *entries):
        features = [
            ({"codigo": code}, {"type": "Polygon", "coordinates": [ring]})
            for code, ring in entries
        ]
        return file_id, "file", day(9 - file_id), feature_collection(*features)

    old_boundaries = make_boundary_rows(
        (1, polygon(box(0, 0, 4, 2))),
        (2, polygon(box(3, 0, 3, 2)[::-1])),
        (None, polygon(box(0, 0))),
    )
    new_entries = [(7, box(0, 0, 2)), (2, box(2, 0, 3, 2)), (9, box(6, 0))]
    result = run(
        boundaries.boundary_crosswalk,
        "old_codigo new_codigo common_area old_area new_area weight",
        boundaries=old_boundaries,
        boundary_files=[
            make_boundary_file(3, (7, box(4, 0, 1, 3))),
            make_boundary_file(1, *new_entries),
            make_boundary_file(2, *new_entries),
            (4, "cut", day(1), "{"),
        ],
    )
    expected = [(1, 7, 3.0, 5.0, 7.0, 0.6), (1, 2, 2.0, 5.0, 4.0, 0.4)]
    assert_same_rows(
        result, [*expected, (2, 2, 2.0, 6.0, 4.0, 1 / 3), (2, 7, 2.0, 6.0, 7.0, 1 / 3)]
    )


def test_late_arriving_extract_preserves_existing_log_entries(run):
    existing_rows = [
        make_observation(1, 5, published=5, note="b"),
        make_observation(1, 5, published=5, note="a"),
        make_observation(2, 6, extract=2),
    ]
    logs = [
        sorted(
            collect_rows(
                run(
                    extracts.observation_log,
                    "entry_id territorio_code nota",
                    income_observations=rows,
                )
            )
        )
        for rows in (
            existing_rows,
            [*existing_rows, make_observation(0, 4, published=1, extract=3)],
        )
    ]
    assert logs[0] == [("0", "1", "a"), ("1", "1", "b"), ("2", "2", None)]
    assert logs[1] == [*logs[0], ("3", "0", None)]


def test_year_dodged_bars(run):
    entries = [
        (10, 2022),
        (60, 2022, WAGES),
        (70, 2023, WAGES),
        (70, 2023, WAGES),
        (NAN, 2023),
        (5, None),
    ]
    rows = [
        *(make_observation("ES70", *entry, name="Canarias") for entry in entries),
        make_observation(11, 1, 2021),
    ]
    result = run(
        layouts.year_dodged_bars,
        "anio valor x_pos slot xmin xmax fill_slot",
        income_observations=rows,
    )
    expected = [("2022", 10.0, 1, 1, 0.55, 1.0, 0), ("2022", 60.0, 1, 2, 1.0, 1.45, 1)]
    expected += [("nan", 5.0, 3, 1, 2.55, 3.45, 0)]
    assert_same_rows(result, expected + [("2023", 70.0, 2, 1, 1.55, 2.45, 1)] * 2)


def test_education_stacked_bars(run):
    entries = [
        ("Alta", "A", 10),
        ("Alta", "B", 30),
        ("Alta", "Total", 40),
        ("12 Baja", "B", 5),
        ("Cala", "A", 0),
    ]
    columns = "municipio municipio_rank nivel_estudios fill_slot y_start y_end"
    result = run(
        layouts.education_stacked_bars,
        columns,
        education_counts=[people(*entry) for entry in entries],
    )
    expected = [
        ("Alta", 2, "B", 1, 0.0, 75.0),
        ("Alta", 2, "A", 0, 75.0, 100.0),
        ("Baja", 1, "B", 1, 0.0, 100.0),
    ]
    assert_same_rows(result, expected)


def test_choropleth_panels_and_breaks(run):
    multipolygon = shape("MultiPolygon", [[box(0, 0)], [box(4, 1, 2)]])
    point = shape("Point", [9, 9])
    rows = [
        make_observation(11, 10),
        make_observation("11_a", 30),
        make_observation(12, NAN),
        make_observation(13, 99),
        make_observation(12, 50.5, kind=WAGES),
    ]
    tables = {
        "boundaries": make_boundary_rows(
            (11, multipolygon), (12, polygon(box(-1, 0))), (13, point)
        ),
        "income_observations": rows,
    }
    columns = "panel min_x max_x max_y pieces filled_pieces min_valor max_valor"
    result = run(layouts.choropleth_panels, columns, **tables)
    fills = {3: (2, 10.0, 30.0), 5: (1, 50.5, 50.5)}
    assert_same_rows(
        result,
        [
            (panel, -1.0, 6.0, 3.0, 3, *fills.get(panel, (0, None, None)))
            for panel in range(1, 6)
        ],
    )

    legends = run(
        layouts.choropleth_panel_breaks, "scale categoria break_idx label", **tables
    ).filter("scale = 'fill'")
    expected = [
        ("fill", PENSIONS, *tick) for tick in enumerate(["10", "15", "20", "25", "30"])
    ]
    assert_same_rows(legends, [*expected, ("fill", WAGES, 0, "50.5")])


def test_island_income_by_year(run):
    rows = [
        make_observation(11, 10),
        make_observation(11, 20, published=2),
        make_observation(12, 50),
        make_observation(13, 7),
        make_observation(24, None),
        make_observation(99, 1),
    ]
    columns = "isla municipalities mean_valor median_valor min_valor max_valor"
    result = run(income.island_income_by_year, columns, income_observations=rows)
    assert_same_rows(
        result, [("Norte", 2, 35.0, 35.0, 20.0, 50.0), ("Sur", 1, 7.0, 7.0, 7.0, 7.0)]
    )


def test_education_raking(run):
    targets = {(11, "A"): 10, (11, "B"): 20, (12, "A"): 30, (12, "B"): 40}
    rows = [people(*cell, total, period="2024") for cell, total in targets.items()]
    rows += [*(people(*cell, 5) for cell in targets), people(11, "C", 9)]
    result = run(
        education.education_raking,
        "codigo nivel_estudios estimate",
        education_counts=rows,
    )
    assert_same_rows(
        result, [(11, "A", 12.0), (11, "B", 18.0), (12, "A", 28.0), (12, "B", 42.0)]
    )


def test_boundary_vertices(run):
    with_hole = polygon([[0, 0], [9, 0, 7], [0, 9]], box(1, 1))
    multipolygon = shape("MultiPolygon", [[[[1, 2]]], [[[3, 4]]]])
    features = make_boundary_rows(
        (11, shape("Point", [5, 5])), (12, with_hole), (None, multipolygon)
    )
    result = run(
        boundaries.boundary_vertices,
        "poly_id vertex_idx codigo x y",
        boundaries=features,
    )
    expected = [("1", 0, 12, 0.0, 0.0), ("1", 1, 12, 9.0, 0.0), ("1", 2, 12, 0.0, 9.0)]
    assert_same_rows(
        result, [*expected, ("2", 0, None, 1.0, 2.0), ("3", 0, None, 3.0, 4.0)]
    )


def test_choropleth_geojson_export(run):
    result = run(
        maps.choropleth_geojson_export,
        "feature_id codigo geometry_type positions pensiones sueldos",
        boundaries=make_boundary_rows(
            (11, polygon(box(0, 0, 3), box(1, 1))),
            (12, shape("Point", [0, 0])),
            (None, polygon(box(5, 5))),
        ),
        income_observations=[
            make_observation(11, 10),
            make_observation(11, 20, published=2),
            make_observation(11, 70, 2022, WAGES),
            make_observation(12, 1),
        ],
    )
    assert_same_rows(
        result,
        [(1, 11, "Polygon", 10, 20.0, None), (3, None, "Polygon", 5, None, None)],
    )


def test_csv_exports(run):
    rows = [
        make_observation("011", 1.5, name=' Al,"ta" ', note="a\nb"),
        make_observation("NA", NAN, year=None),
    ]
    columns = "territorio_es territorio_code time_period_code obs_value nota"
    result = run(extracts.income_csv_export, columns, income_observations=rows)
    assert_same_rows(
        result,
        [(' Al,"ta" ', "011", 2023, 1.5, "a\nb"), ("Alta", None, None, None, None)],
    )
    register = [("07", "1", "Norte; Sur", "003", "0", "N/A")]
    result = run(
        extracts.register_csv_export, "cpro isla cmun nombre", territories=register
    )
    assert_same_rows(result, [("07", "Norte; Sur", "003", None)])


def test_income_as_of(run):
    entries = [
        (11, 10, 1),
        (11, 20, 2),
        (11, 30, 3),
        (12, 5, 3),
        (13, 7, 1),
        (13, None, 2),
    ]
    rows = [
        make_observation(code, value, published=published)
        for code, value, published in entries
    ]
    result = run(
        partial(extracts.income_as_of, moment="2024-01-02"),
        "codigo valor",
        income_observations=rows,
    )
    assert_same_rows(result, [(11, 20.0), (13, 7.0)])


def test_published_aggregates(run):
    rows = [
        make_observation("ES70", value, published=published)
        for published, value in enumerate([30, 20, NAN], start=1)
    ]
    rows += [
        make_observation("ES701", 5),
        make_observation("ES701", 6),
        make_observation(11, 1),
        make_observation("es70", 1),
    ]
    result = run(
        extracts.published_aggregates, "territorio_code valor", income_observations=rows
    )
    assert_same_rows(result, [("ES70", 20.0), ("ES701", 6.0)])


def test_territory_axis_labels(run):
    rows = [
        make_observation(11, None, name=name)
        for name in ("Tinajo", "Tías", None, "arico", "Tías")
    ]
    result = run(
        extracts.territory_axis_labels, "territorio_es", income_observations=rows
    )
    assert collect_rows(result) == [("arico",), ("Tías",), ("Tinajo",)]


def test_census_section_shares(run):
    rows = [
        people(11, "Total", total, sex)
        for total, sex in ((30, "Hombres"), (10, "Mujeres"), (40, "Total"))
    ]
    rows += [
        people(11, "Total", 120, section=2),
        people(11, "A", 7),
        people(12, "Total", None),
    ]
    columns = "codigo seccion_id people total_municipio porcentaje"
    result = run(extracts.census_section_shares, columns, education_counts=rows)
    assert_same_rows(
        result, [(11, 1, 40, 160, 25.0), (11, 2, 120, 160, 75.0), (12, 1, 0, 0, None)]
    )


def test_education_chart_rows(run):
    rows = [
        people("11 Alta", "Primera etapa de Educación Secundaria y similar", 3),
        people(11, "No cursa estudios", 9),
    ]
    rows += [
        people(11, "A", 4, period="2022"),
        people(7, "A", None, period="2023-12-31 23:59:59"),
    ]
    rows += [(*people(11, "A", 4)[:-2], "38", 1)]
    result = run(
        extracts.education_chart_rows,
        "municipio nivel_estudios fecha valor",
        education_counts=rows,
    )
    year_start = datetime(2023, 1, 1)
    year_end = datetime(2023, 12, 31, 23, 59, 59)
    assert_same_rows(
        result,
        [
            ("Alta", "Secundaria (primera etapa)", year_start, 3),
            ("", "A", year_end, None),
        ],
    )


def test_income_year_overwrite(run):
    rows = [
        make_observation(35001, value, year)
        for value in (5, 5, NAN)
        for year in (2022, 2023, None)
    ]
    rows += [make_observation("07001", None), make_observation("ES70", 1)]
    result = run(
        stores.income_year_overwrite,
        "anio provincia row_count valor_sum",
        income_observations=rows,
    )
    assert_same_rows(
        result, [(2022, "35", 3, 10.0), (2023, "35", 1, 5.0), (2023, "other", 1, 1.0)]
    )


REPORT_TABLES = {
    "income_observations": [
        make_observation("ES70", 20, name="Canarias"),
        make_observation("ES70", 21, None, name="Canarias"),
        make_observation(11, 10),
        make_observation(12, 30, name="Baja"),
        make_observation(12, 40, 2022, name="Baja"),
        make_observation(13, 50, 2022, "Rentas", "Cala"),
    ],
    "boundaries": make_boundary_rows(
        (11, polygon(box(0, 0))), (13, polygon(box(1, 0)))
    ),
    "education_counts": [
        people("11 Alta", "A", 10),
        people("11 Alta", "B", 30),
        people("13 Cala", "A", 1, period="31/12/2022"),
        *(
            people("13 Cala", *level_count, period="2022")
            for level_count in (("B", 3), ("No cursa estudios", 4), ("C", 9))
        ),
    ],
}


def test_report_from_tables(run):
    result = run(
        partial(report.report_from_tables, island="Norte"),
        "analysis row_count valor_sum",
        **REPORT_TABLES,
    )
    expected = [
        ("income_trend", 1, 20.0),
        ("income_by_year_label", 2, 41.0),
        ("income_choropleth", 50, 50.0),
    ]
    assert_same_rows(
        result,
        [
            *expected,
            ("island_income_composition", 2, 40.0),
            ("education_level_shares", 2, 40.0),
        ],
    )


def test_report_applies_settings_file(run, tmp_path):
    settings = {
        "territory": "Baja",
        "island": "Sur",
        "year": 2022,
        "categories": ["Rentas"],
    }
    settings |= {
        "period_formats": ["dd/MM/yyyy"],
        "level_names": {"B": "A"},
        "excluded_levels": ["C"],
    }
    (tmp_path / "edition.json").write_text(json.dumps(settings))
    job = partial(report.configured_report_run, settings=str(tmp_path / "edition.json"))
    expected = [
        ("income_trend", PENSIONS, 2, 70.0, 0.0),
        ("income_by_year_label", PENSIONS, 2, 70.0, 0.0),
        ("income_choropleth", "Rentas", 10, 250.0, 0.0),
        ("island_income_composition", "Rentas", 1, 50.0, 0.0),
        ("education_level_shares", "A", 1, 4.0, 50.0),
        ("education_level_shares", "No cursa estudios", 1, 4.0, 50.0),
    ]
    assert_same_rows(
        run(job, "analysis label row_count valor_sum porcentaje_sum", **REPORT_TABLES),
        expected,
    )
