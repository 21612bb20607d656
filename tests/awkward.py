"""A small edge-case dataset. All names, values and corrupt files in it are synthetic."""

import random
from datetime import datetime
from pathlib import Path

from islario.domain.vocabulary import INCOME_TYPES, SHORT_LEVEL_NAMES
from tests.builders import (
    INCOME_HEADER,
    REGISTER_HEADER,
    SHEET_HEADER,
    collection,
    feature_collection,
    polygon,
    shape,
    workbook,
    write_table,
)

NAN = float("nan")

TERRITORIES = [
    ("35", "352", "Gran Canaria", "001", "7", "Agaete"),
    ("35", "352", "Gran Canaria", "002", "2", "Agüimes"),
    ("35", "352", "Gran Canaria", "003", "1", "Agaete"),
    ("35", "353", "Lanzarote", "004", "9", "Agaete"),
    ("35", "353", "Lanzarote", "005", "9", "Tías"),
    ("07", "071", "Otra", "006", "0", ' San Bartolomé; "el Viejo"'),
    ("38", "384", "Tenerife", "x07", "2", "Adeje"),
]

# The second timestamp falls in a DST gap in the test time zone, and the third is just before midnight.
_TIMESTAMPS = [
    datetime(2023, 6, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 30, 23, 59),
    datetime(2024, 5, 1),
]
_CODES = ["35001", "35002", "35003", "35004", "35005", "07006"]
_EDGE_CASE_CODES = [
    "035001",
    "35002_2007",
    "35002_",
    "35002_a_b",
    "ES70",
    "ES70_1",
    "es70",
    " 35001",
    "35001\n",
    "+35001",
    "３５００１",
    "",
    "_35001",
    "9" * 18,
    "9" * 19,
    "3",
    None,
]
_NAMES = [
    "Canarias",
    "Canarias",
    "canarias",
    "Agaete",
    "Agüimes",
    "AGUIMES ",
    "Agaetes",
    "Ti\N{COMBINING ACUTE ACCENT}as",
    "Tías",
    "Adeje",
    "Lejos de todo",
    "",
    None,
]
_LABELS = [
    "35001 Agaete",
    "35002 Agüimes",
    "35003 Agaete",
    "\t35004\N{NO-BREAK SPACE}Villa 2 Alta\N{IDEOGRAPHIC SPACE}",
    "35005 Tías",
    "35005 Tinajo",
    "07006 San  Bartolomé",
    "３５００１ Agaete",
    "9" * 19 + " Largo",
    "Sin código",
    "12",
    None,
]
_PERIODS = [
    "2023",
    "2023-01-01",
    "2023-03-12 02:30:00",
    "2023-12-31T23:59:59",
    "2024-02-29",
    "2024",
    "2024-01-01",
    "2022-07-01",
]
_EDGE_CASE_PERIODS = [
    "2023-02-29",
    "2023-1-1",
    "2023-01",
    " 2023",
    "2023\n",
    "2023-01-01 24:00:00",
    "2023-01-01T00:00:00Z",
    None,
]
_LEVELS = [
    *SHORT_LEVEL_NAMES,
    "Sin información",
    "Educación superior",
    "Total",
    "total",
    "No cursa estudios",
    None,
]


def _make_observation_rows() -> list[tuple]:
    rng = random.Random(1)
    regular_rows = [
        (
            rng.choice(_NAMES),
            code,
            year,
            income_type,
            round(rng.uniform(1, 40), 1),
            None,
            rng.randint(1, 9),
            _TIMESTAMPS[0],
        )
        for code in _CODES
        for year in (1990, 2018, 2019, 2021, 2022, 2023, 2024)
        for income_type in INCOME_TYPES
        if rng.random() < 0.85
    ]
    edge_case_rows = [
        (
            rng.choice(_NAMES),
            rng.choice(_CODES + _EDGE_CASE_CODES),
            rng.choice([2022, 2023, 2023, 2023, None]),
            rng.choice([*INCOME_TYPES, "pensiones", "Ánimo", None]),
            rng.choice([NAN, None, 0.0, -3.5, 12.25, 12.25, 19.0, 250.0]),
            rng.choice([None, 'says "hi", twice', "two\nlines", " NA"]),
            rng.randint(1, 9),
            rng.choice(_TIMESTAMPS),
        )
        for _ in range(400)
    ]
    nan_only_rows = [
        ("Agaete", "44001", 2023, "Pensiones", NAN, None, 9, _TIMESTAMPS[1])
    ]
    # Ten municipalities with every income type present, but only seven distinct income mixes.
    complete_rows = [
        (
            "Lejos de todo",
            str(50_000 + i),
            2023,
            income_type,
            float((i % 7 + 2) ** type_index % 37),
            None,
            5,
            _TIMESTAMPS[2],
        )
        for i in range(10)
        for type_index, income_type in enumerate(INCOME_TYPES)
    ]
    return (
        regular_rows
        + edge_case_rows
        + edge_case_rows[:40]
        + nan_only_rows
        + complete_rows
    )


def _make_census_rows() -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            rng.choice(_LABELS),
            rng.choice(["Hombres", "Mujeres", "Total", None]),
            rng.choice(["Española", "Extranjera", "Total", None]),
            rng.choice(_LEVELS),
            rng.choice(_PERIODS * 3 + _EDGE_CASE_PERIODS),
            rng.choice([None, 0, -2, 3, 7, 40]),
            rng.choice(["35", "35.0", "35", "38", None]),
            rng.randint(1, 3),
        )
        for _ in range(1500)
    ] + [
        (
            "35099 Vacío",
            "Hombres",
            "Española",
            "Educación superior",
            "2023",
            None,
            "35",
            4,
        )
    ]


def _cell(column: int, row: int) -> list[list[float]]:
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [[(column + dx) / 32, (row + dy) / 32] for dx, dy in corners]


def _make_boundary_rows() -> list[tuple]:
    inner_ring = [[0.011, 0.012], [0.021, 0.012], [0.012, 0.023], [0.011, 0.012]]
    entries = [
        (35001, polygon(_cell(0, 0), inner_ring)),
        (35002, shape("MultiPolygon", [[_cell(1, 0)[::-1]], [], [[]], [inner_ring]])),
        (35003, polygon([[x, y, 9] for x, y in _cell(2, 0)[:-1]])),
        (
            35004,
            collection(
                shape("Point", [9, 9]),
                None,
                shape("MultiPolygon", [[_cell(0, 1)], [_cell(-2, -2)]]),
            ),
        ),
        (
            35004,
            collection(
                shape("Polygon", "[[1,2]]"),
                shape("GeometryCollection", None),
                polygon(_cell(1, 1)),
            ),
        ),
        (35005, polygon(_cell(2, 1))),
        (35005, polygon(_cell(2, 1))),
        (88001, polygon(_cell(2, 1))),
        (88002, polygon(_cell(2, 2))),
        (
            None,
            polygon(
                [[0.2, 0.2], [0.263, 0.251], [0.262, 0.201], [0.201, 0.232], [0.2, 0.2]]
            ),
        ),
        (7006, polygon([[1, 1], [1, 1], [1.001, 1], [1, 1]])),
        (7006, polygon([], inner_ring)),
        (7007, polygon()),
        (7008, shape("MultiPoint", [[1, 2], [3, 4]])),
        (7008, shape("MultiLineString", [[[1, 2], [3, 4]], []])),
        (7008, shape("LineString", [])),
        (7008, shape("Point", [])),
        (7009, shape("Polygon", '[[[0,0],[1,"1"],[1,0]]]')),
        (7009, shape("Polygon", "[[[0,0],[1,null],[1,0]]]")),
        (7009, shape("Polygon", "[[[0,0],[1,1],[1,0]]] and more")),
        (7009, shape("MultiPolygon", "[[[[0,0],[1,1]")),
        (7009, shape("Circle", [0, 0])),
        (7009, shape("Polygon", None)),
        (7009, shape(None, [0, 0])),
        (7009, collection()),
        (7009, None),
    ]
    rows = [
        (7 * index - 20, code, f'Sitio "{index}" ñ', geometry)
        for index, (code, geometry) in enumerate(entries)
    ]
    return rows[::-1]


_SQUARE = {"type": "Polygon", "coordinates": [_cell(0, 0)]}
_INCOME_FILE = (
    f"{INCOME_HEADER}\nCanarias,ES70,2023,Pensiones,20.5\nCanarias,ES70,,Pensiones,1\nAgaete,35001,2023,Pensiones,25\n"
    'Agaete,35001,2023,Otros ingresos,NA\nAgüimes,35002_2007,2025,Pensiones,-0.5\nAgaete,35001,2023,Pensiones,"12,5"\n'
    "Agaete,s/c,2023,Pensiones,3\ntoo,few\n"
)
_SHEET_ROW = ["35005 Tías", "Hombres", "Española", "Educación superior", 44927, 10]

DELIVERIES = {
    "income_files": [
        _INCOME_FILE,
        _INCOME_FILE,
        "\N{BYTE ORDER MARK}NOTA,OBS_VALUE,MEDIDAS#es,TIME_PERIOD_CODE,TERRITORIO_CODE,TERRITORIO#es\r\n\r\n"
        '"a ""b"",\r\nc",7.5,Pensiones,2023,35001, Agaete\r\n,1,Pensiones,2024(p),35001,Agaete',
        f'{INCOME_HEADER}\nAgaete,35001,2023,Pensiones,99\n"cut off',
        INCOME_HEADER,
        "",
    ],
    "territory_files": [
        f"{REGISTER_HEADER}\n35;352;Gran Canaria;001;7;Agaete\n35;352;Gran Canaria;002;2;Nuevo\n35;352;;009;1;Falta\n",
        f"{REGISTER_HEADER}\n35;352;Gran Canaria;002;2;Viejo\n35;1;Otra;2;0;Alta\n35;1;Otra;2;0;Álta\n1;2;3\n",
        REGISTER_HEADER.replace(";", ",") + "\n35,352,Gran Canaria,001,7,Coma\n",
    ],
    "boundary_files": [
        feature_collection(
            ({"codigo": "035001", "nombre": 'Añ"o'}, _SQUARE), (None, None)
        ),
        feature_collection(
            (
                {"codigo": 3.5, "nombre": 5},
                {"type": "GeometryCollection", "geometries": [_SQUARE]},
            )
        ),
        feature_collection(({"codigo": 35002}, _SQUARE))[:-2],
        feature_collection(),
        '{"type": "Feature"}',
    ],
    "education_workbooks": [
        workbook([SHEET_HEADER, _SHEET_ROW, ["38001 Adeje", *_SHEET_ROW[1:]]]),
        workbook(
            [
                [*SHEET_HEADER, "codigo_provincia"],
                [*_SHEET_ROW, 35],
                [*_SHEET_ROW, 38],
                _SHEET_ROW,
            ]
        ),
        workbook([SHEET_HEADER]),
        b"not a workbook",
    ],
}


def tables() -> dict[str, list[tuple]]:
    """Return the rows of all eight tables. File publication order is the reverse of arrival order."""
    archives = {
        name: [
            (n, "same name", datetime(2025, 1, 20 - n), content)
            for n, content in enumerate(contents, start=1)
        ]
        for name, contents in DELIVERIES.items()
    }
    return {
        "territories": TERRITORIES,
        "income_observations": _make_observation_rows(),
        "education_counts": _make_census_rows(),
        "boundaries": _make_boundary_rows(),
        **archives,
    }


def write_data_folder(data_dir: Path, empty: bool = False) -> Path:
    for name, rows in tables().items():
        write_table(data_dir / f"{name}.parquet", name, [] if empty else rows)
    (data_dir / "income.csv").write_text(INCOME_HEADER if empty else _INCOME_FILE)
    (data_dir / "boundaries.geojson").write_text(
        feature_collection() if empty else DELIVERIES["boundary_files"][0]
    )
    return data_dir


def write_raw_files(data_dir: Path) -> Path:
    """Write each delivery as a directory of raw files partitioned by ``file_id``."""
    for name, contents in DELIVERIES.items():
        for file_id, content in enumerate(contents, start=1):
            path = data_dir / name / f"file_id={file_id}" / "año 2024+1.dat"
            path.parent.mkdir(parents=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
    return data_dir
