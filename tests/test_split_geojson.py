"""Tests that split reads of GeoJSON files match whole-file reads. The malformed files are synthetic."""

import json
import random

import pytest

from islario.domain.records import boundary_properties, boundary_records
from islario.plans import ingest, report
from islario.sources.deliveries import read_files
from islario.sources.geojson import read_geojson_in_splits
from islario.sources.split_json import split_json
from tests import awkward
from tests.builders import box, feature_collection
from tests.support import assert_same_rows, collect_rows, session_with_conf

_NAMES = [
    "Tías",
    "}",
    '"}',
    "\\",
    '\\"},{"',
    "]}",
    "[[{",
    '{"type":"Feature"},' * 9,
    "\\\\}",
    "a,b",
    "🙂\n",
    None,
]


def make_edge_case_features(seed, count):
    rng = random.Random(seed)
    square = {"coordinates": [box(0.25, -1e-7)], "type": "Polygon"}
    shapes = [
        square,
        {"type": "GeometryCollection", "geometries": [square, None]},
        {"type": "Point"},
        None,
    ]
    return [
        {
            "geometry": rng.choice(shapes),
            "properties": {"nombre": rng.choice(_NAMES), "codigo": i, "features": [{}]},
        }
        for i in range(count)
    ]


def make_valid_files():
    features = make_edge_case_features(0, 14)
    type_member = {"type": "FeatureCollection"}
    extras = {
        "name": '"features":[{}, {',
        "bbox": [0, 1, 2, 3],
        "crs": {"features": features[:3], "a": {}},
        "no": [],
    }
    return [
        json.dumps({**type_member, "features": features}, separators=(",", ":")),
        json.dumps(
            {**extras, "features": features[:5], "more": features[:4], **type_member},
            indent=1,
        )
        + "\r\n",
        json.dumps(
            {**type_member, "features": [None, 7, "}", [features[0]], {}]},
            ensure_ascii=False,
        ),
        json.dumps({"features": features[:4]})[:-1]
        + ',"type":"FeatureCollection","f\\u0065atures":[ {} ]}',
        " " * 300 + '{"type":"FeatureCollection","features":[' + " " * 300 + "]}",
    ]


def make_malformed_files():
    valid = make_valid_files()[0]
    feature = json.dumps(make_edge_case_features(1, 1)[0])
    template = '{"type":"FeatureCollection","features":[%s]}'
    return [
        *(
            valid[:-1],
            valid[:-2],
            valid + "}",
            valid + valid,
            f"{valid}\n{valid}",
            f"[{valid}]",
            valid + "x",
            valid[:-2] + "}}",
        ),
        *(
            template % body
            for body in (
                f"{feature},",
                f",{feature}",
                f"{feature}, ,{feature}",
                feature * 2,
                ",",
            )
        ),
        "\N{BYTE ORDER MARK}" + valid,
        valid[:-1] + ',"other":[{"a":1},{"b":01}]}',
        valid[:-1] + ',"other":{"a":{},"b":{},}}',
        valid[:-1] + ',"other":{"a":{},{},"c":{}}}',
        valid.replace('"codigo":11', '"codigo":NaN'),
        valid.replace('"codigo":3', 'codigo":3').replace('"codigo":11', 'codigo":11'),
        valid.replace("FeatureCollection", "Topology"),
        valid.replace("FeatureCollection", "Topology").replace(
            '"codigo":11', '"codigo":1 1'
        ),
        *(
            '{"type":"FeatureCollection","features":{"a":1}}',
            "}",
            "a,b\n1,2\n",
            " ",
            "",
        ),
    ]


def make_mutated_files(count):
    """Yield copies of a valid file with one or two characters mutated. Some may still be valid."""
    rng = random.Random(2)
    valid = json.dumps(
        {"type": "FeatureCollection", "features": make_edge_case_features(3, 3)}
    )
    for _ in range(count):
        chars = list(valid)
        for idx in rng.sample(range(len(valid)), rng.randint(1, 2)):
            chars[idx] = rng.choice(['"', "\\", "[", "]", "{", "}", ",", " ", ""])
        yield "".join(chars)


def session_with_split_size(spark, split_bytes, batch_lines=10_000):
    settings = {
        "files.maxPartitionBytes": split_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    return session_with_conf(
        spark, settings | {"files.openCostInBytes": 1, "files.maxPartitionNum": 8}
    )


def is_feature_collection(content: bytes) -> bool:
    try:
        document = json.loads(content.decode(), parse_constant=int)
        return document["type"] == "FeatureCollection" and isinstance(
            document["features"], list
        )
    except (ValueError, LookupError, TypeError):
        return False


@pytest.mark.parametrize(("part_bytes", "batch_lines"), [(53, 10_000), (700, 2)])
def test_split_read_matches_whole_file_read(spark, tmp_path, part_bytes, batch_lines):
    contents = [
        text.encode()
        for text in (
            *make_valid_files(),
            *make_malformed_files(),
            *make_mutated_files(120),
        )
    ]
    contents.append(
        make_valid_files()[0].encode().replace(b'"codigo":12', b'"c\xf3digo":12')
    )
    for idx, content in enumerate(contents):
        (tmp_path / str(idx)).write_bytes(content)
    whole_file_df = boundary_records(read_files(spark, tmp_path))
    split_df = read_geojson_in_splits(
        session_with_split_size(spark, part_bytes, batch_lines),
        tmp_path,
        boundary_properties(),
    )
    rows = split_df.collect()
    quarantined = sorted(int(row.file_name) for row in rows if row.reason)
    assert quarantined == [
        idx
        for idx, content in enumerate(contents)
        if not is_feature_collection(content)
    ]
    assert split_df.dtypes == whole_file_df.dtypes
    assert_same_rows(rows, whole_file_df)


def test_long_line_is_read_in_small_chunks_preserving_order(spark, tmp_path):
    long_linestring = {
        "type": "LineString",
        "coordinates": [[i / 7, 1.5] for i in range(230_000)],
    }
    entries = [
        ({"codigo": i}, {"type": "Polygon", "coordinates": [box(i, 0)]})
        for i in range(20_000)
    ]
    entries[9000] = {"codigo": 9000}, long_linestring
    (tmp_path / "boundaries.geojson").write_text(feature_collection(*entries))
    session = session_with_split_size(spark, 300_000)
    sizes = sorted(
        collect_rows(
            split_json(session, tmp_path / "boundaries.geojson").runs.selectExpr(
                "length(text)"
            )
        )
    )
    assert len(sizes) > 300 and sizes[-2] < (10_000,)
    loaded_df = ingest.large_boundary_geojson_load(session, tmp_path, tmp_path / "out")
    expected = [(i, i, 230_000 if i == 9000 else 5) for i in range(20_000)]
    assert (
        sorted(collect_rows(loaded_df.select("feature_idx", "codigo", "positions")))
        == expected
    )


def test_files_with_oversized_feature_or_header_are_quarantined(spark, tmp_path):
    contents = {
        "flat": feature_collection(
            ({}, {"type": "LineString", "coordinates": [[0, 1]] * 9000})
        ),
        "nested": feature_collection(({"a": [{}] * 9000}, None)),
        "sequence": '{"type":"Feature","properties":{},"geometry":null}\n' * 900,
        "fine": feature_collection(*[({}, None)] * 900),
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    records_df = read_geojson_in_splits(
        session_with_split_size(spark, 5000), tmp_path, {}, max_feature_bytes=1000
    )
    oversized = [
        (name, "has a feature or header of over 1000 bytes", 1)
        for name in ("flat", "nested", "sequence")
    ]
    assert_same_rows(
        records_df.groupBy("file_name", "reason").count(),
        [*oversized, ("fine", None, 900)],
    )


def test_job_output_matches_with_and_without_splits(spark, tmp_path):
    raw_dir = awkward.write_raw_files(tmp_path / "raw")
    session = session_with_split_size(spark, 4000)
    whole_file_df = ingest.ingest_boundary_geojson(spark, raw_dir, tmp_path / "whole")
    assert_same_rows(
        ingest.ingest_boundary_geojson(
            session, raw_dir, tmp_path / "split", split_files=True
        ),
        whole_file_df,
    )
    for folder, use_splits in (("whole", False), ("split", True)):
        report.report_full_run(
            spark, raw_dir, tmp_path / folder, split_boundary_files=use_splits
        )
    maps = [
        spark.read.parquet(str(tmp_path / mode / "report/current/income_choropleth"))
        for mode in ("whole", "split")
    ]
    assert_same_rows(*maps)
    assert maps[0].count() > 0


def test_split_audit_counts_features_and_detects_duplicate_files(spark, tmp_path):
    raw_dir = awkward.write_raw_files(tmp_path)
    valid = make_valid_files()[0]
    texts = [
        valid,
        valid + " ",
        valid.replace('"codigo":7', '"codigo":8'),
        valid,
        valid[:-1],
        "",
    ]
    for file_id, text in enumerate(texts, 900):
        (raw_dir / f"boundary_files/file_id={file_id}").mkdir()
        (raw_dir / f"boundary_files/file_id={file_id}/map").write_text(text)
    split_rows = ingest.source_file_audit(
        session_with_split_size(spark, 400, batch_lines=3), raw_dir, split_files=True
    ).collect()
    assert_same_rows(split_rows, ingest.source_file_audit(spark, raw_dir))
    added = sorted(row[1:] for row in split_rows if 900 <= row.file_id <= 904)
    assert added == [
        *((file_id, "ok", 14, None) for file_id in (900, 901, 902)),
        (903, "ok", 14, 900),
        added[-1],
    ]
    assert added[-1] == (904, "unreadable", None, None)


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="boundaries.geojson"):
        ingest.large_boundary_geojson_load(spark, tmp_path, tmp_path / "out")
