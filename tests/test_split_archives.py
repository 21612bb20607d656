"""Tests that split reads of archived files match whole-file reads. The malformed files are synthetic."""

import pytest
from pyspark.sql import functions as F

from islario.domain.records import INCOME_LAYOUT, boundary_properties, boundary_records
from islario.plans import ingest
from islario.sources import parts
from islario.sources.delimited import parse_delimited
from islario.sources.deliveries import read_files
from islario.sources.geojson import read_geojson_in_splits
from islario.sources.split_delimited import read_delimited_in_splits
from tests import awkward
from tests.builders import box, feature_collection, files
from tests.support import assert_same_rows, collect_rows
from tests.test_split_delimited import make_edge_case_csv
from tests.test_split_geojson import (
    session_with_split_size,
    is_feature_collection,
    make_mutated_files,
    make_valid_files,
    make_malformed_files,
)


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    """Return an archive writer, with the block size reduced so that each split spans several blocks."""

    def write_archive(*contents):
        files(spark, *contents).coalesce(1).write.parquet(
            str(tmp_path / "files.parquet")
        )
        return tmp_path / "files.parquet"

    monkeypatch.setattr(parts, "_BLOCK_BYTES", 40)
    return write_archive


def test_geojson_split_read_matches_whole_file_read(spark, archive):
    contents = [
        text.encode()
        for text in (
            *make_valid_files(),
            *make_malformed_files(),
            *make_mutated_files(60),
        )
    ]
    contents.append(
        make_valid_files()[0].encode().replace(b'"codigo":12', b'"c\xf3digo":12')
    )
    path = archive(*contents)
    rows = read_geojson_in_splits(
        session_with_split_size(spark, 130, batch_lines=50), path, boundary_properties()
    ).collect()
    quarantined = sorted(row.file_id for row in rows if row.reason)
    assert quarantined == [
        file_id
        for file_id, content in enumerate(contents, 1)
        if not is_feature_collection(content)
    ]
    assert_same_rows(rows, boundary_records(read_files(spark, path)))


def test_income_csv_split_read_matches_whole_file_read(spark, archive):
    path = archive(
        *awkward.DELIVERIES["income_files"],
        "\N{BYTE ORDER MARK}" + make_edge_case_csv(0, 60),
        make_edge_case_csv(1, 5) + 'a,"never closed\n' + "a,b,c,d,e,f\n" * 20,
        make_edge_case_csv(2, 9) + "\n" + "\N{BYTE ORDER MARK}a,b,c,d,e,f\n" * 20,
        make_edge_case_csv(3, 9).encode() + b"\xf1,b,c,d,e,f\n",
        "\N{BYTE ORDER MARK}",
        "\r\n\n",
    )
    whole_file_df = parse_delimited(read_files(spark, path), INCOME_LAYOUT)
    split_df = read_delimited_in_splits(
        session_with_split_size(spark, 130, batch_lines=50), path, INCOME_LAYOUT
    )
    assert split_df.dtypes == whole_file_df.dtypes
    assert_same_rows(split_df, whole_file_df)


def test_file_is_distributed_across_tasks_with_content_intact(spark, archive):
    polygons = ({"type": "Polygon", "coordinates": [box(x, 0)]} for x in range(300))
    content = feature_collection(*(({}, polygon) for polygon in polygons))
    lines_df = parts.read_splits(
        session_with_split_size(spark, 1000),
        archive(content, None),
        "}",
        F.spark_partition_id().alias("task"),
    )
    rows = sorted(lines_df.collect(), key=lambda row: row.part)
    assert b"".join(row.text + b"}" for row in rows) == content.encode()
    assert len({(row.part, row.task) for row in rows}) == len(
        {row.part for row in rows}
    )
    assert len({row.task for row in rows}) > 4


def test_file_with_oversized_feature_is_quarantined(spark, archive):
    long_line = feature_collection(
        ({}, {"type": "LineString", "coordinates": [[0, 1]] * 9000})
    )
    path = archive(long_line, feature_collection(*[({}, None)] * 900))
    records_df = read_geojson_in_splits(
        session_with_split_size(spark, 5000), path, {}, max_feature_bytes=1000
    )
    expected = [(1, "has a feature or header of over 1000 bytes", 1), (2, None, 900)]
    assert_same_rows(records_df.groupBy("file_id", "reason").count(), expected)


@pytest.mark.parametrize(
    "job", [ingest.ingest_income_csv, ingest.ingest_boundary_geojson]
)
def test_ingest_output_matches_with_and_without_splits(
    spark, tiny_dir, empty_dir, tmp_path, job
):
    assert_same_rows(
        job(spark, tiny_dir, tmp_path / "split", split_files=True),
        job(spark, tiny_dir, tmp_path / "one"),
    )
    assert (
        collect_rows(job(spark, empty_dir, tmp_path / "empty", split_files=True)) == []
    )


def test_audit_output_matches_with_and_without_splits(spark, awkward_dir):
    split_df = ingest.source_file_audit(spark, awkward_dir, split_files=True)
    assert_same_rows(split_df, ingest.source_file_audit(spark, awkward_dir))
