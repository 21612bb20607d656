"""Tests that split reads of delimited files match whole-file reads. The malformed files are synthetic."""

import random

import pytest

from islario.domain.records import INCOME_LAYOUT
from islario.plans import ingest, report
from islario.sources.delimited import parse_delimited
from islario.sources.deliveries import read_files
from islario.sources.split_delimited import read_delimited_in_splits
from tests import awkward
from tests.builders import INCOME_HEADER
from tests.support import assert_same_rows, session_with_conf

_FIELDS = [
    "plain",
    "",
    '5" tall',
    '"a,b"',
    '"two\nlines"',
    '"\n"',
    '""',
    '"""\r\n"""',
    '",\n,"',
    '"x\n\n""y"",z\n"',
    "año",
    '"' + "long, unquoted looking line\n" * 20 + '"',
]


def make_edge_case_csv(seed, num_records):
    rng = random.Random(seed)
    lines = [
        ",".join(rng.choices(_FIELDS, k=rng.choice([6, 6, 6, 2])))
        for _ in range(num_records)
    ]
    return f"{INCOME_HEADER},NOTA\n" + "".join(
        line + rng.choice(["\n", "\r\n", "\n\n", "\r"]) for line in lines
    )


@pytest.mark.parametrize(("part_bytes", "batch_lines"), [(97, 10_000), (2000, 3)])
def test_split_read_matches_whole_file_read(spark, tmp_path, part_bytes, batch_lines):
    contents = [
        *awkward.DELIVERIES["income_files"],
        make_edge_case_csv(0, 60),
        make_edge_case_csv(1, 5) + '"closed"early,1\n' + "a,b,c,d,e,f\n" * 20,
        make_edge_case_csv(2, 5) + 'a,"never closed\n' + "a,b,c,d,e,f\n" * 20,
        "\n" * 300
        + '"a header over\n'
        + "many lines\n" * 20
        + f'",{INCOME_HEADER}\n1,2,3,4,5,6',
        "\r\n\n",
    ]
    for idx, content in enumerate(contents):
        (tmp_path / f"file {idx}.csv").write_bytes(content.encode())
    (tmp_path / "latin.csv").write_bytes(
        make_edge_case_csv(3, 9).encode() + b"\xf1,b,c,d,e,f\n"
    )
    settings = {
        "files.maxPartitionBytes": part_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    session = session_with_conf(
        spark, settings | {"files.openCostInBytes": 1, "files.maxPartitionNum": 4}
    )
    assert (
        session.read.text(str(tmp_path / "file 6.csv"))
        .select("_metadata.file_block_start")
        .distinct()
        .count()
        > 5
    )
    whole_file_df = parse_delimited(read_files(spark, tmp_path), INCOME_LAYOUT)
    split_df = read_delimited_in_splits(session, tmp_path, INCOME_LAYOUT)
    assert split_df.dtypes == whole_file_df.dtypes
    assert_same_rows(split_df, whole_file_df)


def test_job_output_matches_with_and_without_splits(spark, tmp_path):
    raw_dir = awkward.write_raw_files(tmp_path / "raw")
    whole_file_df = ingest.ingest_income_csv(spark, raw_dir, tmp_path / "whole")
    assert_same_rows(
        ingest.ingest_income_csv(spark, raw_dir, tmp_path / "split", split_files=True),
        whole_file_df,
    )
    single_file_df = ingest.large_income_csv_load(
        spark, raw_dir, tmp_path / "one", file="income_files/file_id=3/año 2024+1.dat"
    )
    assert_same_rows(
        single_file_df, [(" Agaete", "35001", 2023, "Pensiones", 7.5, 'a "b",\r\nc')]
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "one/large_income_csv/status=quarantined")
        ).count()
        == 1
    )
    published_df = report.report_full_run(
        spark, raw_dir, tmp_path / "report", split_income_files=True
    )
    assert ("income_by_year_label", 4, 4, 43.0) in published_df.collect()


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="income.csv"):
        ingest.large_income_csv_load(spark, tmp_path, tmp_path / "out")
