"""Helpers for comparing Spark results with reference SQL queries and plain Python rows."""

import contextlib
import io
import math
import re
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


class CollectedResult(NamedTuple):
    """The column types and rows of an already collected DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def session_with_conf(spark: SparkSession, settings: dict) -> SparkSession:
    """Create a separate session with the given ``spark.sql`` config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", str(value))
    return session


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_geometry_shuffles(df: DataFrame) -> int:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(df, "formatted")
    )
    return sum(
        bool(re.search(r"\b(geometry|pieces|polygons|_piece|outline|xs|x)#", columns))
        for columns in exchange_inputs
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [value is None for value in row],
        [round(value, 7) for value in row if isinstance(value, float)],
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing doubles with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(query: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(query)


def assert_matches_sql(
    result: DataFrame | CollectedResult, query: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the query returns in DuckDB."""
    expected = run_sql(query, data_dir)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_same_rows(
        result.rows if isinstance(result, CollectedResult) else result,
        expected.fetchall(),
    )
