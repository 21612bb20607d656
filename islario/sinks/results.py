"""Output tables at fixed locations, overwritten on each run."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.functions.columns import quoted
from islario.runtime.location import Location, UniqueFolder, PathLike
from islario.runtime.scratch import get_checkpoint_dir
from islario.runtime.session import set_default_conf
from islario.sinks.catalog import CatalogTable, StorageLayout

# By default Spark trims values and escapes quotes with a backslash, which other tools cannot parse.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches marker files, staging folders, data files and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"_|\.spark-staging|part-|\w+=")


def resolve_output_folder(
    spark: SparkSession, data_dir: PathLike, output_dir: PathLike | None
) -> Location:
    """Return ``output_dir``, defaulting to a path in the checkpoint directory derived from ``data_dir``."""
    if output_dir is not None:
        return Location(spark, output_dir)
    source_path = Location(spark, data_dir).path
    return (
        get_checkpoint_dir(spark)
        / "islario-output"
        / hashlib.sha256(source_path.encode()).hexdigest()[:16]
    )


def _require_replaceable(location: Location) -> None:
    """Refuse to overwrite anything but complete or partial Spark output, so a mistyped path cannot cause data loss."""
    if not (location / "_SUCCESS").exists() and not all(
        map(_SPARK_OUTPUT_PATTERN.match, location.children())
    ):
        raise FileExistsError(
            f"{location} holds files that are not a table, and is not replaced"
        )


@contextmanager
def _staged_overwrite(target: Location) -> Iterator[Location]:
    """Yield a hidden staging folder next to ``target``, and swap the two after a successful write.

    A new ``UniqueFolder`` is written directly, since no reader knows its name yet.
    """
    if isinstance(target, UniqueFolder) and not target.exists():
        yield target
        return
    staging_dir = target.hidden_sibling("spare")
    swap_dir = target.hidden_sibling("retiring")
    if swap_dir.exists():
        # Recover from a previous run that was interrupted between two renames.
        swap_dir.move_to(staging_dir if target.exists() else target)
    for location in (target, staging_dir):
        _require_replaceable(location)
    yield staging_dir
    if target_existed := target.exists():
        target.move_to(swap_dir)
    staging_dir.move_to(target)
    if target_existed:
        swap_dir.move_to(staging_dir)


def write_result(
    df: DataFrame,
    path: PathLike,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    table: str = "",
    **options: str,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. A failed write leaves the previous table intact.

    On success, the previous table is kept in ``.<name>.spare`` until the next run overwrites it. The result is
    read with the schema of ``df``, so a partition value such as ``'07'`` remains a string.

    The swap takes three folder renames. Where renames are slow or not atomic, pass a ``table`` name: the data is then
    stored at ``path`` as a ``CatalogTable``, no files are moved, and readers access it by name.
    """
    options = {**(_CSV_OPTIONS if fmt == "csv" else {}), **options}
    if table:
        return CatalogTable(Location(df.sparkSession, path), table).replace(
            df, StorageLayout(fmt, partition_by, options)
        )
    writer = (
        df.write.format(fmt)
        .mode("overwrite")
        .options(partitionOverwriteMode="static", **options)
    )
    with _staged_overwrite(
        path if isinstance(path, Location) else Location(df.sparkSession, path)
    ) as staging_dir:
        writer.partitionBy(*partition_by).save(str(staging_dir))
    stored_df = (
        df.sparkSession.read.format(fmt)
        .options(**options)
        .schema(df.schema)
        .load(str(path))
    )
    return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


@dataclass(frozen=True)
class QuarantineResult:
    """A stored table's accepted rows, and its quarantined rows with their rejection ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame


def with_status(rows: DataFrame, evidence: Sequence[str] = ()) -> DataFrame:
    """Add a ``status`` that marks rows with a ``reason`` as quarantined. ``evidence`` columns are nulled for the rest."""
    is_invalid = F.col("reason").isNotNull()
    status = F.when(is_invalid, "quarantined").otherwise("accepted")
    return rows.withColumns(
        {
            **{name: F.when(is_invalid, F.col(name)) for name in evidence},
            "status": status,
        }
    )


def split_by_status(df: DataFrame, evidence: Sequence[str] = ()) -> QuarantineResult:
    """Split a table partitioned by ``status`` into accepted and quarantined rows."""
    return QuarantineResult(
        accepted=df.filter("status = 'accepted'").drop("status", "reason", *evidence),
        quarantined=df.filter("status = 'quarantined'").drop("status"),
    )


def write_screened(
    rows: DataFrame, path: PathLike, evidence: Sequence[str] = ()
) -> QuarantineResult:
    """Write rows to ``path/status=accepted``, or to ``path/status=quarantined`` if they have a ``reason``.

    One job writes both, so the input is decoded once and the table and its quarantine always belong together.
    """
    # Without concurrent writers, each task would first sort all its rows by status.
    set_default_conf(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4")
    return split_by_status(
        write_result(with_status(rows, evidence), path, partition_by=["status"]),
        evidence,
    )


def read_screened(
    like: DataFrame, path: PathLike, evidence: Sequence[str] = ()
) -> QuarantineResult:
    """Read the output of ``write_screened`` at ``path``, using the schema of ``like``."""
    return split_by_status(
        like.sparkSession.read.schema(with_status(like).schema).parquet(str(path)),
        evidence,
    )
