"""Versioned tables that are replaced without moving files, for object stores where a directory rename is a copy.

Directory layout of a table::

    data/<random name>/    data files of one version, written once and never moved
    versions/<n>           commit record that references a complete version

Each version is an external table in the Spark catalog, and readers query a view over the latest one. Repointing the
view is a single catalog update that switches location, columns, partitions and buckets atomically. The commit records
let a session with a new or stale catalog register the table again. Assumes a single writer at a time.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from islario.functions.columns import quoted
from islario.runtime.location import Location, UniqueFolder

_MANAGED_ENTRIES = {"data", "versions"}
_OWNER_PROPERTY = "islario.location"


@dataclass(frozen=True)
class StorageLayout:
    """Write settings for a version. Buckets are sorted; repartition to match them to get one file per bucket."""

    fmt: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, Any] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    buckets: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A complete set of data files, with its own catalog ``table`` and writer-supplied metadata in ``notes``."""

    folder: Location
    table: str
    schema: StructType
    layout: StorageLayout
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read this version, regardless of any versions published later."""
        return self.folder.spark.table(self.table).select(
            *map(quoted, self.schema.names)
        )

    def attach(self) -> None:
        """Register this version in the catalog if it is missing."""
        spark, layout = self.folder.spark, self.layout
        options = {**layout.options, "path": self.folder.qualified()}
        clauses = [
            f"OPTIONS ({', '.join(f'{quoted(name)} {sql_literal(value)}' for name, value in options.items())})"
        ]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({_join_identifiers(layout.partition_by)})")
        if keys := _join_identifiers(layout.bucket_by):
            clauses.append(
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {int(layout.buckets)} BUCKETS"
            )
        columns = self.schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING {quoted(layout.fmt)} {' '.join(clauses)}"
        )
        if layout.partition_by:
            spark.catalog.recoverPartitions(self.table)


def _hash_location(location: Location) -> str:
    return hashlib.sha256(location.qualified().encode()).hexdigest()[:16]


def _join_identifiers(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


def sql_literal(value: Any) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ManagedView:
    """A catalog view over the data at ``location``. No other location may take over its ``name``."""

    location: Location
    name: str

    def identifier(self, suffix: str = "") -> str:
        """Return the quoted SQL identifier of the view or, given a ``suffix``, of a related object in its database."""
        return ".".join(
            map(quoted, (f"{self.name}_{suffix}" if suffix else self.name).split("."))
        )

    def query(self) -> str:
        """Return the view's SQL definition, or an empty string if the view does not exist."""
        return (self._listing("DESCRIBE TABLE EXTENDED") or {}).get("View Text", "")

    def require_own(self) -> None:
        """Raise ``FileExistsError`` if the name is in the catalog but is not owned by this location."""
        properties = self._listing("SHOW TBLPROPERTIES")
        if properties is not None and properties.get(_OWNER_PROPERTY) != _hash_location(
            self.location
        ):
            raise FileExistsError(
                f"{self.name} is in the catalog, but is not the table at {self.location}"
            )

    def point_at(self, query: str, evolving: bool = False) -> None:
        """Create or alter the view atomically. An ``evolving`` view adopts its query's schema at read time."""
        spark = self.location.spark
        view = self.identifier()
        if spark.catalog.tableExists(view):
            # CREATE OR REPLACE would drop the view first, making it briefly unavailable to readers.
            spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            owner_clause = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_hash_location(self.location)}')"
            spark.sql(
                f"CREATE VIEW {view} {'WITH SCHEMA EVOLUTION' if evolving else ''} {owner_clause} AS {query}"
            )

    def _listing(self, command: str) -> dict[str, str] | None:
        """Run a metadata command on the view and return its output as a dict, or None if the view does not exist."""
        spark = self.location.spark
        view = self.identifier()
        if not spark.catalog.tableExists(view):
            return None
        return dict(row[:2] for row in spark.sql(f"{command} {view}").collect())


def derive_catalog_name(location: Location, prefix: str) -> str:
    """Derive a catalog name from a location, so that names for different output directories do not collide."""
    return f"{prefix}_{_hash_location(location)}"


@dataclass(frozen=True)
class CatalogTable:
    """A versioned table stored at ``location`` and queried as ``name``, which may be database-qualified."""

    location: Location
    name: str

    @classmethod
    def named_after(cls, location: Location, prefix: str) -> "CatalogTable":
        """Return a table whose name is derived from its location."""
        return cls(location, derive_catalog_name(location, prefix))

    def current(self) -> TableVersion | None:
        """Return the latest published version, or None if there is none, and sync the catalog with it."""
        log_dir = self.location / "versions"
        if not (version_numbers := log_dir.numbered_children()):
            return None
        record = (log_dir / version_numbers[-1]).read_json()
        metadata = (
            StructType.fromJson(record["schema"]),
            StorageLayout(**record["layout"]),
            record["notes"],
        )
        folder = self.location / "data" / record["folder"]
        version = TableVersion(folder, self._view.identifier(folder.name), *metadata)
        if not self._view.query().endswith(version.table):
            self._require_own()
            version.attach()
            self._point_at(version)
        return version

    def write(
        self, df: DataFrame, layout: StorageLayout = StorageLayout()
    ) -> TableVersion:
        """Write a new version, which is not visible to readers until it is published."""
        self._require_own()
        folder = UniqueFolder(self.location / "data")
        version = TableVersion(
            folder, self._view.identifier(folder.name), df.schema, layout
        )
        writer = df.write.format(layout.fmt).options(
            **layout.options, path=folder.qualified()
        )
        if keys := list(layout.bucket_by):
            writer = writer.bucketBy(layout.buckets, keys).sortBy(keys)
        writer.partitionBy(*layout.partition_by).saveAsTable(version.table)
        return version

    def publish(self, version: TableVersion, **notes: Any) -> DataFrame:
        """Switch readers to a written version and return its data. Running queries finish on their original version."""
        record = {
            "folder": version.folder.name,
            "schema": version.schema.jsonValue(),
            "layout": asdict(version.layout),
        }
        log_dir = self.location / "versions"
        (log_dir / (max(log_dir.numbered_children(), default=0) + 1)).create_json(
            {**record, "notes": notes}
        )
        self._point_at(version)
        return version.read()

    def replace(
        self, df: DataFrame, layout: StorageLayout = StorageLayout(), **notes: Any
    ) -> DataFrame:
        """Write and publish a new version. If interrupted, readers still see a complete table, either old or new."""
        return self.publish(self.write(df, layout), **notes)

    def unused_folders(self) -> list[Location]:
        """List superseded and uncommitted versions for a retention job to expire between runs. Nothing is deleted."""
        current = self.current()
        data_dir = self.location / "data"
        return [
            data_dir / name
            for name in data_dir.children()
            if not current or name != current.folder.name
        ]

    @property
    def _view(self) -> ManagedView:
        return ManagedView(self.location, self.name)

    def _require_own(self) -> None:
        """Check ownership of the location and name, so that a typo cannot overwrite an unrelated table."""
        if set(self.location.children()) - _MANAGED_ENTRIES:
            raise FileExistsError(
                f"{self.location} holds files that are not a catalog table's"
            )
        self._view.require_own()

    def _point_at(self, version: TableVersion) -> None:
        self._view.point_at(
            f"SELECT {_join_identifiers(version.schema.names)} FROM {version.table}"
        )
