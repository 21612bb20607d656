"""Multi-table editions that are published atomically without moving files, which suits object stores.

Directory layout of a publication::

    data/<n>/<table>/<random name>/    one table of edition n, written once and never moved
    data/<n>/_attempts/                progress of each run, as in ``editions``
    log/<n>                            commit record whose creation publishes edition n

The Spark catalog has no multi-table transactions. Instead, a single *union view* combines an edition's tables, with one
struct column per table, and readers query per-table views that filter it. Repointing the union view at the next edition
is a single catalog update that switches all tables at once. The optimiser eliminates the union and the structs, so a
reader scans only its own table, with predicate pushdown and column pruning.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from islario.functions.columns import quoted
from islario.runtime.location import Location, UniqueFolder
from islario.sinks.catalog import StorageLayout, ManagedView, TableVersion, sql_literal
from islario.sinks.editions import Edition, Publication

_TABLE_COLUMN = "_table"


def _build_union_query(versions: dict[str, TableVersion]) -> str:
    nulls = {
        name: f"CAST(NULL AS struct<{version.schema.toNullable().toDDL()}>)"
        for name, version in versions.items()
    }

    def build_select(name: str) -> str:
        columns = ", ".join(
            f"{expr} AS {quoted(table)}"
            for table, expr in (nulls | {name: "struct(*)"}).items()
        )
        return f"SELECT {sql_literal(name)} AS {_TABLE_COLUMN}, {columns} FROM {versions[name].table}"

    return " UNION ALL ".join(map(build_select, versions))


@dataclass(frozen=True)
class CatalogPublication(Publication):
    """A publication whose tables are exposed in the catalog as ``<name>_<table>``. Assumes one writer at a time."""

    name: str

    def current(self) -> Edition | None:
        """Return the latest published edition, or None if there is none, and sync a new or stale catalog with it."""
        if edition := super().current():
            self._attach(edition)
        return edition

    def table(self, table: str) -> DataFrame:
        """Read a table of the current edition through its catalog view."""
        return self.location.spark.table(self._view(table).identifier())

    def draft_folder(self) -> Location:
        return self.location / "data" / (max(self._numbers(), default=0) + 1)

    def new_place(self, table_dir: Location) -> Location:
        return UniqueFolder(table_dir)

    def places(self, table_dir: Location) -> list[Location]:
        return [table_dir / name for name in table_dir.children()]

    def install(self, draft: Location, entry: dict) -> Edition:
        """Publish a complete draft in place. Running queries finish on their original edition."""
        self.require_own(*entry["tables"])
        (self.location / "log" / entry["edition"]).create_json(
            {"published_at": entry["published_at"]}
        )
        return self.current()

    def require_own(self, *tables: str) -> None:
        """Raise ``FileExistsError`` if the catalog name of the publication or of a given table refers to other data."""
        for view in map(self._view, ("", *tables)):
            view.require_own()

    def unused_folders(self, keep: int = 1) -> list[Location]:
        """List table directories not used by the last ``keep`` editions, for a retention job to expire between runs.

        Includes partial writes from interrupted attempts, but excludes the draft's tables. Nothing is deleted.
        """
        if keep < 1:
            raise ValueError("The current edition must be kept")
        editions = self.editions()
        retained = {
            edition.folder_of(name).path
            for edition in editions[-keep:]
            for name in edition.entry["tables"]
        }
        table_dirs = (
            edition.folder / name
            for edition in editions
            for name in edition.entry["tables"]
        )
        return [
            folder
            for table_dir in table_dirs
            for folder in self.places(table_dir)
            if folder.path not in retained
        ]

    def _numbers(self) -> list[int]:
        return (self.location / "log").numbered_children()

    def _folders(self) -> list[Location]:
        return [self.location / "data" / number for number in self._numbers()]

    def _view(self, table: str = "") -> ManagedView:
        return ManagedView(
            self.location, f"{self.name}_{table}" if table else self.name
        )

    def _attach(self, edition: Edition) -> None:
        union_view, versions = self._view(), {}
        for name, record in edition.entry["tables"].items():
            folder = edition.folder_of(name)
            schema = StructType.fromJson(record["schema"])
            versions[name] = TableVersion(
                folder, union_view.identifier(folder.name), schema, StorageLayout()
            )
        if union_view.query() != (query := _build_union_query(versions)):
            self.require_own(*versions)
            for version in versions.values():
                version.attach()
            union_view.point_at(query)
        for name, view in ((name, self._view(name)) for name in versions):
            if not self.location.spark.catalog.tableExists(view.identifier()):
                from_clause = f"FROM {union_view.identifier()} WHERE {_TABLE_COLUMN} = {sql_literal(name)}"
                view.point_at(f"SELECT {quoted(name)}.* {from_clause}", evolving=True)


def open_publication(location: Location, catalog_name: str = "") -> Publication:
    """Open the publication at ``location``: catalog-backed if ``catalog_name`` is given, otherwise rename-based.

    An existing publication cannot change mode, because its readers would not see editions published in the other mode.
    """
    conflicting_entries = {"current", "editions"} if catalog_name else {"log"}
    if conflicting_entries & set(location.children()):
        raise FileExistsError(
            f"{location} is published {'without' if catalog_name else 'under'} a name in the catalog"
        )
    if not catalog_name:
        return Publication(location)
    publication = CatalogPublication(location, catalog_name)
    publication.require_own()
    return publication
