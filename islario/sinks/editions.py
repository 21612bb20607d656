"""Atomic publishing of multiple tables as numbered versions, called editions.

Layout of a publication folder::

    draft/          the edition being written
    current/        the published tables
    editions/<n>/   archived editions

Each edition also contains ``_attempts/<n>/``, where every run records the tables it completed and the final run
writes the log entry.

A draft is published by renaming its folder, so readers never see a mix of editions as long as the file system
renames folders atomically; ``catalog_editions`` does not have this requirement. Nothing is deleted. Assumes a
single writer.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from islario.operators.reshape import count_differences
from islario.runtime.location import Location
from islario.runtime.session import run_concurrently
from islario.sinks.results import write_result

_EDITION_FILE = "edition.json"


def _resolve_table_folder(folder: Location, name: str, metadata: dict) -> Location:
    return folder / metadata.get("folder", name)


def _read_edition_table(folder: Location, name: str, metadata: dict) -> DataFrame:
    reader = folder.spark.read.schema(StructType.fromJson(metadata["schema"]))
    return reader.parquet(str(_resolve_table_folder(folder, name, metadata)))


@dataclass(frozen=True)
class Edition:
    """A published set of tables. ``entry`` is its publication log entry."""

    folder: Location
    entry: dict

    @property
    def number(self) -> int:
        return self.entry["edition"]

    def read(self, name: str) -> DataFrame:
        return _read_edition_table(self.folder, name, self.entry["tables"][name])

    def folder_of(self, name: str) -> Location:
        return _resolve_table_folder(self.folder, name, self.entry["tables"][name])


@dataclass(frozen=True)
class Publication:
    """The folder that stores a report's editions."""

    location: Location

    def editions(self) -> list[Edition]:
        """Return all published editions, oldest first."""
        return [self._edition(folder) for folder in self._folders()]

    def current(self) -> Edition | None:
        """Return the latest published edition, even if a run failed between archiving it and promoting the next."""
        folders = self._folders()
        return self._edition(folders[-1]) if folders else None

    def draft_folder(self) -> Location:
        """Return the staging folder for the next edition."""
        return self.location / "draft"

    def has_draft(self) -> bool:
        """Return whether an unpublished draft exists."""
        return self.draft_folder().exists()

    def new_place(self, table_path: Location) -> Location:
        """Return the physical write location for the logical location ``table_path``."""
        return table_path

    def places(self, table_path: Location) -> list[Location]:
        """Return every location that ``new_place`` may have assigned to ``table_path`` in previous runs."""
        return [table_path]

    def install(self, draft_dir: Location, entry: dict) -> Edition:
        """Promote a completed draft to the current edition."""
        current_dir = self.location / "current"
        if current_dir.exists():
            current_dir.move_to(self.location / "editions" / (entry["edition"] - 1))
        draft_dir.move_to(current_dir)
        return Edition(current_dir, entry)

    def open_draft(self, input_fingerprint: str) -> "Draft":
        """Start a new attempt at writing the next edition.

        ``input_fingerprint`` identifies the data and settings. Tables completed by interrupted attempts are reused
        only back to the last fingerprint change, so an edition never mixes results from different inputs.
        """
        folder = self.draft_folder()
        attempts_dir = folder / "_attempts"
        previous_attempts = attempts_dir.numbered_children()
        completed = {}
        for number in reversed(previous_attempts):
            inputs_file, tables_dir = (
                attempts_dir / number / "inputs",
                attempts_dir / number / "tables",
            )
            if inputs_file.exists() and inputs_file.read_json() != input_fingerprint:
                break
            completed |= {
                name: (tables_dir / name).read_json()
                for name in tables_dir.children()
                if name[0] != "."
            }
        attempt = max(previous_attempts, default=0) + 1
        (attempts_dir / attempt / "inputs").create_json(input_fingerprint)
        return Draft(self, folder, input_fingerprint, attempt, completed)

    def _folders(self) -> list[Location]:
        archive_dir = self.location / "editions"
        current_dir = self.location / "current"
        return [archive_dir / number for number in archive_dir.numbered_children()] + [
            current_dir
        ] * current_dir.exists()

    @staticmethod
    def _edition(folder: Location) -> Edition:
        last_attempt = max((folder / "_attempts").numbered_children())
        return Edition(
            folder, (folder / "_attempts" / last_attempt / _EDITION_FILE).read_json()
        )


@dataclass
class Draft:
    """A single attempt at writing an edition. Its tables are not visible to readers until ``publish``."""

    publication: Publication
    folder: Location
    inputs: str
    attempt: int
    completed: dict[str, dict]

    def complete(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write the remaining tables concurrently, overwriting any partial output."""

        def write_table(name: str) -> None:
            target = self.publication.new_place(self.folder / name)
            schema = write_result(builders[name](), target).schema.jsonValue()
            metadata = {
                "attempt": self.attempt,
                "folder": target.path.removeprefix(f"{self.folder}/"),
                "schema": schema,
            }
            (self.folder / "_attempts" / self.attempt / "tables" / name).create_json(
                metadata
            )
            self.completed[name] = metadata

        run_concurrently(
            self.folder.spark,
            *(
                partial(write_table, name)
                for name in builders
                if name not in self.completed
            ),
        )

    def publish(self, names: Sequence[str], compare: Sequence[str] = ()) -> Edition:
        """Publish the draft as the current edition. All tables in ``names`` must be complete.

        For each table in ``compare``, the log entry counts the rows added and removed since the previous edition.
        """
        if incomplete := [name for name in names if name not in self.completed]:
            raise RuntimeError(
                f"Cannot publish before these tables are complete: {incomplete}"
            )
        previous = self.publication.current()
        changes = run_concurrently(
            self.folder.spark,
            *(partial(self._changes, previous, name) for name in compare),
        )
        entry = {
            "edition": previous.number + 1 if previous else 1,
            "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "inputs": self.inputs,
            "changes": dict(zip(compare, changes, strict=True)),
            "tables": {name: self.completed[name] for name in names},
        }
        (self.folder / "_attempts" / self.attempt / _EDITION_FILE).create_json(entry)
        return self.publication.install(self.folder, entry)

    def _changes(self, previous: Edition | None, name: str) -> dict:
        new_df = _read_edition_table(self.folder, name, self.completed[name])
        old_df = (
            previous.read(name)
            if previous and name in previous.entry["tables"]
            else new_df.filter("false")
        )
        counts = count_differences(old_df, new_df).first().asDict()
        return {**counts, "changed": counts["rows_added"] + counts["rows_removed"] > 0}
