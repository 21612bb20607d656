"""A merge-on-read Parquet table that stays readable during upserts."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from islario.operators.aggregates import latest_per_key
from islario.runtime.location import Location, UniqueFolder
from islario.runtime.scratch import materialize
from islario.runtime.session import create_local_df

# Maps each layer's folder name to its row count, oldest layer first.
LayerMap = dict[str, int]


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per ``keys``: the row with the highest ``precedence`` across all merged batches.

    Merges are idempotent and order-independent, so batches may be replayed or arrive out of order.

    A merge writes only its batch, as a new layer, and readers deduplicate by key. Above ``max_layers``, the newest
    layers of similar size are compacted into one, so a row is rewritten only as often as the table doubles in size.
    A merge commits by writing the next manifest in ``versions/``, which lists the current layers. Until then readers
    see the previous version, so a failed merge leaves the table unchanged. Assumes a single writer.
    """

    location: Location
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str]
    max_layers: int = 8
    _written: list[UniqueFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return max((self.location / "versions").numbered_children(), default=0)

    def read(self) -> DataFrame:
        """Return the table as of the latest commit, or an empty DataFrame if there is none."""
        return self._resolve(list(self._layers(self.version())))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch: insert new keys, and update existing keys where the incoming row takes precedence."""
        typed_df = batch.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        if new_layer := self._write(
            latest_per_key(typed_df, self.keys, self.precedence)
        ):
            version = self.version()
            layers = self._layers(version) | new_layer
            self._commit(
                version,
                self._compacted(layers) if len(layers) > self.max_layers else layers,
            )

    def unused_folders(self) -> list[Location]:
        """List data folders not referenced by the current version, for a retention job to delete between merges.

        A writer deletes its own superseded layers one version later, but never those from previous runs.
        """
        active_layers = self._layers(self.version())
        data_dir = self.location / "data"
        return [
            data_dir / name for name in data_dir.children() if name not in active_layers
        ]

    def _layers(self, version: int) -> LayerMap:
        return (self.location / "versions" / version).read_json() if version else {}

    def _resolve(self, names: list[str]) -> DataFrame:
        spark = self.location.spark
        if not names:
            return create_local_df(spark, [], self.schema)
        df = spark.read.schema(self.schema).parquet(
            *(str(self.location / "data" / name) for name in names)
        )
        return latest_per_key(df, self.keys, self.precedence) if len(names) > 1 else df

    def _write(self, winners: DataFrame) -> LayerMap:
        materialized = materialize(winners, within=self.location / "data")
        if not materialized.rows:
            materialized.release()
            return {}
        self._written.append(materialized.folder)
        return {materialized.folder.name: materialized.rows}

    def _compacted(self, layers: LayerMap) -> LayerMap:
        remaining = dict(layers)
        to_compact = dict([remaining.popitem()])
        while remaining and next(reversed(remaining.values())) <= 2 * sum(
            to_compact.values()
        ):
            to_compact.update([remaining.popitem()])
        return (
            remaining | self._write(self._resolve(list(to_compact)))
            if len(to_compact) > 1
            else layers
        )

    def _commit(self, version: int, layers: LayerMap) -> None:
        (self.location / "versions" / (version + 1)).create_json(layers)
        # Keep the previous version's layers, since readers may still be using them.
        in_use = layers | self._layers(version)
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)
