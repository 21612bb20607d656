"""Jobs that build multiple choropleth editions from cached boundaries, which are parsed and prepared only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain.analyses import choropleth
from islario.domain.vocabulary import INCOME_TYPES, REPORT_YEAR
from islario.operators.reshape import union_all
from islario.plans.ingest import load_delivery, load_large_boundary_files
from islario.runtime.location import Location, PathLike
from islario.sinks.map_store import stored_map
from islario.sinks.results import resolve_output_folder, write_result
from islario.sources.deliveries import delivery_path, read_files
from islario.sources.inputs import fingerprint_paths
from islario.sources.tables import read_observations, read_table, table_path

# Unique key and sort order for features from delivered boundary files.
DELIVERED_FEATURE_KEY = ("file_id", "feature_idx")
PARSED_MAP_FILES = "stored_delivered_map_source"


def load_cached_boundaries(data_dir: PathLike, output_dir: Location) -> DataFrame:
    """Load the boundaries table from the cache in ``output_dir``, rebuilding it if the source files have changed."""
    fingerprint = fingerprint_paths(
        output_dir.spark, [table_path(data_dir, "boundaries")]
    )
    return stored_map(
        output_dir / "stored_map",
        fingerprint,
        lambda: read_table(output_dir.spark, data_dir, "boundaries"),
    )


def load_cached_geojson(
    files: Location,
    output_dir: Location,
    split_files: bool = False,
    staging_dir: Location | None = None,
) -> DataFrame:
    """Load GeoJSON boundaries from the cache in ``output_dir``, reparsing the files only if they have changed.

    Parsed records and quarantined files are stored next to the cache, or in ``staging_dir`` if given.
    """

    def parse_features() -> DataFrame:
        path = staging_dir or output_dir / PARSED_MAP_FILES
        if split_files:
            load_result = load_large_boundary_files(files, path)
        else:
            load_result = load_delivery(
                read_files(files.spark, files), "boundary_files", path
            )
        return load_result.accepted.drop("file_name", "published_at")

    fingerprint = fingerprint_paths(files.spark, [files])
    return stored_map(
        output_dir / "stored_delivered_map",
        fingerprint,
        parse_features,
        DELIVERED_FEATURE_KEY,
    )


def choropleth_editions(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    first_year: int = REPORT_YEAR - 1,
    last_year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
) -> DataFrame:
    """Publish the five-panel choropleth data for each year in a range, using the same cached boundaries.

    Each year overwrites its own partition, ``<output_dir>/choropleth_editions/anio=<year>``, without parsing or
    shuffling coordinates. Later runs reuse the cache in ``<output_dir>/stored_map`` until its source changes.
    """
    output = resolve_output_folder(spark, data_dir, output_dir)
    observations = read_observations(spark, data_dir)
    features = load_cached_boundaries(data_dir, output)

    def write_edition(year: int) -> DataFrame:
        path = output / "choropleth_editions" / f"anio={year}"
        result = write_result(
            choropleth(observations, features, year, categories), path
        )
        return result.select(F.lit(year).cast("long").alias("anio"), "*")

    return union_all(map(write_edition, range(first_year, last_year + 1)))


def delivered_map_choropleth(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
    boundary_files: str = "boundary_files",
    split_files: bool = False,
) -> DataFrame:
    """Publish choropleth data on newly delivered boundaries, to preview them before they replace the existing ones.

    The GeoJSON files are parsed once and cached for runs with other years or categories. With ``split_files``, each
    file is parsed by multiple tasks.
    """
    output = resolve_output_folder(spark, data_dir, output_dir)
    features = load_cached_geojson(
        delivery_path(spark, data_dir, boundary_files), output, split_files
    )
    vertices = choropleth(
        read_observations(spark, data_dir),
        features,
        year,
        categories,
        DELIVERED_FEATURE_KEY,
    )
    return write_result(vertices, output / "delivered_map_choropleth")
