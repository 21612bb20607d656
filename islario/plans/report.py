"""Jobs that build the full report and publish its five analyses atomically.

An interrupted run is safe to restart. It reuses the analyses already completed, as long as the inputs
and settings are unchanged.

With a ``catalog_name``, jobs avoid folder renames, as object stores require. Each analysis is then exposed in the
Spark catalog as ``<catalog_name>_<analysis>`` instead of in the ``current`` folder.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from islario.domain import analyses
from islario.domain.census import normalize_periods
from islario.domain.vocabulary import (
    INCOME_TYPES,
    ISLAND,
    MISSING_LABEL,
    NON_STUDY_LEVELS,
    PROVINCE,
    REGION,
    REPORT_YEAR,
    SHORT_LEVEL_NAMES,
)
from islario.functions.numbers import sum_or_zero
from islario.functions.text import to_text
from islario.operators.reshape import union_all
from islario.plans.editions import (
    DELIVERED_FEATURE_KEY,
    PARSED_MAP_FILES,
    load_cached_boundaries,
    load_cached_geojson,
)
from islario.plans.ingest import DELIVERIES, SPLIT_LOADERS, load_delivery
from islario.runtime.location import Location, PathLike
from islario.runtime.session import create_local_df, run_concurrently
from islario.sinks.catalog import derive_catalog_name
from islario.sinks.catalog_editions import open_publication
from islario.sinks.editions import Edition, Publication
from islario.sinks.results import resolve_output_folder
from islario.sources.deliveries import delivery_path, read_files
from islario.sources.inputs import fingerprint_paths
from islario.sources.tables import (
    TABLE_SCHEMAS,
    read_boundaries,
    read_education,
    read_observations,
    read_territories,
    table_path,
)

# Published alongside the analyses: input rows that could not be dated or mapped.
SIDE_REPORTS = (
    "income_trend_undated",
    "income_choropleth_unmappable",
    "education_undated",
)

# Columns that the analyses use for their chart legends.
_LEGENDS = ("tipo_renta", "categoria", "nivel_estudios")

# Marker file with the fingerprint of a table's source files. Stored inside the table, so an overwrite removes it.
_STAMP = "_made_from"

_CHANGES_SCHEMA = "analysis string, rows_before long, rows_after long, rows_added long, rows_removed long, changed boolean"


@dataclass(frozen=True)
class ReportConfig:
    """Settings that define what the report covers.

    ``categories`` are the map panels. Census periods are ISO or match one of the ``period_formats``. Education levels
    are renamed using ``level_names`` before the ``excluded_levels`` are filtered out. With ``detect_periods``, the
    format of the remaining periods is inferred from the data and rejected if ambiguous.
    """

    territory: str = REGION
    island: str = ISLAND
    province: str = PROVINCE
    year: int = REPORT_YEAR
    categories: Sequence[str] = INCOME_TYPES
    period_formats: Sequence[str] = ()
    level_names: Mapping[str, str] = field(default_factory=SHORT_LEVEL_NAMES.copy)
    excluded_levels: Sequence[str] = NON_STUDY_LEVELS
    detect_periods: bool = False


# Single-island config: two map panels, basic schooling merged into one level, and non-students included.
ISLAND_EDITION = ReportConfig(
    territory="Gran Canaria",
    island="Gran Canaria",
    province="07",
    year=2022,
    categories=("Pensiones", "Ingresos sin clasificar"),
    period_formats=("dd/MM/yyyy",),
    level_names={
        "total": "Total",
        "Educación primaria": "Básica",
        "Primera etapa de Educación Secundaria y similar": "Básica",
    },
    excluded_levels=("Total", "Talleres y cursos libres"),
)


@dataclass(frozen=True)
class Report:
    """A report over one set of sources. ``version`` changes whenever the sources do."""

    observations: DataFrame
    territories: DataFrame
    features: DataFrame
    education: DataFrame
    version: str
    scope: ReportConfig = ReportConfig()
    feature_key: Sequence[str] = ("feature_id",)
    education_table: str = "education_level_shares"

    @classmethod
    def on_tables(
        cls,
        spark: SparkSession,
        data_dir: PathLike,
        scope: ReportConfig = ReportConfig(),
    ) -> "Report":
        """Create a report from the loaded tables in ``data_dir``."""
        readers = (read_observations, read_territories, read_boundaries, read_education)
        sources = [read(spark, data_dir) for read in readers]
        return cls(
            *sources,
            fingerprint_paths(
                spark, [table_path(data_dir, name) for name in TABLE_SCHEMAS]
            ),
            scope,
        )

    @classmethod
    def on_files(
        cls,
        paths: Mapping[str, Location],
        publication: Publication,
        scope: ReportConfig = ReportConfig(),
        split_kinds: Collection[str] = (),
        cached_boundaries: DataFrame | None = None,
    ) -> "Report":
        """Create a report from raw files keyed by delivery kind, parsed once into the publication's ``loaded`` folder.

        If the publication has a draft, tables that an earlier attempt loaded from the same files are reused. Files
        of the ``split_kinds`` are each read by multiple tasks. Pass ``cached_boundaries`` to skip the boundary files.
        """
        spark = publication.location.spark
        loaded_dir = publication.location / "loaded"
        resume = publication.has_draft()
        version = fingerprint_paths(spark, list(paths.values()))

        def is_current(location: Location) -> bool:
            return (location / _STAMP).exists() and (
                location / _STAMP
            ).read_json() == version

        def load(kind: str) -> DataFrame:
            if kind == "boundary_files" and cached_boundaries is not None:
                return cached_boundaries
            if resume and (
                reusable := next(
                    filter(is_current, publication.places(loaded_dir / kind)), None
                )
            ):
                return load_delivery(
                    read_files(spark, paths[kind]), kind, reusable, already_stored=True
                ).accepted
            location = publication.new_place(loaded_dir / kind)
            if kind in split_kinds:
                table = SPLIT_LOADERS[kind](paths[kind], location)
            else:
                table = load_delivery(read_files(spark, paths[kind]), kind, location)
            (location / _STAMP).create_json(version)
            return table.accepted

        loaders = [partial(load, kind) for kind in DELIVERIES]
        income, territories, features, education = run_concurrently(spark, *loaders)
        return cls(
            income.drop("file_id", "file_name", "published_at"),
            territories,
            features,
            education,
            version,
            scope,
            feature_key=DELIVERED_FEATURE_KEY,
            education_table="workbook_education_shares",
        )

    def published_before(self, moment: str) -> "Report":
        """Return a point-in-time report with only the income observations published before an ISO date or timestamp."""
        observations = self.observations.filter(
            F.col("published_at") < F.lit(moment).cast("timestamp_ntz")
        )
        return replace(
            self, observations=observations, version=f"{self.version} before {moment}"
        )

    @property
    def inputs(self) -> str:
        """A key for everything the results depend on: the source version and the config."""
        return f"{self.version} {self.scope}"

    def tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder function per table. Builders are lazy, so completed tables are not recomputed."""
        observations = self.observations
        education = self.education
        config = self.scope
        if config.detect_periods:
            education = normalize_periods(education, config.period_formats)
        level_args = config.level_names, config.excluded_levels
        return {
            "income_trend": partial(
                analyses.measure_trend, observations, config.territory
            ),
            "income_by_year_label": partial(
                analyses.measure_by_period, observations, config.territory
            ),
            "income_choropleth": partial(
                analyses.choropleth,
                observations,
                self.features,
                config.year,
                config.categories,
                self.feature_key,
            ),
            "island_income_composition": partial(
                analyses.area_composition,
                observations,
                self.territories,
                config.island,
                config.year,
            ),
            self.education_table: partial(
                analyses.category_shares,
                education,
                config.year,
                config.province,
                *level_args,
                config.period_formats,
            ),
            "income_trend_undated": partial(
                analyses.undated_values, observations, config.territory
            ),
            "income_choropleth_unmappable": partial(
                analyses.unmappable_observations,
                observations,
                config.year,
                config.categories,
            ),
            "education_undated": partial(
                analyses.unreadable_periods, education, config.period_formats
            ),
        }

    def publish(
        self,
        publication: Publication,
        log_changes: bool = False,
        carry_over: Sequence[str] = (),
    ) -> Edition:
        """Complete the publication's draft and make it the current edition.

        Tables in ``carry_over``, whose sources the caller knows to be unchanged, are copied from the last edition.
        """
        builders = self.tables() | {
            name: partial(publication.current().read, name) for name in carry_over
        }
        draft = publication.open_draft(self.inputs)
        draft.complete(builders)
        tables_to_diff = [
            name for name in builders if log_changes and name not in SIDE_REPORTS
        ]
        return draft.publish(list(builders), tables_to_diff)


def describe_edition(
    edition: Edition, read_fn: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """Read back each analysis with ``read_fn`` and return its ``attempt``, row counts and ``valor_sum`` as one row."""
    read_fn = read_fn or edition.read
    return union_all(
        read_fn(name).selectExpr(
            f"'{name}' AS analysis",
            f"{metadata['attempt']} AS attempt",
            "count(1) AS row_count",
            "count(valor) AS valued_rows",
            "double(coalesce(sum(valor), 0)) AS valor_sum",
        )
        for name, metadata in edition.entry["tables"].items()
        if name not in SIDE_REPORTS
    )


def describe_legends(edition: Edition) -> DataFrame:
    """Read back each analysis and return its row count and sums per legend ``label``."""

    def summarize_table(name: str) -> DataFrame:
        table = edition.read(name)
        label = to_text(
            next(column for column in _LEGENDS if column in table.columns),
            null_as=MISSING_LABEL,
        )
        share = F.col("porcentaje") if "porcentaje" in table.columns else F.lit(0.0)
        return table.groupBy(F.lit(name).alias("analysis"), label.alias("label")).agg(
            F.count("*").alias("row_count"),
            sum_or_zero("valor").cast("double").alias("valor_sum"),
            sum_or_zero(share).alias("porcentaje_sum"),
        )

    return union_all(
        summarize_table(name)
        for name in edition.entry["tables"]
        if name not in SIDE_REPORTS
    )


def describe_changes(edition: Edition) -> DataFrame:
    """Return the before, after, added and removed row counts for each analysis whose changes were logged."""
    changes = [
        {"analysis": name, **counts}
        for name, counts in edition.entry["changes"].items()
    ]
    return create_local_df(edition.folder.spark, changes, _CHANGES_SCHEMA)


def report_full_run(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    territory: str = REGION,
    island: str = ISLAND,
    province: str = PROVINCE,
    year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
    period_formats: Sequence[str] = (),
    detect_periods: bool = False,
    level_names: Mapping[str, str] = SHORT_LEVEL_NAMES,
    excluded_levels: Sequence[str] = NON_STUDY_LEVELS,
    income_files: str = "income_files",
    territory_files: str = "territory_files",
    boundary_files: str = "boundary_files",
    education_workbooks: str = "education_workbooks",
    split_income_files: bool = False,
    split_boundary_files: bool = False,
    split_education_workbooks: bool = False,
    keep_map: bool = False,
    catalog_name: str = "",
) -> DataFrame:
    """Build the full report from raw files and publish its five analyses atomically.

    Each of the four inputs is a file, folder or archive in the data folder, and nothing is written unless all
    exist. The analyses are written to ``<output_dir>/report/current``, and the parsed files and their quarantine to
    ``<output_dir>/report/loaded``. With a ``split_`` option, each file of that kind is read by multiple tasks. With
    ``keep_map``, the boundaries are cached so later editions skip parsing and shuffling them until their files change.
    Returns each analysis's row counts and sum, as read back from the output.
    """
    input_names = zip(
        DELIVERIES,
        (income_files, territory_files, boundary_files, education_workbooks),
        strict=True,
    )
    paths = {kind: delivery_path(spark, data_dir, name) for kind, name in input_names}
    output = resolve_output_folder(spark, data_dir, output_dir)
    publication = open_publication(output / "report", catalog_name)
    census_args = period_formats, level_names, excluded_levels, detect_periods
    config = ReportConfig(territory, island, province, year, categories, *census_args)
    split_kinds = list(
        compress(
            SPLIT_LOADERS,
            (split_income_files, split_boundary_files, split_education_workbooks),
        )
    )
    parsed_map_dir = publication.new_place(output / PARSED_MAP_FILES)
    cached_boundaries = (
        load_cached_geojson(
            paths["boundary_files"], output, split_boundary_files, parsed_map_dir
        )
        if keep_map
        else None
    )
    report = Report.on_files(paths, publication, config, split_kinds, cached_boundaries)
    return describe_edition(report.publish(publication)).drop("attempt")


def report_from_tables(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    territory: str = REGION,
    island: str = ISLAND,
    province: str = PROVINCE,
    year: int = REPORT_YEAR,
    categories: Sequence[str] = INCOME_TYPES,
    period_formats: Sequence[str] = (),
    detect_periods: bool = False,
    level_names: Mapping[str, str] = SHORT_LEVEL_NAMES,
    excluded_levels: Sequence[str] = NON_STUDY_LEVELS,
    log_changes: bool = False,
    keep_map: bool = False,
    catalog_name: str = "",
) -> DataFrame:
    """Publish the report from the loaded tables, resuming an interrupted run if there is one.

    The analyses are written to ``<output_dir>/table_report/current``. ``attempt`` identifies the run that built each.
    With ``log_changes``, the edition's log entry counts the rows added and removed since the last edition. With
    ``keep_map``, the boundaries are cached so later editions skip parsing and shuffling them.
    """
    output = resolve_output_folder(spark, data_dir, output_dir)
    publication = open_publication(output / "table_report", catalog_name)
    census_args = period_formats, level_names, excluded_levels, detect_periods
    config = ReportConfig(territory, island, province, year, categories, *census_args)
    report = Report.on_tables(spark, data_dir, config)
    if keep_map:
        report = replace(report, features=load_cached_boundaries(data_dir, output))
    return describe_edition(report.publish(publication, log_changes)).drop(
        "valued_rows"
    )


def catalog_report(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    catalog_name: str = "",
) -> DataFrame:
    """Publish the report for SQL readers, switching all its tables in one catalog update without moving any files.

    Editions are stored in ``<output_dir>/catalog_report``, and ``catalog_name`` is derived from that path by default.
    Returns each analysis's row counts and sum, as read through the catalog.
    """
    location = resolve_output_folder(spark, data_dir, output_dir) / "catalog_report"
    publication = open_publication(
        location, catalog_name or derive_catalog_name(location, "report")
    )
    return describe_edition(
        Report.on_tables(spark, data_dir).publish(publication), publication.table
    ).drop("attempt")


def configured_report_run(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    settings: str = "",
    catalog_name: str = "",
) -> DataFrame:
    """Publish the report with custom settings and summarize each analysis by legend label.

    ``settings`` is the path to a JSON file that overrides any of the ``ReportConfig`` defaults; if omitted,
    ``ISLAND_EDITION`` is used. The five analyses are published atomically to ``<output_dir>/configured_report/current``,
    alongside ``education_undated``, which holds the census rows with unparseable periods.
    """
    config = (
        ReportConfig(**Location(spark, settings).read_json())
        if settings
        else ISLAND_EDITION
    )
    publication = open_publication(
        resolve_output_folder(spark, data_dir, output_dir) / "configured_report",
        catalog_name,
    )
    return describe_legends(
        Report.on_tables(spark, data_dir, config).publish(publication)
    )


def report_refresh_changes(
    spark: SparkSession,
    data_dir: PathLike,
    output_dir: PathLike | None = None,
    *,
    since: str = "2024-05-01",
) -> DataFrame:
    """Show how the income observations published from ``since`` onwards change the report.

    Publishes a baseline edition from the earlier observations, then replaces it with an edition built from all of
    them, whose log entry counts the changes. The census is not read a second time. Both editions remain readable in
    ``<output_dir>/refreshed_report``.
    """
    publication = Publication(
        resolve_output_folder(spark, data_dir, output_dir) / "refreshed_report"
    )
    report = Report.on_tables(spark, data_dir)
    report.published_before(since).publish(publication)
    return describe_changes(
        report.publish(
            publication, log_changes=True, carry_over=[report.education_table]
        )
    )
