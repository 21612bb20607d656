"""Municipality adjacency, computed by grouping identical edges without pairwise geometry comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.operators.joins import join_aggregate
from islario.runtime.scratch import materialize
from islario.spatial.shapes import EDGE_COLUMNS, ring_edges, with_polygons


def _edges_with_code(features: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    features_with_code = features.filter("codigo IS NOT NULL").select(
        "codigo", *extra_cols, "geometry"
    )
    return ring_edges(with_polygons(features_with_code)).select(
        *EDGE_COLUMNS, *extra_cols, "codigo"
    )


def find_neighbours(features: DataFrame) -> DataFrame:
    """Return the pairs ``codigo_a < codigo_b`` that share an edge, with ``shared_edges`` and ``border_length``.

    Repeated features are deduplicated first. Edges are then aggregated by the set of municipalities sharing them, so
    pairs are generated once per set rather than once per edge.
    """
    edges = _edges_with_code(features).distinct()
    edge_stats = edges.groupBy(*EDGE_COLUMNS).agg(
        F.expr("count(1) AS owners"),
        F.expr("min(codigo) AS codigo_a"),
        F.expr("max(codigo) AS codigo_b"),
        F.expr("bit_xor(xxhash64(codigo)) AS company"),
    )
    borders = (
        edge_stats.filter("owners > 1")
        .groupBy("owners", "codigo_a", "codigo_b", "company")
        .agg(
            F.expr("count(1) AS shared_edges"),
            F.expr("sum(hypot(x2 - x1, y2 - y1)) AS border_length"),
            *(
                F.min_by(name, F.xxhash64(*EDGE_COLUMNS)).alias(name)
                for name in EDGE_COLUMNS
            ),
        )
    )
    materialized = materialize(borders, crowded=F.expr("count_if(owners > 2)"))
    measure_cols = ["shared_edges", "border_length"]
    pairs = materialized.frame.filter("owners = 2").select(
        "codigo_a", "codigo_b", *measure_cols
    )
    if materialized.metrics["crowded"]:
        # Join on one representative edge per border. Hint the join, as the planner underestimates edges per feature.
        multiway_borders = materialized.frame.filter("owners > 2").select(
            *EDGE_COLUMNS, *measure_cols
        )
        members = materialize(
            _edges_with_code(features)
            .join(multiway_borders.hint("shuffle_hash"), EDGE_COLUMNS)
            .distinct()
        ).frame
        other_members = members.selectExpr(*EDGE_COLUMNS, "codigo AS codigo_b")
        multiway_pairs = (
            members.withColumnRenamed("codigo", "codigo_a")
            .join(other_members, EDGE_COLUMNS)
            .filter("codigo_a < codigo_b")
        )
        pairs = pairs.unionByName(multiway_pairs.drop(*EDGE_COLUMNS))
    return pairs.groupBy("codigo_a", "codigo_b").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def build_spanning_links(features: DataFrame, group_col: str) -> DataFrame:
    """Return enough links to connect all neighbours that have the same ``group_col`` value.

    Each municipality on an edge is linked only to the one with the lowest code, so links never outnumber edges.
    """
    edges = _edges_with_code(features, [group_col]).distinct()
    edge_stats = edges.groupBy(*EDGE_COLUMNS, group_col).agg(
        F.min("codigo").alias("_first"), F.count("*").alias("_owners")
    )
    links = join_aggregate(
        edges,
        edge_stats.filter("_owners > 1").hint("merge"),
        [*EDGE_COLUMNS, group_col],
    )
    return links.filter("codigo != _first").select("_first", "codigo")


def dissolve_edges(features: DataFrame, group_col: str) -> DataFrame:
    """Return each group's boundary: the edges belonging to exactly one of its municipalities, with that ``codigo``."""
    grouped_edges = _edges_with_code(features, [group_col]).groupBy(
        group_col, *EDGE_COLUMNS
    )
    code_ranges = grouped_edges.agg(
        F.min("codigo").alias("codigo"), F.max("codigo").alias("_last")
    )
    return code_ranges.filter("codigo = _last").select(
        group_col, "codigo", *EDGE_COLUMNS
    )
