"""Decompose features into parts, outlines, vertices, rings and edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.functions import geometry
from islario.operators.ordering import running_totals

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
RING_KEY = ["feature_id", "polygon_idx", "ring_idx"]
_GEOMETRY_COLUMNS = ["geometry", "pieces", "piece_count"]


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def with_pieces(features: DataFrame) -> DataFrame:
    """Replace each feature's ``geometry`` with its decoded ``pieces`` and ``piece_count``, ready for storage.

    The other functions in this module accept features in either form.
    """
    decoded = features.withColumn(
        "pieces", F.coalesce(geometry.pieces("geometry"), F.array())
    ).drop("geometry")
    return decoded.withColumn("piece_count", F.size("pieces"))


def is_decoded(features: DataFrame) -> bool:
    """Return whether the features have been decoded by ``with_pieces``."""
    return "geometry" not in features.columns


def explode_parts(features: DataFrame) -> DataFrame:
    """Explode features into one row per part, with ``piece_idx``, ``piece_type`` and the part's ``polygons``."""
    other_cols = _columns_except(features, *_GEOMETRY_COLUMNS)
    pieces = F.col("pieces") if is_decoded(features) else geometry.pieces("geometry")
    parts = features.select(
        *other_cols, F.posexplode(pieces).alias("piece_idx", "_piece")
    )
    return parts.select(*other_cols, "piece_idx", "_piece.*")


def compute_piece_offsets(
    features: DataFrame, feature_key: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's key, ``keep_cols`` and the global offset of its first part (``_first``), without geometry.

    ``feature_key`` identifies and orders the features.
    """
    count = (
        F.col("piece_count")
        if is_decoded(features)
        else geometry.piece_count("geometry")
    )
    counts = features.select(*feature_key, *keep_cols, count.alias("_pieces"))
    return running_totals(counts, feature_key, {"_first": F.col("_pieces")}).drop(
        "_pieces"
    )


def with_poly_id(parts: DataFrame) -> DataFrame:
    """Replace ``_first`` with ``poly_id``, the part's zero-based global index as a string."""
    return parts.withColumn("poly_id", F.expr("string(_first + piece_idx)")).drop(
        "_first"
    )


def numbered_parts(
    features: DataFrame, feature_key: Sequence[str] = ("feature_id",)
) -> DataFrame:
    """Apply ``explode_parts`` and add ``poly_id``. Only the feature keys and part counts are sorted."""
    with_offsets = features.join(
        compute_piece_offsets(features, feature_key), list(feature_key), "left"
    )
    return with_poly_id(explode_parts(with_offsets))


def filter_polygon_parts(parts: DataFrame) -> DataFrame:
    """Keep non-empty polygon parts, replacing ``polygons`` with an ``outline`` of their concatenated exterior rings."""
    outline = F.flatten(F.transform("polygons", geometry.exterior_ring))
    return (
        parts.withColumn("outline", outline)
        .filter("size(outline) > 0")
        .drop("polygons")
    )


def extract_numbered_outlines(
    features: DataFrame,
    keep_cols: Sequence[str],
    feature_key: Sequence[str] = ("feature_id",),
) -> DataFrame:
    """Return one row per non-empty polygon part, with ``poly_id``, ``keep_cols`` and ``outline``.

    Points, lines and empty polygons are numbered before they are dropped, so the ids have gaps.
    """
    return filter_polygon_parts(numbered_parts(features, feature_key)).select(
        "poly_id", *keep_cols, "outline"
    )


def explode_vertices(outlines: DataFrame, vertices_col: str = "outline") -> DataFrame:
    """Explode outlines or rings into one row per vertex, in drawing order, with ``vertex_idx``, ``x`` and ``y``."""
    other_cols = _columns_except(outlines, vertices_col)
    vertices = outlines.select(
        *other_cols, F.posexplode(vertices_col).alias("vertex_idx", "_position")
    )
    return vertices.selectExpr(
        *other_cols, "vertex_idx", "_position[0] AS x", "_position[1] AS y"
    )


def flatten_boundaries(features: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Flatten the map into a vertex table with ``poly_id``, ``vertex_idx``, ``keep_cols``, ``x`` and ``y``."""
    return explode_vertices(extract_numbered_outlines(features, keep_cols)).select(
        "poly_id", "vertex_idx", *keep_cols, "x", "y"
    )


def with_polygons(features: DataFrame) -> DataFrame:
    """Replace each feature's ``geometry`` with its decoded ``polygons``."""
    polygons = (
        F.flatten("pieces.polygons")
        if is_decoded(features)
        else geometry.polygons("geometry")
    )
    return features.withColumn("polygons", polygons).drop(*_GEOMETRY_COLUMNS)


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode ``polygons`` into one row per ring: ``polygon_idx``, ``ring_idx`` (0 for the exterior) and ``ring``."""
    other_cols = _columns_except(shapes, "polygons")
    # An outer explode stops Spark from adding an empty-array filter, which would decode the geometry a second time.
    polygons = shapes.select(
        *other_cols, F.posexplode_outer("polygons").alias("polygon_idx", "_rings")
    )
    return polygons.select(
        *other_cols, "polygon_idx", F.posexplode("_rings").alias("ring_idx", "ring")
    )


def directed_edges(rings: DataFrame) -> DataFrame:
    """Explode each ``ring`` into directed edges, including the closing edge. Zero-length edges are dropped."""
    other_cols = _columns_except(rings, "ring")
    with_next_vertices = rings.withColumn(
        "_next", F.expr("concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))")
    )
    vertex_pairs = with_next_vertices.selectExpr(
        *other_cols, "inline(arrays_zip(ring, _next)) AS (_from, _to)"
    )
    edges = vertex_pairs.selectExpr(
        *other_cols, "_from[0] AS x1", "_from[1] AS y1", "_to[0] AS x2", "_to[1] AS y2"
    )
    return edges.filter("x1 != x2 OR y1 != y2")


def normalize_edge_direction(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints by x, then y, so that edges compare equal regardless of direction."""
    is_ordered = "x1 < x2 OR (x1 = x2 AND y1 <= y2)"
    swaps = zip(EDGE_COLUMNS, ["x2", "y2", "x1", "y1"], strict=True)
    return edges.withColumns(
        {
            name: F.expr(f"IF({is_ordered}, {name}, {swapped_name})")
            for name, swapped_name in swaps
        }
    )


def ring_edges(shapes: DataFrame) -> DataFrame:
    """Return the undirected edges of all rings in ``polygons``, including holes."""
    return normalize_edge_direction(directed_edges(explode_rings(shapes)))
