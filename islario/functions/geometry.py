"""Column expressions for GeoJSON geometries.

A geometry is a ``GEOMETRY_TYPE`` struct. Coordinates are stored as JSON strings because nesting depth varies by type.
Once parsed, a position is an array of doubles, a ring is an array of positions and a polygon is an array of rings,
exterior ring first. Coordinates are treated as planar, and ordinates after x and y are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from islario.functions.columns import ColumnOrName, as_column

MEMBERS_TYPE = "array<struct<type:string,coordinates:string>>"
GEOMETRY_TYPE = f"struct<type:string,coordinates:string,geometries:{MEMBERS_TYPE}>"
POLYGONS_TYPE = "array<array<array<array<double>>>>"
GEOMETRY_COLLECTION = "GeometryCollection"

# All quantifiers are possessive, so matching takes linear time and constant stack space, even on long coastlines.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
_POSITION_PATTERN = rf"\[{_WHITESPACE_PATTERN}{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{_NUMBER_PATTERN}{_WHITESPACE_PATTERN})++\]"


def _json_array_pattern(item: str) -> str:
    return rf"\[{_WHITESPACE_PATTERN}(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=\[)|(?=\])))*+\]"


_COORDINATE_PATTERNS = {
    ("Point",): rf"(?:{_POSITION_PATTERN}|\[{_WHITESPACE_PATTERN}\])",
    ("MultiPoint", "LineString"): _json_array_pattern(_POSITION_PATTERN),
    ("MultiLineString", "Polygon"): _json_array_pattern(
        _json_array_pattern(_POSITION_PATTERN)
    ),
    ("MultiPolygon",): _json_array_pattern(
        _json_array_pattern(_json_array_pattern(_POSITION_PATTERN))
    ),
}


def _is_well_formed(member: Column) -> Column:
    """Validate coordinates by regex, since ``from_json`` accepts nulls, incomplete positions and trailing text."""
    geom_type = member["type"]
    coordinates = member["coordinates"]
    is_valid = F.lit(False)
    for geom_types, pattern in _COORDINATE_PATTERNS.items():
        is_valid = F.when(
            geom_type.isin(*geom_types),
            coordinates.rlike(
                rf"\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z"
            ),
        ).otherwise(is_valid)
    return is_valid


def _is_polygonal(member: Column) -> Column:
    return member["type"].isin("Polygon", "MultiPolygon")


def _parse_member_polygons(member: Column) -> Column:
    geom_type = member["type"]
    coordinates = member["coordinates"]
    polygons_json = F.when(
        geom_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    return F.from_json(
        polygons_json.when(geom_type == "MultiPolygon", coordinates).otherwise("[]"),
        POLYGONS_TYPE,
    )


def members(geometry: ColumnOrName) -> Column:
    """Return the well-formed members of a collection, treating any other geometry as a single member."""
    geometry = as_column(geometry)
    singleton = F.array(geometry.dropFields("geometries"))
    all_members = F.when(
        geometry["type"] == GEOMETRY_COLLECTION, geometry["geometries"]
    ).otherwise(singleton)
    return F.filter(all_members, _is_well_formed)


def piece_count(geometry: ColumnOrName) -> Column:
    """Compute ``size(pieces(geometry))`` without parsing coordinate values."""
    geometry = as_column(geometry)
    num_parts = F.when(
        geometry["type"].startswith("Multi"),
        F.json_array_length(geometry["coordinates"]),
    )
    return F.coalesce(
        F.array_size(members(geometry)) * num_parts.otherwise(1), F.lit(0)
    )


def pieces(geometry: ColumnOrName) -> Column:
    """Split a geometry into its parts, in stored order, as ``(piece_type, polygons)`` structs.

    Only the top level is split: a MultiPolygon inside a collection remains one piece.
    """
    geometry = as_column(geometry)
    geom_type = geometry["type"]

    def build_piece(piece_type: Column, polygon_array: Column) -> Column:
        return F.struct(piece_type.alias("piece_type"), polygon_array.alias("polygons"))

    def split_member(member: Column) -> Column:
        member_polygons = _parse_member_polygons(member)
        part_type = F.replace(geom_type, F.lit("Multi"))
        non_polygon_pieces = F.array_repeat(
            build_piece(part_type, member_polygons),
            F.json_array_length(member["coordinates"]),
        )
        return (
            F.when(
                geom_type == "MultiPolygon",
                F.transform(
                    member_polygons,
                    lambda polygon: build_piece(part_type, F.array(polygon)),
                ),
            )
            .when(geom_type.startswith("Multi"), non_polygon_pieces)
            .otherwise(F.array(build_piece(member["type"], member_polygons)))
        )

    return F.flatten(F.transform(members(geometry), split_member))


def polygons(geometry: ColumnOrName) -> Column:
    """Return all polygons of a geometry in stored order, skipping points, lines and malformed members."""
    return F.flatten(F.transform(members(geometry), _parse_member_polygons))


def exterior_ring(rings: ColumnOrName) -> Column:
    """Return a polygon's exterior ring as stored, including the closing position; empty for an empty polygon."""
    return F.flatten(F.slice(rings, 1, 1))


def has_outline(geometry: ColumnOrName) -> Column:
    """Check whether any polygon has a non-empty exterior ring.

    Matches the raw JSON, where only the first position of an exterior ring starts with three opening brackets.
    """
    first_position_pattern = (
        rf"\[{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}[-0-9]"
    )
    return F.exists(
        members(geometry),
        lambda member: _is_polygonal(member)
        & member["coordinates"].rlike(first_position_pattern),
    )


def extract_positions(geometry: ColumnOrName) -> Column:
    """Extract all positions from a geometry of any type or nesting depth, including collection members."""
    geometry = as_column(geometry)
    coordinates_text = F.concat_ws(
        ",", geometry["coordinates"], geometry["geometries"]["coordinates"]
    )
    matches = F.regexp_extract_all(
        coordinates_text, F.lit(rf'(?=\[)(?<!"bbox":){_POSITION_PATTERN}'), 0
    )
    return F.from_json(
        F.concat(F.lit("["), F.array_join(matches, ","), F.lit("]")),
        "array<array<double>>",
    )


def extract_ordinates(positions: ColumnOrName, axis: int) -> Column:
    """Extract the x (``axis`` 0) or y (``axis`` 1) value of each position."""
    return F.transform(positions, lambda position: position[axis])


def count_positions(polygon_array: ColumnOrName) -> Column:
    """Count the stored positions across all rings of the polygons."""
    return F.coalesce(F.array_size(F.flatten(F.flatten(polygon_array))), F.lit(0)).cast(
        "long"
    )


def from_polygons(polygon_array: ColumnOrName) -> Column:
    """Convert an array of polygons to a Polygon or MultiPolygon geometry, or null if the array is empty."""
    polygon_array = as_column(polygon_array)

    def build_geometry(geom_type: str, coordinates: Column) -> Column:
        return F.struct(
            F.lit(geom_type).alias("type"),
            F.to_json(coordinates).alias("coordinates"),
            F.lit(None).cast(MEMBERS_TYPE).alias("geometries"),
        )

    num_polygons = F.array_size(polygon_array)
    single_polygon = F.when(
        num_polygons == 1, build_geometry("Polygon", polygon_array[0])
    )
    return single_polygon.when(
        num_polygons > 1, build_geometry("MultiPolygon", polygon_array)
    )


def to_geojson(geometry: ColumnOrName) -> Column:
    """Serialise a geometry to GeoJSON, preserving number formatting and omitting malformed members."""
    geometry = as_column(geometry)
    template = '{"type":"%s","coordinates":%s}'
    members_json = F.transform(
        members(geometry),
        lambda member: F.format_string(template, member["type"], member["coordinates"]),
    )
    collection_json = F.format_string(
        f'{{"type":"{GEOMETRY_COLLECTION}","geometries":[%s]}}',
        F.concat_ws(",", members_json),
    )
    return F.when(geometry["type"] == GEOMETRY_COLLECTION, collection_json).otherwise(
        F.coalesce(F.get(members_json, 0), F.lit("null"))
    )
