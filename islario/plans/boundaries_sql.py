"""SQL equivalents of the jobs in ``boundaries``."""

from islario.domain.terms_sql import build_query


def _orientation_sql(edge: str, other_edge: str, endpoint: int) -> str:
    return f"""sign(({edge}.x2 - {edge}.x1) * ({other_edge}.y{endpoint} - {edge}.y1)
        - ({edge}.y2 - {edge}.y1) * ({other_edge}.x{endpoint} - {edge}.x1))"""


BOUNDARY_PIECES = build_query("SELECT * EXCLUDE (shapes) FROM map_pieces")

BOUNDARY_VERTICES = build_query("SELECT * FROM vertices")

BOUNDARY_RING_CHECK = build_query(
    """
    SELECT feature_id, polygon_idx, ring_idx, len(ring) AS positions, len(list_distinct(ring)) < 3 AS too_short,
        coalesce(ring[1] != ring[-1], false) AS is_open, crossings IS NOT NULL AS self_crossing
    FROM rings LEFT JOIN crossed USING (feature_id, polygon_idx, ring_idx)
    WHERE too_short OR is_open OR self_crossing""",
    crossed=f"""
        SELECT feature_id, polygon_idx, ring_idx, count(*) AS crossings
        FROM ring_steps a JOIN ring_steps b USING (feature_id, polygon_idx, ring_idx)
        WHERE {_orientation_sql("a", "b", 1)} * {_orientation_sql("a", "b", 2)} < 0 AND {_orientation_sql("b", "a", 1)} * {_orientation_sql("b", "a", 2)} < 0
        GROUP BY ALL""",
)

BOUNDARY_AREA_CENTROID = build_query(
    """
    SELECT feature_id, codigo, sum(weight) AS area, sum(span) AS perimeter,
        sum(weight * centre_x) FILTER (weight != 0) / area AS centroid_x,
        sum(weight * centre_y) FILTER (weight != 0) / area AS centroid_y
    FROM measured GROUP BY feature_id, codigo HAVING area > 1e-9""",
    wedges="""
        SELECT *, (x1 - west) * (y2 - south) - (x2 - west) * (y1 - south) AS wedge
        FROM (SELECT *, min(x1) OVER own AS west, min(y1) OVER own AS south FROM ring_steps
              WINDOW own AS (PARTITION BY feature_id, polygon_idx, ring_idx))""",
    measured="""
        SELECT feature_id, codigo, abs(sum(wedge)) / 2 AS size,
            CASE WHEN size < 1e-12 THEN 0 WHEN ring_idx = 0 THEN size ELSE -size END AS weight,
            west + sum((x1 + x2 - 2 * west) * wedge) / (3 * sum(wedge)) AS centre_x,
            south + sum((y1 + y2 - 2 * south) * wedge) / (3 * sum(wedge)) AS centre_y,
            sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS span
        FROM wedges GROUP BY feature_id, codigo, polygon_idx, ring_idx, west, south""",
)

MUNICIPALITY_NEIGHBOURS = build_query("SELECT * FROM borders")

ISLAND_OUTLINE_EDGES = build_query("""
    SELECT isla, codigo, x1, y1, x2, y2 FROM owned_edges JOIN register USING (codigo)
    QUALIFY count(*) OVER (PARTITION BY isla, x1, y1, x2, y2) = 1""")
