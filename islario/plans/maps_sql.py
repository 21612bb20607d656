"""SQL equivalents of the ``maps`` jobs."""

from islario.domain.terms_sql import STANDARD_TYPES, build_query

_PENSIONS_SQL = "SELECT codigo, valor FROM current_values WHERE anio = 2023 AND tipo_renta = 'Pensiones'"

CHOROPLETH_YEAR_FRAMES = build_query(
    """
    SELECT *, CASE WHEN valor IS NOT NULL THEN
        1 + 5 * (rank() OVER (PARTITION BY tipo_renta ORDER BY valor NULLS LAST) - 1)
            // nullif(count(valor) OVER (PARTITION BY tipo_renta), 0) END::INT AS color_class
    FROM frames""",
    slots=f"""
        SELECT * FROM (SELECT DISTINCT codigo FROM outlines WHERE codigo IS NOT NULL),
            (SELECT DISTINCT anio FROM current_values WHERE tipo_renta IN {STANDARD_TYPES}), standard_types""",
    frames="SELECT slots.*, valor FROM slots LEFT JOIN current_values USING (codigo, anio, tipo_renta)",
)

CHOROPLETH_RASTER = build_query(
    """
    SELECT cell_x, cell_y, feature_id, codigo, valor
    FROM (SELECT cell_x, cell_y, max(feature_id) AS feature_id FROM covered GROUP BY ALL)
    JOIN boundaries USING (feature_id) LEFT JOIN pensions USING (codigo)""",
    pensions=_PENSIONS_SQL,
    walls="SELECT * FROM ring_steps WHERE ring_idx = 0",
    boxes="""
        SELECT feature_id, polygon_idx, range(floor(min(x1) * 100)::BIGINT, ceil(max(x1) * 100)::BIGINT) AS across,
            range(floor(min(y1) * 100)::BIGINT, ceil(max(y1) * 100)::BIGINT) AS up
        FROM walls GROUP BY ALL""",
    centres="""
        SELECT *, (cell_x + 0.5::DOUBLE) / 100 AS x, (cell_y + 0.5::DOUBLE) / 100 AS y
        FROM (SELECT * EXCLUDE (up), unnest(up) AS cell_y
            FROM (SELECT * EXCLUDE (across), unnest(across) AS cell_x FROM boxes))""",
    covered="""
        SELECT feature_id, polygon_idx, cell_x, cell_y FROM centres JOIN walls USING (feature_id, polygon_idx)
        WHERE (y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / nullif(y2 - y1, 0)
        GROUP BY ALL HAVING count(*) % 2 = 1""",
)

CHOROPLETH_GEOJSON_EXPORT = build_query("""
    SELECT feature_id, codigo, nombre, geometry.type AS geometry_type, positions,
        otras_prestaciones, otros_ingresos, pensiones, desempleo, sueldos
    FROM boundaries
    JOIN (SELECT feature_id, sum(len(ring))::BIGINT AS positions FROM rings GROUP BY ALL) USING (feature_id)
    LEFT JOIN (SELECT * FROM wide_values WHERE anio = 2023) USING (codigo)
    WHERE feature_id IN (SELECT feature_id FROM outlines)""")

INCOME_SPATIAL_AUTOCORRELATION = build_query(
    """
    SELECT anio, tipo_renta, municipalities, count(*) AS pairs,
        CASE WHEN varies THEN municipalities / count(*) * sum((a - mean) * (b - mean)) / scatter END AS morans_i
    FROM valued JOIN spreads USING (anio, tipo_renta) GROUP BY anio, tipo_renta, municipalities, varies, scatter""",
    valued=f"""
        SELECT anio, tipo_renta, codigo_a, codigo_b, a, b FROM borders
        JOIN (SELECT codigo AS codigo_a, anio, tipo_renta, valor AS a FROM current_values) USING (codigo_a)
        JOIN (SELECT codigo AS codigo_b, anio, tipo_renta, valor AS b FROM current_values)
            USING (codigo_b, anio, tipo_renta)
        WHERE tipo_renta IN {STANDARD_TYPES}""",
    spreads="""
        SELECT anio, tipo_renta, count(*) AS municipalities, avg(a) AS mean, var_pop(a) * count(*) AS scatter,
            min(a) < max(a) AS varies
        FROM (SELECT anio, tipo_renta, codigo_a, a FROM valued UNION SELECT anio, tipo_renta, codigo_b, b FROM valued)
        GROUP BY ALL""",
)

INCOME_HOT_SPOTS = build_query(
    """
    SELECT codigo, tipo_renta, valor, (valor - mean) / deviation AS score,
        (nearby - mean) / deviation AS neighbour_score,
        CASE WHEN score >= 1 AND neighbour_score >= 1 THEN 'hot'
             WHEN score <= -1 AND neighbour_score <= -1 THEN 'cold'
             WHEN score >= 1 AND neighbour_score < 0 OR score <= -1 AND neighbour_score > 0 THEN 'outlier'
        END AS pattern
    FROM (
        SELECT *, avg(valor) OVER panel AS mean, nullif(stddev_pop(valor) OVER panel, 0) AS deviation
        FROM surrounded WINDOW panel AS (PARTITION BY tipo_renta))""",
    figures=f"SELECT * FROM current_values WHERE anio = 2023 AND tipo_renta IN {STANDARD_TYPES}",
    surrounded="""
        SELECT own.codigo, own.tipo_renta, own.valor, avg(other.valor) AS nearby
        FROM figures own JOIN adjacent USING (codigo)
        JOIN figures other ON other.codigo = neighbour AND other.tipo_renta = own.tipo_renta
        GROUP BY ALL""",
)

CONTIGUOUS_INCOME_ZONES = build_query(
    """
    SELECT codigo, valor, band, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_size
    FROM banded JOIN (SELECT codigo, min(origin) AS zone_id FROM reached GROUP BY ALL) USING (codigo)""",
    banded=f"""
        SELECT *, least(greatest(floor(valor / 10), 0), 9)::INT AS band FROM ({_PENSIONS_SQL})
        WHERE codigo IN (SELECT codigo FROM boundaries)""",
    reached="""
        SELECT codigo, band, codigo AS origin FROM banded
        UNION
        SELECT neighbour, band, origin FROM reached JOIN adjacent USING (codigo)
        JOIN (SELECT codigo AS neighbour, band FROM banded) USING (neighbour, band) WHERE origin < neighbour""",
)
