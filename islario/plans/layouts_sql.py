"""SQL equivalents of the ``layouts`` jobs."""

from islario.domain.terms_sql import build_query

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FILLED_OUTLINES_SQL = """
    SELECT poly_id, codigo, tipo_renta AS categoria, valor, outline
    FROM (SELECT * FROM outlines, standard_types)
    LEFT JOIN (SELECT DISTINCT codigo, tipo_renta, valor FROM observations WHERE anio = 2023)
        USING (codigo, tipo_renta)"""

TREND_LINE_SERIES = build_query(
    """
    SELECT tipo_renta, row_number() OVER (PARTITION BY tipo_renta ORDER BY anio, valor) - 1 AS point_idx,
        anio, valor, (dense_rank() OVER (ORDER BY tipo_renta) - 1)::INT AS color_slot
    FROM observations
    WHERE territorio_es = 'Canarias' AND anio IS NOT NULL AND tipo_renta IS NOT NULL AND valor IS NOT NULL"""
)

YEAR_DODGED_BARS = build_query(
    """
    SELECT anio, tipo_renta, valor, x_pos, slot, x_pos - 0.45::DOUBLE + (slot - 1) * width AS xmin,
        xmin + width AS xmax, fill_slot
    FROM (SELECT *, 0.9::DOUBLE / max(slot) OVER (PARTITION BY anio) AS width FROM ranked)""",
    bars="""
        SELECT coalesce(anio::VARCHAR, 'nan') AS anio, tipo_renta, valor FROM observations
        WHERE territorio_es = 'Canarias' AND tipo_renta IS NOT NULL AND valor IS NOT NULL""",
    ranked="""
        SELECT *, (dense_rank() OVER (ORDER BY anio))::INT AS x_pos,
            (dense_rank() OVER (PARTITION BY anio ORDER BY tipo_renta))::INT AS slot,
            (dense_rank() OVER (ORDER BY tipo_renta) - 1)::INT AS fill_slot
        FROM bars""",
)

ISLAND_STACKED_BARS = build_query(
    """
    SELECT municipio, segment_idx, tipo_renta, valor, dense_rank() OVER (ORDER BY municipio) AS bar_pos,
        y_start, y_start + valor AS y_end, (dense_rank() OVER (ORDER BY tipo_renta) - 1)::INT AS fill_slot
    FROM stacked""",
    segments="""
        SELECT *, row_number() OVER (PARTITION BY municipio ORDER BY tipo_renta DESC, valor) - 1 AS segment_idx
        FROM island_mix WHERE tipo_renta IS NOT NULL""",
    stacked=f"""
        SELECT *, coalesce(sum(valor) OVER (
            PARTITION BY municipio, valor < 0 ORDER BY segment_idx {_PRECEDING_ROWS_FRAME}), 0) AS y_start
        FROM segments""",
)

EDUCATION_STACKED_BARS = build_query(
    """
    SELECT *, y_start + porcentaje AS y_end, (dense_rank() OVER (ORDER BY nivel_estudios) - 1)::INT AS fill_slot
    FROM stacked""",
    stacked=f"""
        SELECT municipio, nivel_estudios, porcentaje, municipio_rank, coalesce(sum(porcentaje) OVER (
            PARTITION BY municipio, porcentaje < 0 ORDER BY nivel_estudios DESC {_PRECEDING_ROWS_FRAME}), 0) AS y_start
        FROM level_shares WHERE porcentaje IS NOT NULL""",
)

CHOROPLETH_PATHS = build_query(
    """
    SELECT poly_id, codigo, categoria, valor,
        list_transform(outline, lambda point: point[1]) AS xs, list_transform(outline, lambda point: point[2]) AS ys
    FROM fills""",
    fills=_FILLED_OUTLINES_SQL,
)

CHOROPLETH_FILL_SCALE = build_query(
    """
    SELECT poly_id, categoria, valor,
        CASE WHEN valor IS NULL THEN NULL WHEN low = high THEN 0.5 ELSE (valor - low) / (high - low) END AS fill
    FROM (SELECT poly_id, categoria, valor, min(valor) OVER () AS low, max(valor) OVER () AS high FROM fills)""",
    fills=_FILLED_OUTLINES_SQL,
)

CHOROPLETH_PANELS = build_query(
    """
    SELECT categoria, (row_number() OVER (ORDER BY categoria))::INT AS panel, extent.*, coverage.* EXCLUDE (categoria)
    FROM coverage, extent""",
    fills=_FILLED_OUTLINES_SQL,
    extent="SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM vertices",
    coverage="""
        SELECT categoria, count(DISTINCT poly_id) AS pieces,
            count(DISTINCT poly_id) FILTER (valor IS NOT NULL) AS filled_pieces,
            min(valor) AS min_valor, max(valor) AS max_valor
        FROM fills GROUP BY categoria""",
)

CATEGORY_ORDERS = build_query(
    """
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY label) - 1 AS slot,
        row_number() OVER (PARTITION BY dimension ORDER BY label DESC) - 1 AS reverse_rank
    FROM (SELECT dimension, label, count(*) AS row_count FROM uses WHERE label IS NOT NULL GROUP BY ALL)""",
    uses="""
        SELECT 'territorio' AS dimension, territorio_es AS label FROM observations
        UNION ALL SELECT 'tipo_renta', tipo_renta FROM observations
        UNION ALL SELECT 'nivel_estudios', nivel_estudios FROM census
        UNION ALL SELECT 'municipio', municipio FROM census""",
)


def _breaks_sql(ranges_sql: str, key_col: str) -> str:
    """Build a query for the ticks from ``low`` to ``high`` per ``key_col`` and ``scale``, scoring all viable options."""
    return f"""
    WITH extremes AS MATERIALIZED ({ranges_sql}),
    scales AS (
        SELECT {key_col}, scale, (high - low) * IF(scale = 'fill', 0, 0.05)::DOUBLE AS room,
            low - room AS lo, high + room AS hi, hi - lo AS span
        FROM extremes WHERE low IS NOT NULL),
    units AS (
        SELECT *, [10, 50, 20, 25, 40, 30][nice] AS tenths,
            ceil(log10(span / (ticks + 1) / skip / tenths))::INT + coarser AS power, tenths * 10.0 ** power AS unit
        FROM (FROM scales WHERE span > 0), range(1, 4) a(skip), range(1, 7) b(nice), range(2, 14) c(ticks),
            range(2) d(coarser)),
    placed AS (
        SELECT *, unnest(generate_series(
            (floor(hi / unit / skip)::BIGINT - ticks + 1) * skip, ceil(lo / unit / skip)::BIGINT * skip)) AS start
        FROM units),
    best AS (
        SELECT *, range(start, start + ticks * skip, skip) AS multiples,
            start * unit AS head, multiples[-1] * unit AS tail,
            (greatest(hi, tail) - least(lo, head)) / (skip * unit) / 4 AS crowding,
            0.25 * (1 - (nice - 1) / 5 - skip + list_contains(multiples, 0)::INT)
                + 0.2 * (1 - 0.5 * ((hi - tail) ** 2 + (lo - head) ** 2) / (0.1 * span) ** 2)
                + 0.5 * (2 - greatest(crowding, 1 / crowding)) AS score
        FROM placed
        QUALIFY row_number() OVER (
            PARTITION BY {key_col}, scale ORDER BY round(score, 9) DESC, skip, nice, ticks, power, start) = 1),
    shown AS (
        SELECT {key_col}, scale, lo, hi, (unnest(multiples) * tenths || 'e' || power)::DOUBLE AS value FROM best
        UNION ALL SELECT {key_col}, scale, lo, hi, lo FROM scales WHERE span = 0)
    SELECT {key_col}, scale, (row_number() OVER (PARTITION BY {key_col}, scale ORDER BY value) - 1)::INT AS break_idx, value,
        printf('%.' || max(places) OVER (PARTITION BY {key_col}, scale) || 'f', value + 0) AS label, lo, hi
    FROM (
        SELECT *, list_min([n FOR n IN range(18) IF printf('%.' || n || 'f', value)::DOUBLE = value]) AS places
        FROM shown WHERE value BETWEEN lo AND hi)"""


_PANEL_RANGES_SQL = f"""
    SELECT categoria, unnest(['x', 'y', 'fill']) AS scale,
        unnest([min_x, min_y, min_valor]) AS low, unnest([max_x, max_y, max_valor]) AS high
    FROM ({CHOROPLETH_PANELS})"""

CHOROPLETH_PANEL_BREAKS = _breaks_sql(_PANEL_RANGES_SQL, "categoria")

CHART_SCALE_BREAKS = _breaks_sql(
    f"""
    SELECT chart, scale, min(mark) AS low, max(mark) AS high
    FROM (
        SELECT 'trend_line_series' AS chart, unnest(['x', 'y']) AS scale, unnest([anio, valor]) AS mark
            FROM ({TREND_LINE_SERIES})
        UNION ALL SELECT 'year_dodged_bars', 'y', unnest([0, valor]) FROM ({YEAR_DODGED_BARS})
        UNION ALL SELECT 'island_stacked_bars', 'y', unnest([y_start, y_end]) FROM ({ISLAND_STACKED_BARS})
        UNION ALL SELECT 'education_stacked_bars', 'y', unnest([y_start, y_end]) FROM ({EDUCATION_STACKED_BARS})
        UNION ALL SELECT 'choropleth_panels', scale, unnest([low, high]) FROM ({_PANEL_RANGES_SQL}))
    GROUP BY ALL""",
    "chart",
)
