"""SQL equivalents of the ``income`` jobs."""

from islario.domain.terms_sql import build_query

ISLAND_INCOME_BY_YEAR = build_query("""
    SELECT isla, anio, tipo_renta, count(*) AS municipalities, avg(valor) AS mean_valor,
        median(valor) AS median_valor, min(valor) AS min_valor, max(valor) AS max_valor
    FROM current_values JOIN register USING (codigo) GROUP BY ALL""")

ISLAND_TOP_MUNICIPALITIES = build_query("""
    SELECT isla, anio, tipo_renta,
        (row_number() OVER (PARTITION BY isla, anio, tipo_renta ORDER BY valor DESC, codigo))::INT AS place,
        codigo, nombre, valor
    FROM current_values JOIN register USING (codigo) QUALIFY place <= 5""")

POPULATION_WEIGHTED_INCOME = build_query(
    """
    SELECT isla, anio, tipo_renta, count(*) AS municipalities, sum(weight)::BIGINT AS people,
        sum(valor * weight) / sum(weight) AS weighted_valor
    FROM current_values JOIN register USING (codigo) JOIN weights USING (codigo, anio) WHERE weight > 0 GROUP BY ALL""",
    weights="SELECT codigo, anio, sum(total) AS weight FROM details WHERE nivel_estudios = 'Total' GROUP BY ALL",
)

MUNICIPAL_INCOME_TRENDS = build_query(
    """
    SELECT codigo, tipo_renta, anio, valor, valor - earlier AS yearly_change, region_valor,
        valor - region_valor AS region_gap
    FROM current_values LEFT JOIN year_before USING (codigo, tipo_renta, anio)
    LEFT JOIN regional USING (tipo_renta, anio)""",
    year_before="SELECT codigo, tipo_renta, anio + 1 AS anio, valor AS earlier FROM current_values",
    regional="""
        SELECT anio, tipo_renta, first(valor ORDER BY published_at DESC, valor DESC) AS region_valor
        FROM observations WHERE territorio_es = 'Canarias' AND valor IS NOT NULL GROUP BY ALL""",
)

INCOME_WIDE_TABLE = build_query("SELECT * FROM wide_values")

INCOME_SERIES_OUTLIERS = build_query(
    """
    SELECT codigo, tipo_renta, anio, valor, median_valor, mad, (valor - median_valor) / (1.4826 * mad) AS score
    FROM (SELECT *, median(abs(valor - median_valor)) OVER (PARTITION BY codigo, tipo_renta) AS mad FROM centred)
    WHERE mad > 0 AND abs(valor - median_valor) > 3.5 * 1.4826 * mad""",
    centred="""
        SELECT *, median(valor) OVER series AS median_valor FROM current_values
        WINDOW series AS (PARTITION BY codigo, tipo_renta) QUALIFY count(*) OVER series >= 5""",
)

INCOME_SERIES_GAP_FILL = build_query(
    """
    SELECT codigo, tipo_renta, anio, valor, false AS filled FROM current_values
    UNION ALL
    SELECT codigo, tipo_renta, between_year,
        valor + (next_valor - valor) * (between_year - anio) / (next_year - anio), true
    FROM spans JOIN calendar ON anio < between_year AND between_year < next_year""",
    calendar="SELECT DISTINCT anio AS between_year FROM current_values",
    spans="""
        SELECT *, lead(anio) OVER series AS next_year, lead(valor) OVER series AS next_valor FROM current_values
        WINDOW series AS (PARTITION BY codigo, tipo_renta ORDER BY anio)""",
)

INCOME_TREND_FORECAST = build_query(
    """
    SELECT codigo, tipo_renta, anio, intercept + slope * anio AS forecast, years_used
    FROM (SELECT *, last_year + unnest([1, 2]) AS anio FROM fitted)""",
    fitted="""
        SELECT codigo, tipo_renta, count(*) AS years_used, max(anio) AS last_year,
            regr_slope(valor, anio) AS slope, regr_intercept(valor, anio) AS intercept
        FROM current_values GROUP BY ALL HAVING count(*) >= 4""",
)
