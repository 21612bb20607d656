"""SQL equivalents of the jobs in ``analyses``."""

from islario.domain.terms_sql import build_query

INCOME_TREND = build_query("""
    SELECT anio, tipo_renta, valor, territorio_es AS territorio FROM observations
    WHERE territorio_es = 'Canarias' AND valor IS NOT NULL AND anio IS NOT NULL""")

INCOME_BY_YEAR_LABEL = build_query("""
    SELECT coalesce(anio::VARCHAR, 'nan') AS anio, tipo_renta, valor, territorio_es AS territorio FROM observations
    WHERE territorio_es = 'Canarias' AND valor IS NOT NULL""")

INCOME_CHOROPLETH = build_query(
    """
    SELECT poly_id, codigo, nombre, vertex_idx, x, y, tipo_renta AS categoria, valor
    FROM (SELECT * FROM vertices, standard_types)
    LEFT JOIN (SELECT * FROM observations WHERE anio = 2023) USING (codigo, tipo_renta)"""
)

ISLAND_INCOME_COMPOSITION = build_query("SELECT * FROM island_mix")

EDUCATION_LEVEL_SHARES = build_query("SELECT * FROM level_shares")
