"""SQL equivalents of the streaming jobs' results once all input has been processed."""

from islario.domain.terms_sql import build_query

STREAM_INCOME_FILES = build_query("""
    SELECT file_id, count(*) AS records, count(obs_value) AS valued_records, coalesce(sum(obs_value), 0) AS valor_sum
    FROM income_records GROUP BY file_id""")

STREAM_REGION_TREND = build_query("""
    SELECT anio, tipo_renta, first(valor ORDER BY published_at DESC, valor DESC) AS valor,
        max(published_at) AS published_at, count(*) AS reports
    FROM observations
    WHERE territorio_es = 'Canarias' AND anio IS NOT NULL AND tipo_renta IS NOT NULL AND valor IS NOT NULL
    GROUP BY anio, tipo_renta""")

STREAM_ISLAND_COMPOSITION = build_query(
    "SELECT DISTINCT municipio, tipo_renta, published_at, valor FROM island_mix WHERE tipo_renta IS NOT NULL"
)

STREAM_EDUCATION_SHARES = build_query(
    """
    SELECT *, valor / nullif(total_municipio, 0) * 100 AS porcentaje
    FROM (SELECT *, (sum(valor) OVER (PARTITION BY anio, municipio))::BIGINT AS total_municipio FROM sums)""",
    sums="""
        SELECT anio, municipio, nivel_estudios, coalesce(sum(total), 0)::BIGINT AS valor
        FROM census WHERE anio IS NOT NULL AND is_study GROUP BY ALL""",
)

STREAM_DAILY_FEED_QUALITY = build_query("""
    SELECT published_at::DATE AS published_on, count(*) AS row_count, count(*) - count(valor) AS missing_values,
        count(*) FILTER (starts_with(territorio_code, 'ES')) AS aggregate_rows,
        count(*) - count(codigo) - aggregate_rows AS malformed_codes
    FROM observations GROUP BY published_on""")
