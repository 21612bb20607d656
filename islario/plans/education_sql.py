"""SQL equivalents of the jobs in ``education``."""

from islario.domain.terms_sql import STANDARD_TYPES, build_query

EDUCATION_SHARES_BY_GROUP = build_query(
    """
    SELECT *, valor / nullif(total_grupo, 0) * 100 AS porcentaje
    FROM (SELECT *, (sum(valor) OVER (PARTITION BY codigo, anio, breakdown, grupo))::BIGINT AS total_grupo
        FROM sums)""",
    sums="""
        SELECT codigo, anio, breakdown, grupo, nivel_estudios, coalesce(sum(total), 0)::BIGINT AS valor
        FROM (SELECT *, unnest(['sexo', 'nacionalidad']) AS breakdown, unnest([sexo, nacionalidad]) AS grupo
            FROM details)
        WHERE is_study AND grupo IS NOT NULL GROUP BY ALL""",
)

EDUCATION_TERRITORY_ROLLUP = build_query(
    "SELECT *, valor / nullif(sum(valor) OVER (PARTITION BY tier, area, anio), 0) * 100 AS porcentaje FROM sums",
    sums="""
        SELECT tier, area, anio, nivel_estudios, sum(valor)::BIGINT AS valor
        FROM (SELECT *, unnest(['municipio', 'isla', 'provincia', 'region']) AS tier,
                  unnest([cpro || cmun, isla, cpro, 'Canarias']) AS area
              FROM students JOIN register USING (codigo))
        GROUP BY ALL""",
)

INDICATOR_LONG_TABLE = build_query("""
    SELECT 'income' AS source, codigo, anio, tipo_renta AS indicator, valor AS porcentaje,
        NULL::BIGINT AS people, published_at
    FROM current_values
    UNION ALL
    SELECT 'education', codigo, anio, nivel_estudios,
        valor / nullif(sum(valor) OVER (PARTITION BY codigo, anio), 0) * 100, valor, NULL
    FROM students""")

INCOME_EDUCATION_CORRELATION = build_query(
    f"""
    SELECT anio, tipo_renta, nivel_estudios, count(*) AS municipalities,
        CASE WHEN count(DISTINCT valor) > 1 AND count(DISTINCT portion) > 1 THEN corr(valor, portion) END AS correlation
    FROM current_values JOIN portions USING (codigo, anio)
    WHERE tipo_renta IN {STANDARD_TYPES} GROUP BY ALL HAVING count(*) >= 3""",
    portions="""
        SELECT codigo, anio, nivel_estudios, valor / sum(valor) OVER place AS portion FROM students
        WINDOW place AS (PARTITION BY codigo, anio) QUALIFY sum(valor) OVER place > 0""",
)

EDUCATION_RAKING = build_query(
    "SELECT codigo, nivel_estudios, base, estimate FROM fitted WHERE pass = 20",
    cells="""
        SELECT codigo, nivel_estudios, max(valor) FILTER (anio = 2023) AS base, max(valor) FILTER (anio = 2024) AS goal
        FROM students GROUP BY ALL HAVING base > 0 AND goal > 0""",
    fitted="""
        SELECT codigo, nivel_estudios, base, goal, base::DOUBLE AS estimate, 0 AS pass FROM cells
        UNION ALL
        SELECT codigo, nivel_estudios, base, goal,
            scaled * sum(goal) OVER by_level / sum(scaled) OVER by_level, pass + 1
        FROM (SELECT *, estimate * sum(goal) OVER by_code / sum(estimate) OVER by_code AS scaled
              FROM fitted WHERE pass < 20 WINDOW by_code AS (PARTITION BY codigo))
        WINDOW by_level AS (PARTITION BY nivel_estudios)""",
)
