"""SQL equivalents of the jobs in ``report``."""

from islario.domain.terms_sql import SHARED_CTES, build_query
from islario.plans import analyses_sql

_ANALYSES = {
    "income_trend": analyses_sql.INCOME_TREND,
    "income_by_year_label": analyses_sql.INCOME_BY_YEAR_LABEL,
    "income_choropleth": analyses_sql.INCOME_CHOROPLETH,
    "island_income_composition": analyses_sql.ISLAND_INCOME_COMPOSITION,
    "education_level_shares": analyses_sql.EDUCATION_LEVEL_SHARES,
}
_PREVIOUS_OBSERVATIONS_SQL = (
    "(SELECT * FROM income_observations WHERE published_at < TIMESTAMP '2024-05-01')"
)

REPORT_FROM_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS analysis, 1 AS attempt, count(*) AS row_count, coalesce(fsum(valor), 0) AS valor_sum
    FROM ({query})"""
    for name, query in _ANALYSES.items()
)

CATALOG_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS analysis, count(*) AS row_count, count(valor) AS valued_rows,
        coalesce(fsum(valor), 0) AS valor_sum
    FROM ({query})""" for name, query in _ANALYSES.items()
)

REPORT_REFRESH_CHANGES = " UNION ALL ".join(
    f"""(
    WITH earlier AS ({query.replace("income_observations", _PREVIOUS_OBSERVATIONS_SQL)}), later AS ({query})
    SELECT *, rows_added + rows_removed > 0 AS changed
    FROM (
        SELECT '{name}' AS analysis,
            (SELECT count(*) FROM earlier) AS rows_before,
            (SELECT count(*) FROM later) AS rows_after,
            (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added,
            (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed))"""
    for name, query in _ANALYSES.items()
)

CONFIGURED_REPORT_RUN = build_query(
    """
    SELECT analysis, coalesce(label, 'nan') AS label, count(*) AS row_count, coalesce(fsum(valor), 0) AS valor_sum,
        coalesce(fsum(porcentaje), 0) AS porcentaje_sum
    FROM (
        SELECT 'income_trend' AS analysis, tipo_renta AS label, valor, NULL::DOUBLE AS porcentaje
        FROM own_values WHERE anio IS NOT NULL
        UNION ALL SELECT 'income_by_year_label', tipo_renta, valor, NULL FROM own_values
        UNION ALL SELECT 'income_choropleth', tipo_renta, valor, NULL
        FROM (SELECT codigo, unnest(['Pensiones', 'Ingresos sin clasificar']) AS tipo_renta FROM vertices)
        LEFT JOIN (SELECT * FROM observations WHERE anio = 2022) USING (codigo, tipo_renta)
        UNION ALL SELECT 'island_income_composition', tipo_renta, valor, NULL FROM observations
        WHERE anio = 2022 AND valor IS NOT NULL
            AND territorio_es IN (SELECT nombre FROM territories WHERE isla = 'Gran Canaria')
        UNION ALL SELECT 'education_level_shares', level, valor,
            valor / nullif(sum(valor) OVER (PARTITION BY municipio), 0) * 100 FROM level_sums)
    GROUP BY 1, 2""",
    own_values="SELECT * FROM observations WHERE territorio_es = 'Gran Canaria' AND valor IS NOT NULL",
    census=SHARED_CTES["census"].replace(
        "FROM education_counts",
        r"""FROM (SELECT * REPLACE (regexp_replace(periodo, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS periodo)
            FROM education_counts)""",
    ),
    level_sums="""
        SELECT municipio, coalesce(sum(total), 0) AS valor,
            CASE WHEN nivel_estudios = 'total' THEN 'Total'
                 WHEN nivel_estudios IN ('Educación primaria', 'Primera etapa de Educación Secundaria y similar')
                    THEN 'Básica'
                 ELSE nivel_estudios END AS level
        FROM census
        WHERE starts_with(codigo_provincia, '07') AND anio = 2022 AND level NOT IN ('Total', 'Talleres y cursos libres')
        GROUP BY ALL""",
)
