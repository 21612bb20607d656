"""SQL equivalents of the jobs in ``stores``."""

from islario.domain.terms_sql import build_query

MUNICIPAL_INCOME_TABLE = build_query("""
    SELECT codigo,
        CASE WHEN contains(territorio_code, '_') THEN territorio_code[strpos(territorio_code, '_') + 1:] END AS sufijo,
        anio, tipo_renta, valor, published_at
    FROM observations WHERE codigo IS NOT NULL""")

CLEAN_EDUCATION_TABLE = build_query("""
    SELECT seccion_id, codigo, municipio, sexo, nacionalidad, nivel_estudios, fecha, anio, total AS valor
    FROM census WHERE fecha IS NOT NULL""")

INCOME_YEAR_OVERWRITE = build_query("""
    SELECT anio,
        CASE WHEN regexp_matches(territorio_code, '^[0-9]{2}') THEN territorio_code[:2] ELSE 'other' END AS provincia,
        count(*) AS row_count, coalesce(sum(valor), 0) AS valor_sum
    FROM (SELECT * FROM observations WHERE anio != 2023
          UNION ALL SELECT DISTINCT * FROM observations WHERE anio = 2023 AND valor IS NOT NULL)
    GROUP BY ALL""")

INCOME_CURRENT_UPSERT = build_query("SELECT * FROM current_values")

INCOME_CATALOG_TABLE = build_query("SELECT * FROM current_values")

STORED_TERRITORY_TREND = build_query("""
    SELECT anio, tipo_renta, valor, territorio_es AS territorio FROM observations
    WHERE territorio_es = 'Canarias' AND valor IS NOT NULL AND anio IS NOT NULL""")

# The output of ``income_store_compaction`` without the file numbers, which depend on Spark's range boundaries.
TERRITORY_TOTALS = build_query("""
    SELECT territorio_es, count(*) AS row_count, coalesce(sum(valor), 0) AS valor_sum,
        max(published_at) AS last_published
    FROM observations GROUP BY ALL""")

REGISTER_MERGE = build_query(
    """
    SELECT cpro, cmun, coalesce(w.cisla, t.cisla) AS cisla, coalesce(w.isla, t.isla) AS isla,
        coalesce(w.dc, t.dc) AS dc, coalesce(w.nombre, t.nombre) AS nombre,
        CASE WHEN t.nombre IS NULL THEN 'inserted'
             WHEN w.cisla != t.cisla OR w.isla != t.isla OR w.dc != t.dc OR w.nombre != t.nombre THEN 'updated'
             ELSE 'unchanged' END AS outcome
    FROM territories t FULL JOIN winners w USING (cpro, cmun)""",
    winners="""
        SELECT * FROM register_records WHERE (cpro || cisla || isla || cmun || dc || nombre) IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY cpro, cmun
            ORDER BY published_at DESC, file_id DESC, nombre DESC, isla DESC, cisla DESC, dc DESC) = 1""",
)

INCOME_REVISION_HISTORY = build_query(
    """
    SELECT codigo, anio, tipo_renta, (row_number() OVER figure)::INT AS version, valor,
        published_at AS valid_from, lead(published_at) OVER figure AS valid_to
    FROM changes WINDOW figure AS (PARTITION BY codigo, anio, tipo_renta ORDER BY published_at)""",
    moments="SELECT codigo, anio, tipo_renta, published_at, max(valor) AS valor FROM published GROUP BY ALL",
    changes="""
        SELECT * FROM moments
        QUALIFY valor IS DISTINCT FROM lag(valor) OVER (PARTITION BY codigo, anio, tipo_renta ORDER BY published_at)""",
)
