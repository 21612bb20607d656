"""SQL equivalents of the jobs in ``audits``."""

from islario.domain.terms_sql import STANDARD_TYPES, parse_code_sql, build_query


def _normalize_name_sql(name: str) -> str:
    translate_args = "'ABCDEFGHIJKLMNOPQRSTUVWXYZáéíóúüñÁÉÍÓÚÜÑ', 'abcdefghijklmnopqrstuvwxyzaeiouunaeiouun'"
    translated = f"translate({name}, {translate_args})"
    return rf"trim(regexp_replace({translated}, '[\x{{300}}-\x{{36f}}]', '', 'g'), ' ')"


INCOME_SHARE_SUM_CHECK = build_query(
    f"""
    SELECT codigo, anio, count(*)::INT AS types, sum(valor) AS valor_sum,
        CASE WHEN count(*) < 5 THEN 'incomplete' WHEN min(valor) < 0 OR max(valor) > 100 THEN 'out_of_range'
             WHEN abs(sum(valor) - 100) > 0.25 THEN 'bad_sum' END AS problem
    FROM current_values WHERE tipo_renta IN {STANDARD_TYPES} GROUP BY codigo, anio HAVING problem IS NOT NULL"""
)

INCOME_JOIN_KEY_COLLISIONS = build_query("""
    SELECT codigo, anio, tipo_renta, count(*) AS row_count, count(DISTINCT territorio_code) AS code_forms,
        count(DISTINCT coalesce(valor, 'NaN'::DOUBLE)) AS distinct_values,
        CASE WHEN code_forms > 1 THEN 'code_forms' WHEN distinct_values > 1 THEN 'values' ELSE 'repeats' END AS cause
    FROM observations WHERE codigo IS NOT NULL AND anio IS NOT NULL AND tipo_renta IS NOT NULL
    GROUP BY codigo, anio, tipo_renta HAVING count(*) > 1""")

CODE_COVERAGE_AUDIT = build_query(
    """
    SELECT codigo, count(*) FILTER (origin = 1) AS register_rows, count(*) FILTER (origin = 2) AS income_rows,
        count(*) FILTER (origin = 3) AS features, count(*) FILTER (origin = 4) AS education_rows,
        count(DISTINCT origin) = 4 AS complete
    FROM uses WHERE codigo IS NOT NULL GROUP BY codigo""",
    uses="""
        SELECT codigo, 1 AS origin FROM register UNION ALL SELECT codigo, 2 FROM observations
        UNION ALL SELECT codigo, 3 FROM boundaries UNION ALL SELECT codigo, 4 FROM census""",
)

ISLAND_NAME_JOIN_AUDIT = build_query(
    """
    SELECT isla, territorio_code, territorio_es, min(problem) AS problem, row_count
    FROM (SELECT s.*, isla, 'name_only' AS problem FROM spellings s JOIN register ON nombre = territorio_es
          UNION SELECT s.*, isla, 'code_only' FROM spellings s JOIN register r ON r.codigo = s.codigo)
    GROUP BY ALL HAVING count(*) = 1""",
    spellings="""
        SELECT territorio_code, territorio_es, codigo, count(*) AS row_count FROM observations
        WHERE territorio_code IS NOT NULL AND territorio_es IS NOT NULL GROUP BY ALL""",
)

# DuckDB's levenshtein operates on bytes, so map the few non-ASCII characters in each pair to uppercase ASCII
# letters, which never appear in normalized names.
TERRITORY_NAME_MATCHES = build_query(
    """
    SELECT territorio_es, nombre, distance
    FROM missed LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (territorio_es)
    QUALIFY row_number() OVER (PARTITION BY territorio_es ORDER BY distance, nombre) = 1""",
    missed=f"""
        SELECT DISTINCT territorio_es, {_normalize_name_sql("territorio_es")} AS sought FROM observations
        WHERE codigo IS NOT NULL AND territorio_es IS NOT NULL
            AND territorio_es NOT IN (SELECT nombre FROM territories)""",
    known=f"SELECT DISTINCT nombre, {_normalize_name_sql('nombre')} AS offered FROM territories",
    compared=r"""
        SELECT territorio_es, nombre, regexp_replace(sought || offered, '[\x00-\x7f]', '', 'g') AS wide,
            levenshtein(translate(sought, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                        translate(offered, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
        FROM missed JOIN known ON abs(length(sought) - length(offered)) <= 2""",
)

EDUCATION_SUBTOTAL_CHECK = build_query("""
    SELECT seccion_id, anio, nivel_estudios,
        (sum(total) FILTER (sexo = 'Total' AND nacionalidad = 'Total'))::BIGINT AS subtotal,
        (sum(total) FILTER (is_detail))::BIGINT AS detail_sum,
        count(*) FILTER (is_detail AND total IS NULL) AS withheld, subtotal - detail_sum AS difference
    FROM census WHERE anio IS NOT NULL AND nivel_estudios IS NOT NULL
    GROUP BY seccion_id, anio, nivel_estudios HAVING subtotal != detail_sum""")

EDUCATION_LABEL_COLLISIONS = build_query("""
    SELECT *, count(*) OVER (PARTITION BY municipio) AS codes_for_name,
        count(*) OVER (PARTITION BY codigo) AS names_for_code
    FROM (SELECT municipio, codigo, count(*) AS row_count FROM census WHERE codigo IS NOT NULL GROUP BY ALL)
    QUALIFY codes_for_name > 1 OR names_for_code > 1""")

INCOME_DELIVERY_CHANGES = build_query(
    """
    SELECT codigo, anio, tipo_renta, valor AS old_valor, new_valor,
        CASE WHEN valor IS NULL THEN 'new' WHEN valor = new_valor THEN 'same' ELSE 'revised' END AS outcome
    FROM delivered LEFT JOIN current_values USING (codigo, anio, tipo_renta)
    WHERE codigo IS NOT NULL AND anio IS NOT NULL AND tipo_renta IS NOT NULL""",
    delivered=f"""
        SELECT {parse_code_sql("split_part(territorio_code, '_', 1)")} AS codigo, time_period_code AS anio,
            medidas_es AS tipo_renta, first(obs_value ORDER BY published_at DESC, obs_value DESC) AS new_valor
        FROM income_records WHERE obs_value IS NOT NULL GROUP BY ALL""",
)
