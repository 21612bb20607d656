"""SQL equivalents of the ``extracts`` jobs."""

from islario.domain.terms_sql import build_query, null_if_missing_sql


def _csv_round_trip_sql(*columns: str) -> str:
    return ", ".join(f"{null_if_missing_sql(column)} AS {column}" for column in columns)


INCOME_CSV_EXPORT = f"""
    SELECT * EXCLUDE (extract_id, published_at)
        REPLACE ({_csv_round_trip_sql("territorio_es", "territorio_code", "medidas_es", "nota")},
            CASE WHEN NOT isnan(obs_value) THEN obs_value END AS obs_value)
    FROM income_observations"""

REGISTER_CSV_EXPORT = f"SELECT {_csv_round_trip_sql('cpro', 'cisla', 'isla', 'cmun', 'dc', 'nombre')} FROM territories"

INCOME_AS_OF = build_query("""
    SELECT DISTINCT ON (codigo, anio, tipo_renta) * FROM published WHERE published_at <= TIMESTAMP '2024-05-01'
    ORDER BY published_at DESC, valor DESC""")

PUBLISHED_AGGREGATES = build_query("""
    SELECT DISTINCT ON (territorio_code, anio, tipo_renta)
        territorio_code, anio, tipo_renta, territorio_es AS territorio, valor, published_at
    FROM observations
    WHERE starts_with(territorio_code, 'ES') AND anio IS NOT NULL AND tipo_renta IS NOT NULL AND valor IS NOT NULL
    ORDER BY published_at DESC, valor DESC, territorio DESC NULLS LAST""")

OBSERVATION_LOG = build_query("""
    SELECT extract_id, published_at, territorio_code, territorio_es AS territorio, anio, tipo_renta, valor, nota,
        (row_number() OVER (ORDER BY extract_id, published_at, territorio_code NULLS FIRST, territorio_es NULLS FIRST,
            anio NULLS FIRST, tipo_renta NULLS FIRST, valor NULLS FIRST, nota NULLS FIRST) - 1)::VARCHAR AS entry_id
    FROM observations""")

REGISTER_INCOME_PANEL = build_query("""
    SELECT codigo, isla, nombre, tipo_renta, valor, published_at
    FROM register LEFT JOIN (SELECT * FROM observations WHERE anio = 2023 AND tipo_renta IS NOT NULL) USING (codigo)
    WHERE codigo IS NOT NULL""")

TERRITORY_AXIS_LABELS = """
    SELECT DISTINCT territorio_es FROM income_observations WHERE territorio_es IS NOT NULL ORDER BY 1 DESC"""

EDUCATION_CHART_ROWS = build_query(
    """
    SELECT municipio, nivel_estudios, seccion_id, sexo, nacionalidad, fecha, total AS valor FROM chart_census"""
)

CENSUS_SECTION_SHARES = build_query(
    """
    SELECT *, people / nullif(total_municipio, 0) * 100 AS porcentaje
    FROM (SELECT *, (sum(people) OVER (PARTITION BY codigo, anio))::BIGINT AS total_municipio FROM sections)""",
    sections="""
        SELECT codigo, anio, seccion_id, coalesce(sum(total), 0)::BIGINT AS people
        FROM details WHERE nivel_estudios = 'Total' GROUP BY ALL""",
)
