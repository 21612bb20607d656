"""Shared CTEs for the jobs' reference queries, written in DuckDB SQL over views named after the tables.

The queries compute each result independently of the Spark code so that tests can compare the two.
"""

import re

STANDARD_TYPES = """('Otras prestaciones', 'Otros ingresos', 'Pensiones', 'Prestaciones por desempleo',
    'Sueldos y salarios')"""
NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def parse_code_sql(expr: str) -> str:
    """Return SQL that casts a string of 1-18 ASCII digits to an integer, and anything else to null."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN {NULL_MARKERS} THEN {expr} END"


def _nested_array_pattern(depth: int) -> str:
    number = r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?\s*"
    pattern = rf"\s*\[{number}(,{number})+\]\s*"
    for _ in range(depth - 1):
        pattern = rf"\s*\[(\s*|{pattern}(,{pattern})*)\]\s*"
    return pattern


def _delimited_records_sql(
    table: str, sep: str, required: dict[str, str], optional: dict[str, str]
) -> str:
    field = rf'(?:"(?:[^"]|"")*"|[^"{sep}\r\n][^{sep}\r\n]*)?'
    unquoted = (
        """CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    columns = ", ".join(
        null_if_missing_sql(f"fields[list_position(header, '{header}')]")
        + f" AS {name}"
        for header, name in {**required, **optional}.items()
    )
    header_check = " AND ".join(
        f"len(list_filter(header, lambda h: h = '{header}')) = 1" for header in required
    )
    return rf"""
        SELECT file_id, published_at, {columns}
        FROM (
            SELECT file_id, published_at, lines[1] AS header, unnest(lines[2:]) AS fields
            FROM (
                SELECT *, list_transform(
                    list_filter(regexp_extract_all(body, '{field}(?:{sep}{field})*'), lambda line: line != ''),
                    lambda line: list_transform(
                        regexp_extract_all(line || '{sep}', '({field}){sep}', 1), lambda f: {unquoted})) AS lines
                FROM (SELECT *, regexp_replace(content, '^' || chr(65279), '') AS body FROM {table})
                WHERE regexp_full_match(body, '{field}(?:[{sep}\r\n]{field})*')))
        WHERE {header_check} AND len(fields) = len(header)"""


_INCOME_HEADERS = {
    "TERRITORIO#es": "territorio_es",
    "TERRITORIO_CODE": "territorio_code",
    "TIME_PERIOD_CODE": "time_period_code",
    "MEDIDAS#es": "medidas_es",
    "OBS_VALUE": "obs_value",
}
_REGISTER_HEADERS = {
    name.upper(): name for name in ("cpro", "cisla", "isla", "cmun", "dc", "nombre")
}

# Listed in dependency order: each CTE may reference those defined before it.
SHARED_CTES = {
    "standard_types": f"SELECT unnest([{STANDARD_TYPES[1:-1]}]) AS tipo_renta",
    "register": f"SELECT *, {parse_code_sql('cpro || cmun')} AS codigo FROM territories",
    "observations": f"""
        SELECT territorio_es, territorio_code, {parse_code_sql("split_part(territorio_code, '_', 1)")} AS codigo,
            time_period_code AS anio, medidas_es AS tipo_renta,
            CASE WHEN NOT isnan(obs_value) THEN obs_value END AS valor, nota, extract_id, published_at
        FROM income_observations""",
    "published": """
        SELECT codigo, anio, tipo_renta, valor, published_at FROM observations
        WHERE codigo IS NOT NULL AND anio IS NOT NULL AND tipo_renta IS NOT NULL AND valor IS NOT NULL""",
    "current_values": """
        SELECT * FROM published
        QUALIFY row_number() OVER (PARTITION BY codigo, anio, tipo_renta ORDER BY published_at DESC, valor DESC) = 1""",
    "wide_values": f"""
        SELECT codigo, anio,
            max(valor) FILTER (tipo_renta = 'Otras prestaciones') AS otras_prestaciones,
            max(valor) FILTER (tipo_renta = 'Otros ingresos') AS otros_ingresos,
            max(valor) FILTER (tipo_renta = 'Pensiones') AS pensiones,
            max(valor) FILTER (tipo_renta = 'Prestaciones por desempleo') AS desempleo,
            max(valor) FILTER (tipo_renta = 'Sueldos y salarios') AS sueldos,
            first(tipo_renta ORDER BY valor DESC, tipo_renta) AS leading_type
        FROM current_values WHERE tipo_renta IN {STANDARD_TYPES} GROUP BY codigo, anio""",
    "island_mix": """
        SELECT territorio_es AS municipio, territorio_code, anio, tipo_renta, valor, nota, extract_id, published_at
        FROM observations
        WHERE anio = 2023 AND valor IS NOT NULL
            AND territorio_es IN (SELECT nombre FROM territories WHERE isla = 'Gran Canaria')""",
    "census": rf"""
        SELECT seccion_id, {parse_code_sql("regexp_extract(label, '[0-9]+')")} AS codigo,
            regexp_replace(regexp_replace(coalesce(label, 'nan'), '\p{{Nd}}', '', 'g'),
                '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS municipio,
            sexo, nacionalidad, nivel_estudios,
            CASE WHEN starts_with(periodo, '0000') THEN NULL
                 WHEN regexp_full_match(periodo, '\d{{4}}') THEN TRY_CAST(periodo || '-01-01' AS TIMESTAMP)
                 WHEN regexp_full_match(periodo, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    THEN TRY_CAST(periodo AS TIMESTAMP) END AS fecha,
            year(fecha) AS anio, periodo, total, codigo_provincia,
            sexo IS DISTINCT FROM 'Total' AND nacionalidad IS DISTINCT FROM 'Total' AS is_detail,
            nivel_estudios NOT IN ('Total', 'No cursa estudios') AS is_study
        FROM (SELECT * EXCLUDE (municipio), municipio AS label FROM education_counts)""",
    "details": "SELECT * FROM census WHERE is_detail AND codigo IS NOT NULL AND anio IS NOT NULL",
    "students": """
        SELECT codigo, anio, nivel_estudios, coalesce(sum(total), 0)::BIGINT AS valor
        FROM details WHERE is_study GROUP BY ALL""",
    "chart_census": """
        SELECT * REPLACE (CASE nivel_estudios
            WHEN 'Cursa estudios pero no hay información sobre los mismos' THEN 'Sin información'
            WHEN 'Primera etapa de Educación Secundaria y similar' THEN 'Secundaria (primera etapa)'
            WHEN 'Segunda etapa de Educación Secundaria, con orientación profesional (con y sin continuidad en la educación superior); Educación postsecundaria no superior'
                THEN 'Secundaria (segunda etapa con orient. prof.)'
            WHEN 'Segunda etapa de educación secundaria, con orientación general'
                THEN 'Secundaria (segunda etapa con orient. gen.)'
            ELSE nivel_estudios END AS nivel_estudios)
        FROM census WHERE starts_with(codigo_provincia, '35') AND anio = 2023 AND is_study""",
    "level_shares": """
        SELECT *, valor / nullif(total_municipio, 0) * 100 AS porcentaje,
            dense_rank() OVER (ORDER BY municipio DESC) - 1 AS municipio_rank
        FROM (
            SELECT *, (sum(valor) OVER (PARTITION BY municipio))::BIGINT AS total_municipio
            FROM (SELECT municipio, nivel_estudios, coalesce(sum(total), 0)::BIGINT AS valor
                FROM chart_census GROUP BY ALL))""",
    "delivered_features": """
        SELECT file_id, unnest(listed) AS feature, (generate_subscripts(listed, 1) - 1)::INT AS feature_idx
        FROM (
            SELECT file_id, json_extract(body, '$.features[*]') AS listed
            FROM (SELECT file_id, CASE WHEN json_valid(content) THEN content ELSE '{}' END AS body FROM boundary_files)
            WHERE (body ->> '$.type') = 'FeatureCollection')""",
    "members": rf"""
        SELECT feature_id, codigo, nombre, collected, member_idx, member.type AS kind, member.coordinates AS body
        FROM (
            SELECT *, unnest(listed) AS member, generate_subscripts(listed, 1) AS member_idx
            FROM (
                SELECT *, geometry.type = 'GeometryCollection' AS collected,
                    CASE WHEN collected THEN geometry.geometries
                         ELSE [{{'type': geometry.type, 'coordinates': geometry.coordinates}}] END AS listed
                FROM boundaries))
        WHERE CASE WHEN kind = 'Point' THEN regexp_full_match(body, '{_nested_array_pattern(1)}|\s*\[\s*\]\s*')
                   WHEN kind IN ('MultiPoint', 'LineString') THEN regexp_full_match(body, '{_nested_array_pattern(2)}')
                   WHEN kind IN ('MultiLineString', 'Polygon') THEN regexp_full_match(body, '{_nested_array_pattern(3)}')
                   WHEN kind = 'MultiPolygon' THEN regexp_full_match(body, '{_nested_array_pattern(4)}') END""",
    "map_pieces": """
        SELECT feature_id,
            (row_number() OVER (PARTITION BY feature_id ORDER BY member_idx, part_idx) - 1)::INT AS piece_idx,
            (row_number() OVER (ORDER BY feature_id, member_idx, part_idx) - 1)::VARCHAR AS poly_id,
            CASE WHEN collected THEN kind ELSE replace(kind, 'Multi', '') END AS piece_type, codigo, nombre,
            CASE piece_type WHEN 'Polygon' THEN '[' || part || ']' WHEN 'MultiPolygon' THEN part::VARCHAR
                ELSE '[]' END::JSON::DOUBLE[][][][] AS shapes
        FROM (
            SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_idx
            FROM (
                SELECT *, CASE WHEN starts_with(kind, 'Multi') AND NOT collected THEN json_extract(body, '$[*]')
                               ELSE [body::JSON] END AS parts
                FROM members))""",
    "outlines": """
        SELECT feature_id, poly_id, codigo, nombre,
            flatten(list_transform(shapes, lambda shape: coalesce(shape[1], []))) AS outline
        FROM map_pieces WHERE len(outline) > 0""",
    "vertices": """
        SELECT poly_id, (place - 1)::INT AS vertex_idx, codigo, nombre, point[1] AS x, point[2] AS y
        FROM (SELECT poly_id, codigo, nombre, unnest(outline) AS point, generate_subscripts(outline, 1) AS place
            FROM outlines)""",
    "rings": """
        SELECT feature_id, codigo, polygon_idx, (generate_subscripts(shape, 1) - 1)::INT AS ring_idx,
            list_transform(unnest(shape), lambda point: point[1:2]) AS ring
        FROM (
            SELECT *, (row_number() OVER (PARTITION BY feature_id ORDER BY piece_idx, place) - 1)::INT AS polygon_idx
            FROM (SELECT feature_id, codigo, piece_idx, unnest(shapes) AS shape, generate_subscripts(shapes, 1) AS place
                  FROM map_pieces))""",
    "ring_steps": """
        SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b FROM rings)
        WHERE a != b""",
    "owned_edges": """
        SELECT codigo, x1, y1, x2, y2 FROM ring_steps WHERE codigo IS NOT NULL AND [x1, y1] < [x2, y2]
        UNION
        SELECT codigo, x2, y2, x1, y1 FROM ring_steps WHERE codigo IS NOT NULL AND [x1, y1] > [x2, y2]""",
    "borders": """
        SELECT a.codigo AS codigo_a, b.codigo AS codigo_b, count(*) AS shared_edges,
            sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS border_length
        FROM owned_edges a JOIN owned_edges b USING (x1, y1, x2, y2) WHERE a.codigo < b.codigo GROUP BY ALL""",
    "adjacent": """
        SELECT codigo_a AS codigo, codigo_b AS neighbour FROM borders
        UNION ALL SELECT codigo_b, codigo_a FROM borders""",
    "register_records": _delimited_records_sql(
        "territory_files", ";", _REGISTER_HEADERS, {}
    ),
    "income_records": rf"""
        SELECT * REPLACE (TRY_CAST(time_period_code AS BIGINT) AS time_period_code,
            TRY_CAST(obs_value AS DOUBLE) AS obs_value)
        FROM ({_delimited_records_sql("income_files", ",", _INCOME_HEADERS, {"NOTA": "nota"})})
        WHERE regexp_full_match(coalesce(time_period_code, '0'), '\d{{1,4}}')
            AND regexp_full_match(coalesce(obs_value, '0'), '-?\d+(\.\d+)?')""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Build a complete query by prepending the shared and extra CTEs that ``select`` transitively references."""
    required_ctes: list[str] = []
    for name, definition in reversed({**SHARED_CTES, **extra_ctes}.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *required_ctes])):
            required_ctes.insert(0, f"{name} AS ({definition})")
    return (
        ("WITH RECURSIVE " + ",\n".join(required_ctes) if required_ctes else "")
        + "\n"
        + select
    )
