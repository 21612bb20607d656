"""SQL equivalents of the jobs in ``editions``."""

from islario.domain.terms_sql import SHARED_CTES, parse_code_sql, build_query

CHOROPLETH_EDITIONS = build_query("""
    SELECT anio, poly_id, codigo, nombre, vertex_idx, x, y, tipo_renta AS categoria, valor
    FROM (SELECT * FROM vertices, standard_types, range(2022, 2024) years(anio))
    LEFT JOIN observations USING (codigo, tipo_renta, anio)""")

DELIVERED_MAP_CHOROPLETH = build_query(
    """
    SELECT poly_id, codigo, nombre, vertex_idx, x, y, tipo_renta AS categoria, valor
    FROM (SELECT * FROM vertices, standard_types)
    LEFT JOIN (SELECT * FROM observations WHERE anio = 2023) USING (codigo, tipo_renta)""",
    members=f"""
        WITH boundaries AS (
            SELECT row_number() OVER (ORDER BY file_id, feature_idx) AS feature_id,
                {parse_code_sql("(feature ->> '$.properties.codigo')")} AS codigo,
                CASE WHEN json_type(feature, '$.properties.nombre') = 'VARCHAR'
                    THEN feature ->> '$.properties.nombre' END AS nombre,
                json_transform(json_extract(feature, '$.geometry'), '{{"type": "VARCHAR", "coordinates": "VARCHAR",
                    "geometries": [{{"type": "VARCHAR", "coordinates": "VARCHAR"}}]}}') AS geometry
            FROM delivered_features)
        {SHARED_CTES["members"]}""",
)
