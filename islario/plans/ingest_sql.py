"""SQL equivalents of the ``ingest`` jobs, except for workbooks, which cannot be read in SQL."""

from islario.domain.terms_sql import parse_code_sql, build_query

INGEST_INCOME_CSV = build_query("SELECT * EXCLUDE (published_at) FROM income_records")

INGEST_TERRITORY_CSV = build_query(
    "SELECT * EXCLUDE (published_at) FROM register_records"
)

INGEST_BOUNDARY_GEOJSON = build_query(
    f"""
    SELECT file_id, feature_idx, {parse_code_sql("(feature ->> '$.properties.codigo')")} AS codigo,
        CASE WHEN json_type(feature, '$.properties.nombre') = 'VARCHAR'
            THEN feature ->> '$.properties.nombre' END AS nombre,
        feature ->> '$.geometry.type' AS geometry_type, len(xs) AS positions,
        list_min(xs) AS min_x, list_max(xs) AS max_x, list_min(ys) AS min_y, list_max(ys) AS max_y
    FROM measured""",
    measured=r"""
        SELECT *, coalesce(json_extract(feature, '$.geometry')::VARCHAR, '') AS shape,
            regexp_extract_all(shape, '\[([-+.\deE]+),([-+.\deE]+)', 1)::DOUBLE[] AS xs,
            regexp_extract_all(shape, '\[([-+.\deE]+),([-+.\deE]+)', 2)::DOUBLE[] AS ys
        FROM delivered_features""",
)
