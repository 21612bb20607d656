"""SQL equivalent of ``period_format_detection`` for the census table only, since SQL cannot read the workbooks."""

from islario.domain.terms_sql import build_query
from islario.operators.date_formats import CANDIDATE_FORMATS

CENSUS_TABLE_PERIODS = build_query(
    """
    SELECT periodo, row_count, coalesce(iso, reading) AS fecha, (SELECT min(written) FROM elected) AS elected_format,
        EXISTS (FROM leaders JOIN elected USING (periodo) WHERE leaders.reading != elected.reading) AS ambiguous
    FROM periods LEFT JOIN elected USING (periodo)""",
    periods="SELECT periodo, fecha::DATE AS iso, count(*) AS row_count FROM census GROUP BY ALL",
    formats=f"""
        SELECT written, list_position({list(CANDIDATE_FORMATS)}, written) AS preference
        FROM unnest({list(CANDIDATE_FORMATS)}) AS listed(written)""",
    readings="""
        SELECT periodo, written, preference, reading, sum(row_count) OVER (PARTITION BY written) AS votes
        FROM (
            SELECT *, TRY_CAST(concat_ws('-', substr(periodo, strpos(written, 'y'), 4),
                substr(periodo, strpos(written, 'M'), 2), substr(periodo, strpos(written, 'd'), 2)) AS DATE) AS reading
            FROM periods JOIN formats ON regexp_replace(periodo, '[0-9]', '0', 'g') = translate(written, 'yMd', '000'))
        WHERE iso IS NULL AND year(reading) > 0""",
    leaders="SELECT * FROM readings QUALIFY votes = max(votes) OVER ()",
    elected="SELECT * FROM leaders QUALIFY preference = min(preference) OVER ()",
)
