"""Equivalent DuckDB queries for the ``jobs`` that can be expressed in SQL."""

EXACT_COPIES = r"""
    SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
        row_number() OVER preferred = 1 AS kept, sha256(bare) AS text_sha256
    FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
          FROM documents)
    WINDOW preferred AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
        FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS (
        SELECT a, b
        FROM (SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
              FROM shingles one JOIN shingles other USING (shingle) GROUP BY 1, 2)
        JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
        WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)),
    reached AS (
        SELECT doc_id, doc_id AS member FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON member = a)
    SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""
