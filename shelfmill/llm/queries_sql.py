"""DuckDB SQL for the similarity joins. Compares all pairs, so only suitable for small tables."""

from string import ascii_lowercase, ascii_uppercase

_REACHABILITY_CTE = """
    reached(id, root) AS (
        SELECT id, id FROM items
        UNION
        SELECT links.other, reached.root FROM reached JOIN links USING (id)
        WHERE reached.root < links.other
    ),
    components AS (SELECT id, min(root) AS component_id FROM reached GROUP BY id)
"""

SHINGLE_GROUPS = rf"""
WITH RECURSIVE
    split AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT id, unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
        FROM split WHERE len(words) > 0
    ),
    items AS (
        SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id
    ),
    shared AS (
        SELECT a.id, b.id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT shared.id, other FROM shared JOIN items a USING (id) JOIN items b ON b.id = other
        WHERE 100 * n >= 75 * (a.size + b.size - n)
    ),
    {_REACHABILITY_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM items JOIN components USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE
    items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM items
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
            AND len([x FOR x IN vector IF x <> 0]) > 0
    ),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b
        ON a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
    ),
    {_REACHABILITY_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY ALL
"""
