"""Brute-force DuckDB reference SQL for the corpus queries that have a single correct result.

These queries compare every candidate pair, so they are only suitable for small tables.
"""

# Connected components: label each node with the smallest reachable id.
# Expects ``nodes`` (id) and ``links`` (id, other), with every edge in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT links.id, reached.other
    FROM links JOIN reached ON reached.id = links.other
    WHERE reached.other < links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE
nodes AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
word_pairs AS (
    SELECT id, unnest(words[:-2]) AS word, unnest(words[2:]) AS next_word FROM nodes
    UNION
    SELECT id, words[1], '' FROM nodes WHERE len(words) = 1
),
sizes AS (SELECT id, count(*) AS n_shingles FROM word_pairs GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS n_shared
    FROM word_pairs a JOIN word_pairs b USING (word, next_word)
    WHERE a.id <> b.id
    GROUP BY ALL
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id),
{_COMPONENTS_CTE}
SELECT id AS vec_id, coalesce(n_links, 0) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN degrees USING (id)
"""
