"""DuckDB SQL that states by brute force what some queries return. The tests compare the two."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# From a table `links` of (a, b) in both directions and `nodes`, the lowest id that each reaches.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS other FROM nodes
    UNION SELECT id, b FROM reached JOIN links ON a = other
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_PATTERN}') AS words
    FROM documents
), nodes AS (
    SELECT id, list_distinct([array_to_string(words[n:n + 4], ' ')
        FOR n IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM texts
), uses AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b FROM uses x JOIN uses y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y
    ON x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.9
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""

WORDS_OUTSIDE_REPEATS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 34)) AS start,
        unnest([array_to_string(words[n:n + 34], ' ') FOR n IN generate_series(1, len(words) - 34)])
            AS said
    FROM texts
), repeats AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY said) > 1
), covered AS (SELECT doc_id, unnest(generate_series(start, start + 34)) AS place FROM repeats
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

LICENSE_PHRASE_POSITIONS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS start, unnest([CASE
        WHEN words[n:n + 1] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[n:n + 2] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN words[n:n + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END FOR n IN generate_series(1, len(words))]) AS label
    FROM texts
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL
"""
