"""DuckDB SQL reference implementations of selected corpus jobs. Input IDs must be unique."""

_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
    FROM items WHERE size > 0),
runs AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + size)) AS word_no
    FROM runs JOIN windows USING (size, run)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts,
            string_split({_LOWERCASE_TEXT_EXPR}, chr(10)) AS lowered
        FROM documents)),
judged AS (
    SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes
    FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 1, sign(len(words)))),
        lambda i: array_to_string(words[i + 1:i + 2], ' '))) AS shingles
    FROM texts),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(1, 160, 5),
        lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]), '')
        AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM hashed
"""

_ASSIGNMENT_CTE = """
assigned{0} AS MATERIALIZED (
    SELECT vec_id, v, cluster,
        list_sum(list_transform(v, lambda x, i: (x - c[i]) * (x - c[i])))::BIGINT AS distance
    FROM kept, centroids{0}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)""".format

_CENTROID_UPDATE_CTE = """
centroids{1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, c) AS c FROM centroids{0} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean
        FROM (
            SELECT cluster, i, sum(v[i]) AS total, count(*) AS n
            FROM assigned{0}, range(1, 65) AS positions(i) GROUP BY cluster, i)
        GROUP BY cluster) USING (cluster))""".format

EMBEDDING_CLUSTERS = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
centroids0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, v AS c
    FROM kept QUALIFY cluster < 40),
{",".join(f"{_ASSIGNMENT_CTE(i)},{_CENTROID_UPDATE_CTE(i, i + 1)}" for i in range(5))},{_ASSIGNMENT_CTE(5)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned5 JOIN centroids5 USING (cluster)
"""
