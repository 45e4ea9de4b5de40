"""Brute-force DuckDB reference queries for three corpus reports, without prefilters, signatures or indexes."""

from string import ascii_lowercase, ascii_uppercase

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_TO_LOWER}) AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))])
               AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.row_id AS a, y.row_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.row_id = a JOIN sizes y ON y.row_id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reached(row_id, doc_id) AS (
    SELECT row_id, doc_id FROM worded
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = row_id
)
SELECT w.doc_id, coalesce(any_value(size), 0) AS n_shingles, min(r.doc_id) AS component_id
FROM worded w JOIN reached r USING (row_id) LEFT JOIN sizes USING (row_id)
GROUP BY row_id, w.doc_id
"""

_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents
), tokens AS (
    SELECT row_id, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM worded
), windows AS MATERIALIZED (
    SELECT row_number() OVER () AS window_id, item_id, words[i:i + 12] AS words
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark), generate_series(1, greatest(len(words) - 12, 1)) s(i)
    WHERE len(words) > 0
), slots AS MATERIALIZED (
    SELECT window_id, item_id, len(words) AS size, unnest(words) AS term, generate_subscripts(words, 1) AS slot
    FROM windows
), with_all_words AS MATERIALIZED (
    SELECT row_id, slots.*
    FROM (SELECT row_id, window_id FROM slots JOIN (SELECT DISTINCT row_id, term FROM tokens) USING (term)
          GROUP BY row_id, window_id, size HAVING count(*) = size)
    JOIN slots USING (window_id)
), matches AS MATERIALIZED (
    SELECT row_id, item_id, size, start, max(distance) AS distance
    FROM (SELECT row_id, window_id, item_id, size, slot, place - slot + shift AS start, min(abs(shift)) AS distance
          FROM with_all_words JOIN tokens USING (row_id, term), generate_series(-1, 1) s(shift) GROUP BY ALL)
    GROUP BY row_id, window_id, item_id, size, start HAVING count(*) = size
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit
    FROM (SELECT row_id, unnest(range(start, start + size)) AS place FROM matches WHERE distance = 0) GROUP BY row_id
), items AS (
    SELECT row_id, count(DISTINCT item_id) AS n_any,
           list_sort(list_distinct(list(item_id::VARCHAR) FILTER (distance = 0))) AS ids
    FROM matches GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * h.n_hit >= len(words), false) AS contaminated, coalesce(n_any, 0) - n_items AS n_near_items
FROM worded LEFT JOIN hits h USING (row_id) LEFT JOIN items USING (row_id)
"""
