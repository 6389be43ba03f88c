"""Independent DuckDB SQL reference implementations of selected queries, over views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT
        row_number() OVER () AS row_no,
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1), {_TO_LOWER}) AS address
    FROM pages
), sites(site_host, site_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), patterns(pattern, regex) AS (
    SELECT '^' || word || '^', '(^|[^a-z0-9])' || replace(word, '^', '[^a-z0-9]') || '([^a-z0-9]|$)'
    FROM unnest(['casino', 'poker', 'bets', 'betting', 'porn', 'xxx', 'cheap^pills', 'viagra']) AS words(word)
    UNION ALL
    SELECT '||' || label || '^', '^([^/?#]*\.)?' || label || '([^a-z0-9]|$)'
    FROM unnest(['adult', 'spam', 'ads']) AS labels(label)
    UNION ALL
    VALUES ('/adserver/', '/adserver/'), ('.exe|', '\.exe$')
), fitting AS (
    SELECT row_no, site_host || site_path AS rule, verdict, NULL AS pattern
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
    UNION ALL
    SELECT row_no, NULL, 'block', pattern FROM parts JOIN patterns ON regexp_matches(address, regex)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM parts LEFT JOIN fitting USING (row_no)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC NULLS LAST, length(pattern) DESC, pattern) = 1
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[n:n + 3], ' ') FOR n IN generate_series(1, greatest(len(words) - 3, 1))])
            AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

_INDEX_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, {_INDEX_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_INDEX_WORDS} AS words FROM benchmark
), item_windows AS (
    SELECT item, unnest([words[n:n + 12] FOR n IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM items WHERE len(words) > 0
), text_windows AS (
    SELECT
        row_no,
        unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([words[n:n + size - 1] FOR n IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(phrase)) FROM item_windows)) AS size FROM texts)
), hit_words AS (
    SELECT row_no, item, unnest(range(start, start + len(phrase))) AS place
    FROM text_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_places, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_places >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
"""
