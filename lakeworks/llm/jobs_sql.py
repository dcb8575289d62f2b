"""Brute-force DuckDB reference queries that define the expected output of the jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda first: array_to_string(words[first:first + 2], ' '))) END AS members
    FROM worded),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
partners AS (SELECT here AS doc_id, count(*) AS others FROM links WHERE here <> there GROUP BY here),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, there FROM reachable JOIN links ON other = here)
SELECT doc_id, any_value(len(members)) AS n_shingles, min(other) AS component_id, count(*) AS component_size,
    coalesce(any_value(others), 0) AS n_links
FROM sets JOIN reachable USING (doc_id) LEFT JOIN partners USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest(list_transform(range(1, len(words) - 48), lambda first: array_to_string(words[first:first + 49], ' ')))
            AS passage
    FROM worded),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS lost FROM places),
covered AS (SELECT *, bool_or(lost) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

LICENSE_MENTIONS = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(list_transform(range(len(words)), lambda n: array_to_string(words[n + 1:n + 4], ' ') || ' ')) AS ahead
    FROM worded),
phrases(phrase, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
        ('mit license ', 'mit')),
mentions AS (SELECT doc_id, place, label FROM places JOIN phrases ON starts_with(ahead, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""

MATCHING_SITE_RULES = f"""
WITH parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['text', 'path'])) FROM pages),
urls AS (SELECT page_id, {_LOWERCASE_TEXT_SQL} AS host, path FROM parts),
rules(site, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, max_by(site || prefix, length(site || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix) GROUP BY ALL
"""

VERBATIM_LEAKS = """
SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(lower(documents.text), lower(benchmark.text))
"""
