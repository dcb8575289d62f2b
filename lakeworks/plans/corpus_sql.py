"""DuckDB reference queries for the corpus analysis jobs."""

from lakeworks.plans.text_sql import regex_matches_sql, sentences_sql, word_counts_sql

SENTENCES = f"SELECT * FROM {sentences_sql('text_files', 'doc_id')}"

SLICES = """
SELECT doc_id, (start // 1024)::INT AS slice_no, substring(text, start + 1, 1024) AS text
FROM (SELECT doc_id, text, unnest(range(0, length(text), 1024)) AS start FROM text_files)
"""

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
_IP = r"[0-9]{1,3}(\.[0-9]{1,3}){3}"
_NUMBER = r"[0-9]+(\.[0-9]+)?"

PATTERN_ENTITIES = f"""
SELECT doc_id, start_pos,
       CASE WHEN contains(piece, '@') THEN 'EMAIL' WHEN regexp_full_match(piece, '{_IP}') THEN 'IP'
            ELSE 'NUMBER' END AS label, piece AS text
FROM {regex_matches_sql("text_files", "doc_id", "|".join([_EMAIL, _IP, _NUMBER, "(?s:.)"]))}
WHERE length(piece) > 1 OR piece BETWEEN '0' AND '9'
"""

_WORDS_AND_GAPS = regex_matches_sql(
    "text_files", "doc_id", r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
)

CANDIDATE_PHRASES = rf"""
WITH piece AS (
    SELECT *, regexp_matches(piece, '^[\p{{L}}\p{{Nd}}]') AND lower(piece) NOT IN ('a', 'an', 'and', 'at', 'by', 'each',
              'for', 'from', 'in', 'is', 'its', 'of', 'on', 'our', 'the', 'this', 'to', 'with') AS counts
    FROM {_WORDS_AND_GAPS}),
linked AS (SELECT *, coalesce(lag(piece) OVER in_order = ' ' AND lag(counts, 2) OVER in_order, false) AS goes_on
           FROM piece WINDOW in_order AS (PARTITION BY doc_id ORDER BY n)),
word AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY doc_id ORDER BY n) - 1 AS phrase_no
         FROM linked WHERE counts)
SELECT doc_id, phrase_no::INT AS phrase_no, min(start_pos) AS start_pos, string_agg(piece, ' ' ORDER BY n) AS phrase,
       count(*)::INT AS n_words
FROM word GROUP BY doc_id, word.phrase_no
"""

KNOWN_ENTITY_COUNTS = r"""
WITH RECURSIVE
known AS (SELECT DISTINCT m.label, m.text AS name FROM (SELECT unnest(mentions) AS m FROM text_files)
          WHERE m.label IN ('PERSON', 'ORG', 'GPE') AND m.text <> ''),
found AS (SELECT label, name, doc_id, text, instr(text, name) AS i FROM known JOIN text_files ON contains(text, name)
          UNION ALL
          SELECT label, name, doc_id, text, i + instr(substring(text, i + 1), name)
          FROM found WHERE contains(substring(text, i + 1), name)),
bounded AS (SELECT * FROM found WHERE NOT regexp_matches(
                substring(' ' || text, i, 1) || substring(text, i + length(name), 1), '[\p{L}\p{Nd}]'))
SELECT label, name, count(doc_id) AS n_mentions, count(DISTINCT doc_id) AS n_documents
FROM known LEFT JOIN bounded USING (label, name) GROUP BY ALL
"""

ENTITIES_BY_LABEL = """
SELECT doc_id, m.label AS label, list(m.text ORDER BY m.start_pos, n) AS entities, count(*)::INT AS n_mentions
FROM (SELECT doc_id, generate_subscripts(mentions, 1) AS n, unnest(mentions) AS m FROM text_files)
WHERE m.start_pos IS NOT NULL AND m.text IS NOT NULL AND m.label IS NOT NULL GROUP BY doc_id, m.label
"""

KEY_PHRASES_BY_ROLE = """
WITH kept AS (
    SELECT doc_id, list(p.text ORDER BY p.start_pos, n) AS texts
    FROM (SELECT doc_id, generate_subscripts(noun_phrases, 1) AS n, unnest(noun_phrases) AS p FROM text_files)
    WHERE p.start_pos IS NOT NULL AND p.text IS NOT NULL AND p.role IN ('nsubj', 'dobj', 'pobj') GROUP BY doc_id)
SELECT doc_id, coalesce(texts, []) AS key_phrases, coalesce(len(texts), 0)::INT AS n_phrases
FROM text_files LEFT JOIN kept USING (doc_id) WHERE noun_phrases IS NOT NULL
"""

SIMILAR_SENTENCES = f"""
WITH sentence AS {sentences_sql("text_files", "doc_id")}, query AS (SELECT * FROM questions WHERE file_id IS NULL),
scored AS (SELECT question_id, doc_id, sentence_no, round(sum(q.count * s.count) / (q.norm * s.norm), 6) AS similarity
           FROM {word_counts_sql("query", "question_id", "question")} q
           JOIN {word_counts_sql("sentence", "doc_id, sentence_no", "text")} s USING (word)
           GROUP BY question_id, doc_id, sentence_no, q.norm, s.norm)
SELECT *, row_number() OVER (PARTITION BY question_id, doc_id ORDER BY similarity DESC, sentence_no)::INT AS rank
FROM scored WHERE similarity > 0.5
"""
