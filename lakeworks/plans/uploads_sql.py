"""DuckDB reference queries for the uploaded document jobs. Error messages are omitted."""

from lakeworks.plans.text_sql import (
    sentences_sql,
    strip_sql,
    word_counts_sql,
    words_sql,
)

PARSED_FILES = """
opened AS (SELECT file_id, CASE WHEN json_valid(body) THEN
                    if(json_type(body, '$.pages') = 'ARRAY', json_extract(body, '$.pages[*]'), NULL) END AS pages
           FROM (SELECT file_id, try(decode(content)) AS body FROM paged_files))"""

_PAGES = f"""{PARSED_FILES},
sheet AS (SELECT file_id, generate_subscripts(pages, 1)::INT AS page, unnest(pages) AS body FROM opened),
document AS (SELECT file_id, count(page)::INT AS n_pages,
                    coalesce(string_agg(body ->> 'text', '' ORDER BY page), '') AS text
             FROM opened LEFT JOIN sheet USING (file_id) WHERE pages IS NOT NULL GROUP BY file_id)"""

LOADED_FILES = f"""
WITH {_PAGES}
SELECT file_id, text IS NOT NULL AS loaded, n_pages, text, coalesce({strip_sql("text")} <> '', false) AS has_text
FROM opened LEFT JOIN document USING (file_id)
"""

PAGE_TEXTS = f"""
WITH {_PAGES}
SELECT file_id, page, coalesce(body ->> 'text', '') AS text, true AS ok FROM sheet
UNION ALL SELECT file_id, 0, NULL, false FROM opened WHERE pages IS NULL
"""

BEST_ANSWERS = f"""
WITH {_PAGES}, sentence AS {sentences_sql("document", "file_id")},
asked AS (SELECT question_id, file_id, list_distinct({words_sql("question")}) AS words
          FROM questions WHERE file_id IS NOT NULL),
best AS (SELECT question_id, text AS answer, len(list_intersect(words, {words_sql("text")})) / len(words) AS confidence,
                start_pos, (start_pos + length(text))::INT AS end_pos
         FROM asked JOIN sentence USING (file_id) WHERE list_has_any(words, {words_sql("text")})
         QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY confidence DESC, sentence_no) = 1)
SELECT question_id, file_id,
       CASE WHEN file_id NOT IN (SELECT file_id FROM sentence) THEN 'no_document'
            WHEN answer IS NULL THEN 'no_answer' ELSE 'ok' END AS status, answer, confidence, start_pos, end_pos
FROM asked LEFT JOIN best USING (question_id)
"""

SIMILAR_SENTENCES = f"""
WITH {_PAGES}, sentence AS {sentences_sql("document", "file_id")},
scored AS (SELECT question_id, file_id, sentence_no, round(sum(q.count * s.count) / (q.norm * s.norm), 6) AS similarity
           FROM {word_counts_sql("questions", "question_id, file_id", "question")} q
           JOIN {word_counts_sql("sentence", "file_id, sentence_no", "text")} s USING (file_id, word)
           GROUP BY question_id, file_id, sentence_no, q.norm, s.norm)
SELECT question_id, sentence_no, file_id, text, similarity,
       row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, sentence_no)::INT AS rank
FROM scored JOIN sentence USING (file_id, sentence_no) WHERE similarity > 0.5
"""

_IMAGES = f"""{_PAGES},
entry AS (SELECT file_id, page, (n - 1)::INT AS image_index, item ->> 'ext' AS ext,
                 try(from_base64(nullif(item ->> 'data', ''))) AS data
          FROM (SELECT *, generate_subscripts(items, 1) AS n, unnest(items) AS item
                FROM (SELECT file_id, page, json_extract(body, '$.images[*]') AS items FROM sheet))),
marked AS (SELECT *, try(decode(unhex(regexp_extract(hex(data), '^(?:..)*?00(.*)', 1)))) AS legible
           FROM entry WHERE data IS NOT NULL),
image AS (SELECT *, sha256(data) AS digest, if({strip_sql("legible")} <> '', legible, NULL) AS text FROM marked)"""

IMAGE_COUNTS = f"""
WITH {_IMAGES}
SELECT file_id, pages IS NOT NULL AS readable, count(data)::INT AS n_images,
       count(DISTINCT data)::INT AS distinct_images,
       coalesce(sum(octet_length(data)), 0)::BIGINT AS image_bytes, (count(page) - count(data))::INT AS skipped
FROM opened LEFT JOIN entry USING (file_id) GROUP BY ALL
"""

DISTINCT_IMAGES = f"""
WITH {_IMAGES}
SELECT digest AS sha256, count(*) AS uses, count(DISTINCT file_id) AS files,
       CASE WHEN legible IS NULL THEN 'failed' WHEN text IS NULL THEN 'no_text' ELSE 'text' END AS status, text
FROM image GROUP BY ALL
"""

EXPORTED_IMAGES = f"""
WITH {_IMAGES},
numbered AS (SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY page, image_index) - 1)::INT AS image_no
             FROM image)
SELECT file_id, image_no, page, image_index, 'image_' || image_no || '.' || coalesce(ext, 'bin') AS image_name,
       octet_length(data)::INT AS n_bytes, digest AS sha256, text
FROM numbered
"""
