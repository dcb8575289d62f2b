"""Expected results of the retrieval jobs, as brute-force DuckDB SQL reference queries."""

from lakeworks.plans.text_sql import words_sql

_FINITE_VALUES = "len(list_filter(embedding, lambda value: isfinite(value)))"
_VALID_EMBEDDING = f"len(embedding) = 384 AND {_FINITE_VALUES} = 384"


def _squared_distance_sql(left: str, right: str) -> str:
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda pair: (pair[1]::DOUBLE - pair[2]::DOUBLE) ** 2))"


NEIGHBORS = f"""
passage AS (SELECT * FROM passage_vectors WHERE {_VALID_EMBEDDING}),
query AS (SELECT * FROM questions WHERE {_VALID_EMBEDDING}),
measured AS (SELECT question_id, pk, text, {_squared_distance_sql("query.embedding", "passage.embedding")} AS distance
             FROM query, passage),
hit AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, pk)::INT AS rank
        FROM measured QUALIFY rank <= 3),
retrieved AS (SELECT question_id, question, coalesce(list(pk ORDER BY rank) FILTER (pk IS NOT NULL), []) AS pks,
                     min(distance) AS nearest_distance, coalesce(string_agg(text, ' ' ORDER BY rank), '') AS context
              FROM query LEFT JOIN hit USING (question_id) GROUP BY question_id, question)"""

EXACT_NEIGHBORS = f"WITH {NEIGHBORS} SELECT question_id, rank, pk, distance FROM hit"

PROMPTS = f"""
WITH {NEIGHBORS}
SELECT question_id, len(pks)::INT AS n_hits, context,
       concat_ws(repeat(chr(10), 2), 'Context: ' || context, 'Question: ' || question,
                 'Based on the context, provide a detailed and accurate response:') AS prompt
FROM retrieved WHERE question IS NOT NULL
"""

_CELLS = f"""{NEIGHBORS},
centroid AS (SELECT (row_number() OVER (ORDER BY pk) - 1)::INT AS cell, embedding AS centre FROM passage
             QUALIFY cell < least(1024, floor(sqrt(count(*) OVER ())))),
placed AS (SELECT pk, cell, {_squared_distance_sql("embedding", "centre")} AS distance FROM passage, centroid
           QUALIFY row_number() OVER (PARTITION BY pk ORDER BY distance, cell) = 1)"""

ASSIGNED_CELLS = f"WITH {_CELLS} SELECT * FROM placed"

RECALL_BY_PROBES = f"""
WITH {_CELLS},
setting(nprobe) AS (VALUES (1), (2), (5), (10), (20)),
probe AS (SELECT question_id, cell,
                 row_number() OVER (PARTITION BY question_id ORDER BY {_squared_distance_sql("embedding", "centre")}, cell) AS turn
          FROM query, centroid),
candidate AS (SELECT nprobe, question_id, pk,
                     row_number() OVER (PARTITION BY nprobe, question_id ORDER BY measured.distance, pk) AS place
              FROM setting JOIN probe ON turn <= nprobe JOIN placed USING (cell) JOIN measured USING (question_id, pk))
SELECT nprobe, (SELECT count(*) FROM query) AS questions, count(place) AS candidates,
       (SELECT count(*) FROM hit) AS wanted, count(rank) FILTER (place <= 3) AS found,
       count(rank) FILTER (place <= 3) / nullif((SELECT count(*) FROM hit), 0) AS recall
FROM setting LEFT JOIN candidate USING (nprobe) LEFT JOIN hit USING (question_id, pk) GROUP BY nprobe
"""

LOADED_PASSAGES = f"""
SELECT pk, CASE WHEN text IS NULL THEN 'no_text' WHEN length(text) > 65535 THEN 'text_too_long'
                WHEN len(embedding) IS DISTINCT FROM 384 THEN 'bad_length' WHEN {_FINITE_VALUES} < 384 THEN 'bad_value'
                ELSE 'stored' END AS status, (status = 'stored')::BIGINT AS stored_rows,
       CASE WHEN status = 'stored'
            THEN list_sum(list_transform(embedding, lambda value: value::DOUBLE ** 2)) END AS squared_norm
FROM passage_vectors
"""

HASHED_EMBEDDINGS = f"""
WITH document AS (SELECT doc_id, {words_sql("text")} AS words FROM text_files WHERE text IS NOT NULL),
hashed AS (SELECT doc_id, ('0x' || substr(md5(unnest(words)), 1, 8))::BIGINT AS h FROM document),
summed AS (SELECT doc_id, h % 384 AS position, sum(if(h // 384 % 2 = 0, 1, -1)) AS total FROM hashed GROUP BY ALL),
scaled AS (SELECT *, total / nullif(sqrt(sum(total * total) OVER (PARTITION BY doc_id)), 0) AS value FROM summed)
SELECT doc_id, n_words, list(coalesce(value, 0)::FLOAT ORDER BY position) AS embedding
FROM (SELECT doc_id, len(words)::INT AS n_words, unnest(range(384)) AS position FROM document)
LEFT JOIN scaled USING (doc_id, position) GROUP BY ALL
"""
