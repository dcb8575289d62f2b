"""DuckDB SQL fragments for text processing, shared by several jobs' reference queries."""

_WHITESPACE = r"[\t-\r\x{85}\p{Z}]"


def strip_sql(text: str) -> str:
    """Return a SQL expression that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def words_sql(text: str) -> str:
    """Return a SQL expression that tokenizes ``text`` into a list of lowercase words."""
    return rf"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+'), lambda word: lower(word))"


def regex_matches_sql(table: str, key: str, pattern: str) -> str:
    """Return a subquery of regex matches in the ``text`` column, with offsets. Matches must cover the entire text."""
    return f"""(
    SELECT {key}, n, piece, (sum(length(piece)) OVER (PARTITION BY {key} ORDER BY n) - length(piece))::INT AS start_pos
    FROM (SELECT {key}, generate_subscripts(pieces, 1) AS n, unnest(pieces) AS piece
          FROM (SELECT {key}, regexp_extract_all(text, '{pattern}') AS pieces FROM {table})))"""


def sentences_sql(table: str, key: str) -> str:
    """Return a subquery that splits the ``text`` column into numbered sentences with their offsets."""
    matches = regex_matches_sql(table, key, r"[^.!?\n]+[.!?]*|[.!?\n]")
    return rf"""(
    SELECT {key}, (row_number() OVER (PARTITION BY {key} ORDER BY n) - 1)::INT AS sentence_no,
           (start_pos + length(regexp_extract(piece, '^{_WHITESPACE}*')))::INT AS start_pos, {strip_sql("piece")} AS text
    FROM {matches} WHERE regexp_matches(piece, '^[^.!?\n]') AND {strip_sql("piece")} <> '')"""


def word_counts_sql(table: str, keys: str, text: str) -> str:
    """Return a subquery of each text's term frequencies (``count``) and their L2 norm (``norm``)."""
    return f"""(
    SELECT *, sqrt(sum(count * count) OVER (PARTITION BY {keys})) AS norm
    FROM (SELECT {keys}, word, count(*) AS count
          FROM (SELECT {keys}, unnest({words_sql(text)}) AS word FROM {table}) GROUP BY ALL))"""
