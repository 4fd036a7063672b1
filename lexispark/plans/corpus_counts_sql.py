"""Reference SQL (DuckDB dialect) for the corpus label counts.

Each constant is a complete query over the stored tables, registered as views under
their table names. They restate the counting rules declaratively and serve as test
oracles for the Spark plans of ``corpus_counts``.
"""

from lexispark.functions.text import FOLD_FROM, FOLD_TO

# The word lists as one table: a byte-order mark opening a list file is dropped, and
# every entry gets the case-folded key under which it matches tokens.
LEXICON_CTE = f"""
lexicon AS (
  SELECT w.lexicon, w.label, w.priority, CAST(l.entry_no AS BIGINT) AS entry_no,
         CASE WHEN l.entry_no = 1 AND starts_with(l.entry, chr(65279))
              THEN substr(l.entry, 2) ELSE l.entry END AS term
  FROM word_list_lines l JOIN word_lists w USING (list_file)
),
keyed_lexicon AS (
  SELECT *, translate(lower(replace(term, 'İ', 'i')),
                      '{FOLD_FROM}', '{FOLD_TO}') AS key
  FROM lexicon
),
fallbacks AS (
  SELECT lexicon, arg_max(label, priority) AS fallback FROM word_lists GROUP BY lexicon
),
winners AS (
  SELECT lexicon, key, arg_min(label, priority) AS label FROM keyed_lexicon GROUP BY lexicon, key
)"""


def tokens_cte(source: str, cols: str) -> str:
    """Tokens of the ``line`` column of ``source``, keeping ``cols``, with match keys."""
    return f"""
cleaned AS (
  SELECT {cols}, translate(line, '",-./0123456789:;', '') AS c FROM {source}
),
tokens AS (
  SELECT {cols}, unnest(CASE WHEN c = '' OR rtrim(c, ' ') <> ''
                             THEN string_split(rtrim(c, ' '), ' ') END) AS token
  FROM cleaned
),
keyed_tokens AS (
  SELECT *, translate(lower(replace(token, 'İ', 'i')),
                      '{FOLD_FROM}', '{FOLD_TO}') AS key
  FROM tokens
)"""


def positioned_tokens_cte(source: str, cols: str) -> str:
    """Like ``tokens_cte``, with ``pos``, the 1-based position of a token in its line."""
    return f"""
cleaned AS (
  SELECT {cols}, translate(line, '",-./0123456789:;', '') AS c FROM {source}
),
token_lists AS (
  SELECT {cols}, CASE WHEN c = '' OR rtrim(c, ' ') <> ''
                      THEN string_split(rtrim(c, ' '), ' ') END AS arr
  FROM cleaned
),
tokens AS (
  SELECT {cols}, CAST(unnest(range(1, len(arr) + 1)) AS INTEGER) AS pos, unnest(arr) AS token
  FROM token_lists
),
keyed_tokens AS (
  SELECT *, translate(lower(replace(token, 'İ', 'i')),
                      '{FOLD_FROM}', '{FOLD_TO}') AS key
  FROM tokens
)"""


def all_match_sql(lexicon: str, source: str = "corpus_lines", group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""WITH {LEXICON_CTE},{tokens_cte(source, group or "1 AS one")}
SELECT {g}label, CAST(count(*) AS BIGINT) AS n
FROM keyed_tokens t JOIN keyed_lexicon l ON t.key = l.key AND l.lexicon = '{lexicon}'
GROUP BY ALL"""


def first_match_sql(lexicon: str, source: str = "corpus_lines", group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""WITH {LEXICON_CTE},{tokens_cte(source, group or "1 AS one")}
SELECT {g}coalesce(w.label, (SELECT fallback FROM fallbacks WHERE lexicon = '{lexicon}')) AS label,
       CAST(count(w.label) AS BIGINT) AS n
FROM keyed_tokens t LEFT JOIN (SELECT * FROM winners WHERE lexicon = '{lexicon}') w ON t.key = w.key
GROUP BY ALL"""


SENTIMENT_ALL_MATCHES = all_match_sql("sentiment")
SENTIMENT_FIRST_MATCH = first_match_sql("sentiment")
TOPICS_ALL_MATCHES = all_match_sql("topics")
TOPICS_FIRST_MATCH = first_match_sql("topics")
EMOTION_FIRST_MATCH = first_match_sql("emotion")

LEXICON_COUNTS = f"""WITH {LEXICON_CTE},{tokens_cte("corpus_lines", "1 AS one")},
all_rows AS (
  SELECT l.lexicon, 'all' AS match_rule, l.label, CAST(count(*) AS BIGINT) AS n
  FROM keyed_tokens t JOIN keyed_lexicon l ON t.key = l.key
  GROUP BY ALL
),
token_lexicons AS (
  SELECT t.key, f.lexicon, f.fallback FROM keyed_tokens t CROSS JOIN fallbacks f
),
first_rows AS (
  SELECT tl.lexicon, 'first' AS match_rule, coalesce(w.label, tl.fallback) AS label,
         CAST(count(w.label) AS BIGINT) AS n
  FROM token_lexicons tl LEFT JOIN winners w ON tl.key = w.key AND tl.lexicon = w.lexicon
  GROUP BY ALL
)
SELECT * FROM all_rows UNION ALL SELECT * FROM first_rows"""

MATCH_RULE_GAP = f"""WITH a AS ({SENTIMENT_ALL_MATCHES}), f AS ({SENTIMENT_FIRST_MATCH})
SELECT coalesce(a.label, f.label) AS label, CAST(coalesce(a.n, 0) AS BIGINT) AS all_n,
       CAST(coalesce(f.n, 0) AS BIGINT) AS first_n,
       CAST(coalesce(a.n, 0) - coalesce(f.n, 0) AS BIGINT) AS gap
FROM a FULL OUTER JOIN f ON a.label = f.label"""

DEDUPLICATED_SENTIMENT_FIRST_MATCH = first_match_sql(
    "sentiment", "(SELECT DISTINCT ON (line_id) * FROM corpus_lines)"
)

FILE_LABEL_COUNTS = first_match_sql("sentiment", group="file_path")

LINE_LABEL_COUNTS = all_match_sql(
    "sentiment", "(SELECT DISTINCT ON (line_id) * FROM corpus_lines)", "line_id, file_path, line_no"
)

CORPUS_COLLECTION_SENTIMENT = first_match_sql(
    "sentiment", "(SELECT l.*, f.corpus FROM corpus_lines l LEFT JOIN corpus_files f USING (file_path))", "corpus"
)

CIVIC_COUNTS_BY_COLLECTION = first_match_sql(
    "civic", "(SELECT l.*, f.corpus FROM corpus_lines l LEFT JOIN corpus_files f USING (file_path))", "corpus"
)
