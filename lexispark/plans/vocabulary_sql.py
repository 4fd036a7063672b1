"""Reference SQL (DuckDB dialect) for the vocabulary reports of ``vocabulary``."""

from lexispark.plans.corpus_counts_sql import LEXICON_CTE, tokens_cte

CORPUS_TOKEN_STATS = f"""WITH {tokens_cte(
    "(SELECT c.line, f.corpus FROM corpus_lines c JOIN corpus_files f USING (file_path))", "corpus")},
line_stats AS (
  SELECT f.corpus, count(*) AS lines, count(*) FILTER (WHERE c.line IS NULL) AS null_lines
  FROM corpus_lines c JOIN corpus_files f USING (file_path) GROUP BY f.corpus
),
token_stats AS (
  SELECT corpus, count(*) AS tokens, count(*) FILTER (WHERE token = '') AS empty_tokens,
         count(DISTINCT token) AS distinct_tokens
  FROM tokens GROUP BY corpus
)
SELECT k.corpus,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(null_lines, 0) AS BIGINT) AS null_lines,
       CAST(coalesce(tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(empty_tokens, 0) AS BIGINT) AS empty_tokens,
       CAST(coalesce(distinct_tokens, 0) AS BIGINT) AS distinct_tokens
FROM (SELECT DISTINCT corpus FROM corpus_files) k
LEFT JOIN line_stats USING (corpus) LEFT JOIN token_stats USING (corpus)"""

UNMATCHED_TOKEN_COUNTS = f"""WITH {LEXICON_CTE},{tokens_cte("corpus_lines", "line_id")}
SELECT token, CAST(count(*) AS BIGINT) AS occurrences
FROM keyed_tokens
WHERE key NOT IN (SELECT key FROM keyed_lexicon WHERE lexicon = 'sentiment')
GROUP BY token"""

TOP_UNMATCHED_TOKENS = f"""WITH u AS ({UNMATCHED_TOKEN_COUNTS})
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank_no,
       token, occurrences
FROM u ORDER BY occurrences DESC, token LIMIT 100"""

LEXICON_CANDIDATE_POLARITY = f"""WITH {LEXICON_CTE},{tokens_cte("(SELECT DISTINCT ON (line_id) * FROM corpus_lines)", "line_id")},
labelled AS (
  SELECT DISTINCT t.line_id, t.key, w.label
  FROM keyed_tokens t LEFT JOIN (SELECT * FROM winners WHERE lexicon = 'sentiment') w ON t.key = w.key
),
line_flags AS (
  SELECT line_id, coalesce(bool_or(label = 'Positive'), false) AS pos, coalesce(bool_or(label = 'Negative'), false) AS neg
  FROM labelled GROUP BY line_id
),
totals AS (SELECT count(*) FILTER (pos) AS p, count(*) FILTER (neg) AS n FROM line_flags),
words AS (
  SELECT key AS word, count(*) AS lines, count(*) FILTER (pos) AS pl, count(*) FILTER (neg) AS nl
  FROM labelled JOIN line_flags USING (line_id) WHERE label IS NULL AND key <> '' GROUP BY key
)
SELECT word, lines, pl, nl, (pl + 0.5::DOUBLE) * (n + 0.5::DOUBLE) / ((nl + 0.5::DOUBLE) * (p + 0.5::DOUBLE)) AS polarity
FROM words, totals"""
