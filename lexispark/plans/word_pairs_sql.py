"""Reference SQL (DuckDB dialect) for the word pairs of ``word_pairs``."""

from lexispark.plans.corpus_counts_sql import positioned_tokens_cte

CORPUS_COLLOCATIONS = f"""WITH {positioned_tokens_cte("(SELECT DISTINCT ON (line_id) * FROM corpus_lines)", "line_id")},
pairs AS (
  SELECT key AS a, lead(key) OVER (PARTITION BY line_id ORDER BY pos) AS b FROM keyed_tokens WHERE key <> ''
),
counts AS (SELECT a, b, count(*) AS o FROM pairs WHERE b IS NOT NULL GROUP BY a, b),
cells AS (
  SELECT a, b, o, sum(o) OVER (PARTITION BY a)::DOUBLE AS f, sum(o) OVER (PARTITION BY b)::DOUBLE AS s,
         sum(o) OVER ()::DOUBLE AS n
  FROM counts
),
scored AS (
  SELECT a, b, o, f * s / n AS e,
         2 * (o * ln(o * n / (f * s))
              + CASE WHEN f > o THEN (f - o) * ln((f - o) * n / (f * (n - s))) ELSE 0 END
              + CASE WHEN s > o THEN (s - o) * ln((s - o) * n / ((n - f) * s)) ELSE 0 END
              + CASE WHEN n - f - s + o > 0 THEN (n - f - s + o) * ln((n - f - s + o) * n / ((n - f) * (n - s))) ELSE 0 END) AS g
  FROM cells
)
SELECT a AS first_word, b AS second_word, o AS occurrences, e AS expected, g AS log_likelihood
FROM scored WHERE o > 1 AND o > e AND g >= 10.83"""
