"""Reference SQL (DuckDB dialect) for the row-level views of ``row_level``."""

from lexispark.plans.corpus_counts_sql import (
    LEXICON_CTE,
    TOPICS_ALL_MATCHES,
    positioned_tokens_cte,
    tokens_cte,
)

CLEANED_CORPUS_LINES = """
SELECT line_id, translate(line, '",-./0123456789:;', '') AS cleaned FROM corpus_lines"""

CORPUS_TOKENS = f"""WITH {positioned_tokens_cte("corpus_lines", "line_id")}
SELECT line_id, pos, token FROM tokens"""

MATCHING_TOKEN_TERMS = f"""WITH {LEXICON_CTE},{tokens_cte("corpus_lines", "line_id")}
SELECT DISTINCT t.token, l.term FROM keyed_tokens t JOIN keyed_lexicon l ON t.key = l.key"""

SENTIMENT_TAGS_ALL_MATCHES = f"""WITH {LEXICON_CTE},{positioned_tokens_cte("corpus_lines", "line_id")}
SELECT t.line_id, t.pos, t.token, l.label, CAST(1 AS BIGINT) AS weight
FROM keyed_tokens t JOIN keyed_lexicon l ON t.key = l.key AND l.lexicon = 'sentiment'"""

SENTIMENT_TAGS_FIRST_MATCH = f"""WITH {LEXICON_CTE},{positioned_tokens_cte("corpus_lines", "line_id")}
SELECT t.line_id, t.pos, t.token, w.label, CAST(1 AS BIGINT) AS weight
FROM keyed_tokens t JOIN winners w ON t.key = w.key AND w.lexicon = 'sentiment'"""

SENTIMENT_TAGS_WITH_FALLBACK = f"""WITH {LEXICON_CTE},{positioned_tokens_cte("corpus_lines", "line_id")}
SELECT t.line_id, t.pos, t.token, coalesce(w.label, 'Stop') AS label,
       CAST(w.label IS NOT NULL AS BIGINT) AS weight
FROM keyed_tokens t LEFT JOIN (SELECT * FROM winners WHERE lexicon = 'sentiment') w ON t.key = w.key"""

SENTIMENT_LABEL_TOTALS = f"""WITH tagged AS ({SENTIMENT_TAGS_WITH_FALLBACK})
SELECT label, CAST(sum(weight) AS BIGINT) AS n FROM tagged GROUP BY label"""

SORTED_TOPIC_COUNTS = f"""WITH c AS ({TOPICS_ALL_MATCHES})
SELECT label, n, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS pos FROM c"""

POST_TEXT_LINES = """
SELECT post_id, CAST(unnest(range(1, len(arr) + 1)) AS BIGINT) AS line_no, unnest(arr) AS line
FROM (SELECT post_id,
             string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS arr
      FROM posts WHERE text <> '')"""
