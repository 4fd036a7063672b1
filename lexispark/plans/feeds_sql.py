"""Reference SQL (DuckDB dialect) for the text-column analyses of ``feeds``."""

from lexispark.plans.corpus_counts_sql import LEXICON_CTE, all_match_sql, first_match_sql, tokens_cte

UNIQUE_POSTS = "(SELECT DISTINCT ON (post_id) * FROM posts)"


def lines_of(source: str, cols: str) -> str:
    """The lines of the ``text`` column of ``source``, keeping ``cols``."""
    return f"""(SELECT {cols}, unnest(string_split_regex(
                  regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line
       FROM {source} WHERE text <> '')"""


POST_SENTIMENT_FIRST_MATCH = first_match_sql("sentiment", lines_of(UNIQUE_POSTS, "post_id"))
POST_LABEL_COUNTS = first_match_sql("topics", lines_of(UNIQUE_POSTS, "post_id"), "post_id")
AUTHOR_SENTIMENT_TOTALS = first_match_sql("sentiment", lines_of(UNIQUE_POSTS, "author_id"), "author_id")
POST_LANG_SENTIMENT = first_match_sql("sentiment", lines_of(UNIQUE_POSTS, "lang"), "lang")
DAILY_POST_SENTIMENT = first_match_sql(
    "sentiment", lines_of(UNIQUE_POSTS, "CAST(posted_at AS DATE) AS posted_day"), "posted_day"
)
HASHTAG_TOPIC_COUNTS = first_match_sql(
    "topics",
    f"(SELECT unnest(list_distinct(hashtags)) AS hashtag, line "
    f"FROM {lines_of(UNIQUE_POSTS, 'hashtags')})",
    "hashtag",
)
DOCUMENT_SENTIMENT_FIRST_MATCH = first_match_sql("sentiment", lines_of("documents", "doc_id"))
CONVERSATION_ROLE_SENTIMENT = first_match_sql("sentiment", lines_of("conversations", "role"), "role")

MODERATION_FLAGGED_POSTS = f"""WITH {LEXICON_CTE},{tokens_cte(
    lines_of(UNIQUE_POSTS, "post_id, author_id, posted_at"), "post_id, author_id, posted_at")},
per_label AS (
  SELECT t.post_id, t.author_id, t.posted_at, l.label, l.priority, count(*) AS n
  FROM keyed_tokens t JOIN keyed_lexicon l ON t.key = l.key AND l.lexicon = 'moderation'
  GROUP BY ALL
)
SELECT post_id, author_id, posted_at, CAST(sum(n) AS BIGINT) AS hits,
       list(label ORDER BY priority) AS labels
FROM per_label GROUP BY post_id, author_id, posted_at"""

# All-match sentiment totals over the de-duplicated post feed.
POST_SENTIMENT_ALL_MATCHES = all_match_sql("sentiment", lines_of(UNIQUE_POSTS, "post_id"))

# The post feed with one row per post_id.
UNIQUE_POST_ROWS = f"SELECT * FROM {UNIQUE_POSTS}"

AUTHOR_MODERATION_TOTALS = all_match_sql("moderation", lines_of(UNIQUE_POSTS, "author_id"), "author_id")
DOCUMENT_TOPIC_COUNTS = first_match_sql("topics", lines_of("documents", "doc_id"), "doc_id")

_MONTHLY = first_match_sql(
    "topics",
    lines_of(UNIQUE_POSTS, "{'a': author_id, 'm': CAST(date_trunc('month', CAST(posted_at AS DATE)) AS DATE)} AS g"),
    "g",
)
AUTHOR_TOPIC_SHIFT = f"""WITH counts AS ({_MONTHLY}),
months AS (
  SELECT author_id, CAST(unnest(generate_series(date_trunc('month', min(CAST(posted_at AS DATE))),
                                                date_trunc('month', max(CAST(posted_at AS DATE))), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM posts GROUP BY author_id
),
filled AS (
  SELECT author_id, month, label, CAST(coalesce(n, 0) AS BIGINT) AS n
  FROM months CROSS JOIN (SELECT DISTINCT label FROM word_lists WHERE lexicon = 'topics') l
  LEFT JOIN (SELECT g.a AS author_id, g.m AS month, label, n FROM counts) c USING (author_id, month, label)
),
shares AS (
  SELECT *, n / nullif(sum(n) OVER (PARTITION BY author_id, month), 0)::DOUBLE AS share FROM filled
)
SELECT s.*, p.share AS previous_share, s.share - p.share AS change
FROM shares s LEFT JOIN shares p
  ON p.author_id = s.author_id AND p.label = s.label AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)"""

# Every three flagged posts within 24 hours form a cluster; a burst starts at a cluster's first
# post that no cluster reaches from before.
MODERATION_BURSTS = f"""WITH f AS ({MODERATION_FLAGGED_POSTS}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY posted_at, post_id) AS i FROM f),
clusters AS (
  SELECT a.author_id, a.i FROM numbered a JOIN numbered c ON c.author_id = a.author_id AND c.i = a.i + 2
  WHERE c.posted_at - a.posted_at <= INTERVAL 24 HOUR
),
firsts AS (
  SELECT author_id, i FROM clusters c
  WHERE NOT EXISTS (SELECT 1 FROM clusters b WHERE b.author_id = c.author_id AND b.i IN (c.i - 1, c.i - 2))
),
members AS (
  SELECT n.*, (SELECT max(s.i) FROM firsts s WHERE s.author_id = n.author_id AND s.i <= n.i) AS burst
  FROM numbered n
  WHERE EXISTS (SELECT 1 FROM clusters c WHERE c.author_id = n.author_id AND c.i IN (n.i, n.i - 1, n.i - 2))
)
SELECT author_id, min(posted_at), max(posted_at), count(*), CAST(sum(hits) AS BIGINT) FROM members GROUP BY author_id, burst"""
