"""Reference SQL (DuckDB dialect) for the thread counts of ``threads``."""

from lexispark.plans.corpus_counts_sql import first_match_sql
from lexispark.plans.feeds_sql import UNIQUE_POSTS, lines_of

# Every post walks back one reply at a time, keeping its path to notice circles.
THREADS = f"""(WITH RECURSIVE p AS (SELECT post_id, reply_to_post_id AS up FROM {UNIQUE_POSTS}),
walk AS (
  SELECT post_id, [post_id] AS path, up FROM p
  UNION ALL
  SELECT w.post_id, list_append(w.path, w.up), p.up
  FROM walk w LEFT JOIN p ON p.post_id = w.up
  WHERE w.up IS NOT NULL AND NOT list_contains(w.path, w.up)
)
SELECT post_id, CASE WHEN up IS NULL THEN path[-1] ELSE list_min(path[list_position(path, up):]) END AS thread_id
FROM walk WHERE up IS NULL OR list_contains(path, up))"""

POST_THREAD_SENTIMENT = first_match_sql(
    "sentiment", lines_of(f"(SELECT * FROM {UNIQUE_POSTS} JOIN {THREADS} USING (post_id))", "thread_id"), "thread_id"
)
