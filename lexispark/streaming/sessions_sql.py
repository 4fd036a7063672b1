"""Reference SQL (DuckDB dialect) for the author sessions of ``sessions``."""

from lexispark.plans.corpus_counts_sql import first_match_sql
from lexispark.plans.feeds_sql import UNIQUE_POSTS, lines_of

SESSIONS = f"""(SELECT author_id, text, min(posted_at) OVER w AS session_start, max(posted_at) OVER w AS session_end
FROM (
  SELECT *, sum(CASE WHEN gap <= INTERVAL 1 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY author_id ORDER BY posted_at, post_id) AS session
  FROM (SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY author_id ORDER BY posted_at, post_id) AS gap FROM {UNIQUE_POSTS})
)
WINDOW w AS (PARTITION BY author_id, session))"""

_COLUMNS = "author_id, session_start, session_end"
AUTHOR_SESSION_SENTIMENT = first_match_sql("sentiment", lines_of(SESSIONS, _COLUMNS), _COLUMNS)
