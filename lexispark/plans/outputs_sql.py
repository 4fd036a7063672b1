"""Reference SQL (DuckDB dialect) for the lines the count sinks write."""

from lexispark.plans.corpus_counts_sql import SENTIMENT_ALL_MATCHES, TOPICS_FIRST_MATCH

# Sentiment all-match totals as sorted, tab-separated lines with their numbers.
SENTIMENT_TOTALS_AS_TSV = f"""WITH c AS ({SENTIMENT_ALL_MATCHES})
SELECT CAST(row_number() OVER (ORDER BY label) AS BIGINT) AS line_no,
       label || chr(9) || CAST(n AS VARCHAR) AS line
FROM c"""

# Topic first-match totals as (label,n) lines.
TOPIC_TOTALS_AS_TUPLES = f"""WITH c AS ({TOPICS_FIRST_MATCH})
SELECT '(' || label || ',' || CAST(n AS VARCHAR) || ')' AS line FROM c"""
