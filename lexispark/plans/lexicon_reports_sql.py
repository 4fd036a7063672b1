"""Reference SQL (DuckDB dialect) for the word-list reports of ``lexicon_reports``."""

from lexispark.plans.corpus_counts_sql import LEXICON_CTE, tokens_cte

FIRST_MATCH_DICTIONARY = f"""WITH {LEXICON_CTE},
per_key AS (
  SELECT lexicon, key, arg_min(label, priority) AS label, CAST(count(*) AS BIGINT) AS entries
  FROM keyed_lexicon GROUP BY lexicon, key
)
SELECT DISTINCT t.lexicon, t.term, p.label, p.entries
FROM keyed_lexicon t JOIN per_key p ON t.lexicon = p.lexicon AND t.key = p.key"""

LEXICON_OVERLAPS = f"""WITH {LEXICON_CTE},
held AS (SELECT DISTINCT lexicon, key, label, priority FROM keyed_lexicon),
per_key AS (
  SELECT lexicon, key, list(label ORDER BY priority) AS labels FROM held GROUP BY lexicon, key
)
SELECT DISTINCT t.lexicon, t.term, p.labels, p.labels[1] AS winner
FROM keyed_lexicon t JOIN per_key p ON t.lexicon = p.lexicon AND t.key = p.key
WHERE len(p.labels) >= 2"""

LEXICON_DUPLICATE_ENTRIES = f"""WITH {LEXICON_CTE},
per_key AS (
  SELECT lexicon, label, key, CAST(count(*) AS BIGINT) AS copies
  FROM keyed_lexicon GROUP BY lexicon, label, key
)
SELECT DISTINCT t.lexicon, t.label, t.term, p.copies
FROM keyed_lexicon t JOIN per_key p ON t.lexicon = p.lexicon AND t.label = p.label AND t.key = p.key
WHERE p.copies >= 2"""

UNMATCHABLE_REASON = """CASE WHEN contains(term, ' ') THEN 'space'
     WHEN translate(term, '",-./0123456789:;', '') <> term THEN 'deleted_character' END"""

LEXICON_UNMATCHABLE_ENTRIES = f"""WITH {LEXICON_CTE}
SELECT lexicon, label, entry_no, term, reason
FROM (SELECT *, {UNMATCHABLE_REASON} AS reason FROM lexicon)
WHERE reason IS NOT NULL"""

LEXICON_TERM_COVERAGE = f"""WITH {LEXICON_CTE},{tokens_cte("corpus_lines", "line_id")},
hit AS (SELECT DISTINCT key FROM keyed_tokens),
stats AS (
  SELECT lexicon, label, count(*) AS entries, count(DISTINCT term) AS distinct_terms,
         count(*) FILTER (WHERE {UNMATCHABLE_REASON} IS NOT NULL) AS unmatchable,
         count(DISTINCT term) FILTER (WHERE key IN (SELECT key FROM hit)) AS hit_terms
  FROM keyed_lexicon GROUP BY lexicon, label
)
SELECT w.lexicon, w.label,
       CAST(coalesce(entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(distinct_terms, 0) AS BIGINT) AS distinct_terms,
       CAST(coalesce(unmatchable, 0) AS BIGINT) AS unmatchable,
       CAST(coalesce(hit_terms, 0) AS BIGINT) AS hit_terms
FROM (SELECT DISTINCT lexicon, label FROM word_lists) w LEFT JOIN stats USING (lexicon, label)"""

TERM_HIT_COUNTS = f"""WITH {LEXICON_CTE},{tokens_cte("corpus_lines", "line_id")},
per_key AS (SELECT key, count(*) AS hits FROM keyed_tokens GROUP BY key)
SELECT l.label, l.entry_no, l.term, CAST(coalesce(p.hits, 0) AS BIGINT) AS hits
FROM keyed_lexicon l LEFT JOIN per_key p ON l.key = p.key
WHERE l.lexicon = 'sentiment'"""
