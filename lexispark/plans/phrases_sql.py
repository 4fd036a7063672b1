"""Reference SQL (DuckDB dialect) for the phrase counts of ``phrases``."""

from lexispark.functions.text import FOLD_FROM, FOLD_TO
from lexispark.plans.corpus_counts_sql import LEXICON_CTE
from lexispark.plans.lexicon_reports_sql import UNMATCHABLE_REASON


def _words(text: str) -> str:
    folded = f"translate(lower(replace(translate({text}, '\",-./0123456789:;', ''), 'İ', 'i')), '{FOLD_FROM}', '{FOLD_TO}')"
    return f"list_filter(string_split({folded}, ' '), lambda w: w <> '')"


# Every phrase is compared with every place of every line.
UNMATCHABLE_ENTRY_HITS = f"""WITH {LEXICON_CTE},
entries AS (
  SELECT lexicon, label, entry_no, term, {_words("term")} AS words
  FROM lexicon WHERE {UNMATCHABLE_REASON} IS NOT NULL
),
lines AS (SELECT {_words("line")} AS words FROM corpus_lines WHERE line IS NOT NULL),
phrases AS (SELECT DISTINCT words FROM entries WHERE len(words) > 0),
hits AS (
  SELECT p.words, sum(len(list_filter(range(1, len(l.words) - len(p.words) + 2),
                                      lambda i: l.words[i:i + len(p.words) - 1] = p.words))) AS hits
  FROM phrases p JOIN lines l ON list_has_all(l.words, p.words) GROUP BY p.words
)
SELECT lexicon, label, entry_no, term, CAST(coalesce(hits, 0) AS BIGINT) AS hits
FROM entries LEFT JOIN hits USING (words)"""
