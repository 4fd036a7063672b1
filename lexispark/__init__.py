"""Lexicon-based text analytics on Spark.

Clean and tokenize corpora, match tokens against labelled word lists without regard to
case, and count the matches per label, under all-match or first-match rules, in batch
jobs, table writes and streaming queries.

The building blocks most programs need are re-exported here::

    from lexispark import lexicon_from_tables, token_keys, label_counts
    lexicon = lexicon_from_tables(word_lists_df, word_list_lines_df).only("sentiment")
    label_counts(token_keys(lines_df, "line"), lexicon, "first").show()
"""

from lexispark.operators.matching import (
    label_counts,
    label_totals,
    regroup,
    tag_all_matches,
    tag_first_match,
    tag_with_fallback,
    tally,
)
from lexispark.operators.tokens import text_to_lines, token_keys, tokenize
from lexispark.sources.sinks import write_counts
from lexispark.sources.tables import Lexicon, lexicon_from_lists, lexicon_from_tables, read_table

__version__ = "0.1.0"

__all__ = [
    "Lexicon",
    "label_counts",
    "label_totals",
    "lexicon_from_lists",
    "lexicon_from_tables",
    "read_table",
    "regroup",
    "tag_all_matches",
    "tag_first_match",
    "tag_with_fallback",
    "tally",
    "text_to_lines",
    "token_keys",
    "tokenize",
    "write_counts",
]
