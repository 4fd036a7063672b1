"""Every table-level query against its reference SQL on DuckDB, on the small and the
odd table sets (the odd set holds nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from lexispark.plans import corpus_counts, feeds, phrases, vocabulary
from lexispark.plans import corpus_counts_sql, feeds_sql, phrases_sql
from lexispark.plans import vocabulary_sql
from oracle import assert_same_rows


def test_token_stats_without_broadcast(spark, small_dir):
    from lexispark.plans import vocabulary as vc

    spark.conf.set("lexispark.broadcast.maxBytes", "1")
    try:
        assert_same_rows(vc.corpus_token_stats(spark, small_dir), small_dir, vocabulary_sql.CORPUS_TOKEN_STATS)
    finally:
        spark.conf.unset("lexispark.broadcast.maxBytes")


@pytest.mark.parametrize(
    "query,sql",
    [
        (corpus_counts.deduplicated_sentiment_first_match, corpus_counts_sql.DEDUPLICATED_SENTIMENT_FIRST_MATCH),
        (corpus_counts.line_label_counts, corpus_counts_sql.LINE_LABEL_COUNTS),
        (feeds.post_label_counts, feeds_sql.POST_LABEL_COUNTS),
        (feeds.hashtag_topic_counts, feeds_sql.HASHTAG_TOPIC_COUNTS),
        (phrases.unmatchable_entry_hits, phrases_sql.UNMATCHABLE_ENTRY_HITS),
        (vocabulary.lexicon_candidate_polarity, vocabulary_sql.LEXICON_CANDIDATE_POLARITY),
    ],
    ids=["deduplicated", "line_label_counts", "post_label_counts", "hashtag_topic_counts", "entry_hits", "candidates"],
)
def test_nothing_broadcast(spark, odd_dir, query, sql):
    spark.conf.set("lexispark.broadcast.maxBytes", "1")
    try:
        assert_same_rows(query(spark, odd_dir), odd_dir, sql)
    finally:
        spark.conf.unset("lexispark.broadcast.maxBytes")
