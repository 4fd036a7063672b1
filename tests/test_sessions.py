"""Author sessions: limits of an hour, late posts that join sessions, and a stored feed."""

from __future__ import annotations

import datetime as dt

import pytest

from lexispark.operators.matching import label_counts
from lexispark.plans.inputs import load_lexicon
from lexispark.sources.tables import lexicon_from_lists, read_table
from lexispark.streaming import counts, sessions
from lexispark.streaming.sessions_sql import AUTHOR_SESSION_SENTIMENT
from oracle import assert_same_rows

POSTS = "post_id long, author_id long, posted_at timestamp, text string"
START = dt.datetime(2026, 3, 1, 9, 30, tzinfo=dt.timezone.utc)


def at(minutes, micros=0):
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


def read(spark, table):
    rows = sessions.read_sessions(spark, table).collect()
    return sorted((r.author_id, r.session_start.timestamp(), r.session_end.timestamp(), r.label, r.n) for r in rows)


def test_late_posts_join_sessions(spark, tmp_path):
    lexicon = lexicon_from_lists(spark, {"topics": {"economic": ["tax"], "social": ["school"]}})
    feed, table, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "checkpoint"))
    schema = spark.createDataFrame([], POSTS).schema
    first = [(1, 7, at(0), "tax"), (2, 7, at(100), "tax\nother"), (3, 8, at(0), "nothing"), (4, 9, at(0), None)]
    # A post without text joins the first author's two sessions; the copy of post 1 counts no
    # more; the second author's next post is a microsecond too late.
    late = [(1, 7, at(0), "tax"), (5, 7, at(50), ""), (6, 8, at(60, 1), "school")]
    span = lambda a, b: (at(a).timestamp(), at(b).timestamp())
    expected = [
        [(7, *span(0, 0), "economic", 1), (7, *span(100, 100), "economic", 1), (7, *span(100, 100), "social", 0), (8, *span(0, 0), "social", 0)],
        [
            (7, *span(0, 100), "economic", 2), (7, *span(0, 100), "social", 0), (8, *span(0, 0), "social", 0),
            (8, at(60, 1).timestamp(), at(60, 1).timestamp(), "social", 1),
        ],
    ]
    for rows, wanted in zip((first, late), expected):
        spark.createDataFrame(rows, POSTS).coalesce(1).write.mode("append").parquet(feed)
        sessions.run_session_counts(counts.read_feed(spark, feed, schema), lexicon, table, checkpoint).awaitTermination()
        assert read(spark, table) == wanted


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sessions_equal_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    keys = sessions.timed_keys(read_table(spark, base_dir, "posts"))
    per_time = label_counts(keys, load_lexicon(spark, base_dir, "sentiment"), "first", sessions.GROUPS)
    assert_same_rows(sessions.sessions_of(per_time), base_dir, AUTHOR_SESSION_SENTIMENT)
