"""Streaming counts over small Parquet deliveries: totals after a restart equal the
batch result, and re-delivered posts count once however late they come."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from lexispark.plans.corpus_counts import corpus_label_counts
from lexispark.sources.tables import lexicon_from_lists, lexicon_from_tables
from lexispark.streaming import counts as sc

TOPICS = {"economic": ["tax", "market"], "politic": ["vote", "law"], "social": ["school"]}
LINE_SCHEMA = "file_path string, line string"
POST_SCHEMA = "post_id long, author_id long, posted_at timestamp, text string"


COUNT_SCHEMA = "file_path string, label string, n long"


def as_dict(df, key=("label",)):
    return {tuple(r[k] for k in key): r["n"] for r in df.collect()}


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_survive_a_restart(spark, tmp_path):
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    feed, sink, ckpt = (str(tmp_path / n) for n in ("feed", "sink", "ckpt"))
    first = [("/a", "tax vote"), ("/a", "market market"), ("/b", "nothing here")]
    second = [("/b", "law  school"), ("/a", "tax vote")]
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    for batch in (first, second):
        deliver(spark, batch, LINE_SCHEMA, feed)
        stream = sc.read_feed(spark, feed, schema)
        sc.run_totals(sc.line_keys(stream), lexicon, "first", sink, ckpt).awaitTermination()
    expected = as_dict(corpus_label_counts(spark.createDataFrame(first + second, LINE_SCHEMA), lexicon, "first"))
    assert as_dict(sc.read_totals(spark, sink)) == expected
    assert expected[("social",)] == 1


def test_upserts_keep_the_latest_row_per_key(spark, tmp_path):
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))
    first = [("/a", "tax"), ("/b", "vote")]
    second = [("/a", "tax market"), ("/c", "nothing")]
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    for batch in (first, second):
        deliver(spark, batch, LINE_SCHEMA, feed)
        stream = sc.read_feed(spark, feed, schema)
        keys = sc.line_keys(stream, ["file_path"])
        sc.run_upserts(keys, lexicon, "first", table, ckpt, ["file_path"]).awaitTermination()
    got = as_dict(sc.read_upserted(spark, table, COUNT_SCHEMA), ("file_path", "label"))
    assert got == {("/a", "economic"): 3, ("/b", "politic"): 1, ("/c", "social"): 0}


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    yield max(spark.sparkContext.defaultParallelism, sc.MIN_STATE_PARTITIONS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/state/0"))


def test_upserts_keep_their_state_in_a_partition_per_core(spark, tmp_path, many_partitions):
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))
    deliver(spark, [(f"/{i}", "tax") for i in range(40)], LINE_SCHEMA, feed)
    keys = sc.line_keys(sc.read_feed(spark, feed, spark.createDataFrame([], LINE_SCHEMA).schema), ["file_path"])
    sc.run_upserts(keys, lexicon, "first", table, ckpt, ["file_path"]).awaitTermination()
    assert state_partitions(ckpt) == many_partitions
    assert sc.read_upserted(spark, table, COUNT_SCHEMA).where("n = 1").count() == 40


def test_totals_keep_their_state_in_a_partition_per_core(spark, tmp_path, many_partitions):
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    feed, sink, ckpt = (str(tmp_path / n) for n in ("feed", "sink", "ckpt"))
    deliver(spark, [("/a", "tax vote"), ("/b", "tax")], LINE_SCHEMA, feed)
    keys = sc.line_keys(sc.read_feed(spark, feed, spark.createDataFrame([], LINE_SCHEMA).schema))
    sc.run_totals(keys, lexicon, "first", sink, ckpt).awaitTermination()
    assert state_partitions(ckpt) == many_partitions
    assert as_dict(sc.read_totals(spark, sink)) == {("economic",): 2, ("politic",): 1}


def test_late_copies_of_posts_count_once(spark, tmp_path):
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    feed, sink, ckpt, posts_table, posts_ckpt = (
        str(tmp_path / n) for n in ("feed", "sink", "ckpt", "posts", "posts-ckpt")
    )
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    post = (1, 7, day, "tax\nvote")
    first = [post, (2, 8, day, "law")]
    second = [post, (3, 7, day, None)]
    schema = spark.createDataFrame([], POST_SCHEMA).schema
    for batch in (first, second):
        deliver(spark, batch, POST_SCHEMA, feed)
        stream = sc.read_feed(spark, feed, schema)
        sc.run_totals(sc.post_keys(stream), lexicon, "all", sink, ckpt).awaitTermination()
        sc.run_feed_table(sc.read_feed(spark, feed, schema), posts_table, posts_ckpt).awaitTermination()
    assert as_dict(sc.read_totals(spark, sink)) == {("economic",): 1, ("politic",): 2}
    stored = sc.read_feed_table(spark, posts_table, schema)
    assert sorted(r["post_id"] for r in stored.collect()) == [1, 2, 3]


def test_stop_after_first_batch_then_restart(spark, tmp_path):
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    feed, sink, ckpt = (str(tmp_path / n) for n in ("feed", "sink", "ckpt"))
    rows = [("/a", f"tax vote {i}") if i % 3 else ("/b", "law  school market") for i in range(60)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    lines.repartition(6).write.parquet(feed)
    schema = lines.schema
    first = sc.run_totals(sc.line_keys(sc.read_feed(spark, feed, schema)), lexicon, "first", sink, ckpt)
    while first.isActive and not first.recentProgress:
        time.sleep(0.05)
    first.stop()
    again = sc.run_totals(sc.line_keys(sc.read_feed(spark, feed, schema)), lexicon, "first", sink, ckpt)
    again.awaitTermination()
    assert as_dict(sc.read_totals(spark, sink)) == as_dict(corpus_label_counts(lines, lexicon, "first"))


def test_streaming_totals_with_lists_too_large_to_broadcast(spark, tmp_path):
    feed, sink, ckpt = (str(tmp_path / n) for n in ("feed", "sink", "ckpt"))
    rows = [("/a", "tax vote"), ("/a", "market  law"), ("/b", "nothing")]
    deliver(spark, rows, LINE_SCHEMA, feed)
    spark.conf.set("lexispark.broadcast.maxBytes", "1")
    try:
        lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
        stream = sc.read_feed(spark, feed, spark.createDataFrame([], LINE_SCHEMA).schema)
        sc.run_totals(sc.line_keys(stream), lexicon, "first", sink, ckpt).awaitTermination()
    finally:
        spark.conf.unset("lexispark.broadcast.maxBytes")
    assert as_dict(sc.read_totals(spark, sink)) == {("economic",): 2, ("politic",): 2, ("social",): 0}


def test_a_new_stream_keeps_stored_posts_and_replaces_totals(spark, tmp_path, monkeypatch):
    """Two streams with their own checkpoints write to the same tables."""
    monkeypatch.setattr(sc, "MAX_ADDED", 1)
    lexicon = lexicon_from_lists(spark, {"topics": TOPICS})
    path = lambda name: str(tmp_path / name)
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    posts = [(1, 7, day, "old"), (2, 8, day, "law")]
    schemas = [spark.createDataFrame([], s).schema for s in (LINE_SCHEMA, POST_SCHEMA)]
    for run, new in enumerate(([("/a", "tax"), ("/b", "law")], [("/a", "tax market")])):
        deliver(spark, new, LINE_SCHEMA, path("lines"))
        deliver(spark, posts if run == 0 else [(1, 7, day, "new"), (3, 7, day, None)], POST_SCHEMA, path(f"posts{run}"))
        keys = sc.line_keys(sc.read_feed(spark, path("lines"), schemas[0]), ["file_path"])
        sc.run_upserts(keys, lexicon, "first", path("upserts"), path(f"c{run}"), ["file_path"]).awaitTermination()
        feed = sc.read_feed(spark, path(f"posts{run}"), schemas[1], files_per_batch=1)
        sc.run_feed_table(feed, path("table"), path(f"p{run}")).awaitTermination()
    got = as_dict(sc.read_upserted(spark, path("upserts"), COUNT_SCHEMA), ("file_path", "label"))
    assert got == {("/a", "economic"): 3, ("/b", "politic"): 1}
    stored = sc.read_feed_table(spark, path("table"), schemas[1]).collect()
    assert sorted((r.post_id, r.text) for r in stored) == [(1, "old"), (2, "law"), (3, None)]


def test_feed_table_is_rewritten_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sc, "MAX_ADDED", 3)
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "table", "ckpt"))
    posts = spark.range(40).selectExpr("id % 30 as post_id", "cast(id as string) as text")
    posts.repartition(9).write.parquet(feed)
    sc.run_feed_table(sc.read_feed(spark, feed, posts.schema, files_per_batch=1), table, ckpt).awaitTermination()
    assert sorted(r.post_id for r in sc.read_feed_table(spark, table, posts.schema).collect()) == list(range(30))
    assert len(sc.VersionedTable(spark, table, posts.schema).commits()) <= 4


def test_upserts_put_the_word_lists_together_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([("t.txt", "topics", "economic", 1)], "list_file string, lexicon string, label string, priority long").write.parquet(f"{tmp_path}/lists")
    spark.createDataFrame([("t.txt", 1, "tax")], "list_file string, entry_no long, entry string").write.parquet(f"{tmp_path}/entries")
    lexicon = lexicon_from_tables(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("lists", "entries")))
    deliver(spark, [("/a", "tax")], LINE_SCHEMA, f"{tmp_path}/feed")
    used, tally = [], sc.tally
    monkeypatch.setattr(sc, "tally", lambda keys, lists, *rest: used.append(lists.entries) or tally(keys, lists, *rest))
    keys = sc.line_keys(sc.read_feed(spark, f"{tmp_path}/feed", spark.createDataFrame([], LINE_SCHEMA).schema), ["file_path"])
    sc.run_upserts(keys, lexicon, "first", f"{tmp_path}/table", f"{tmp_path}/ckpt", ["file_path"]).awaitTermination()
    assert not [f for f in used[0].inputFiles() if str(tmp_path) in f]
    assert as_dict(sc.read_upserted(spark, f"{tmp_path}/table", COUNT_SCHEMA), ("file_path", "label")) == {("/a", "economic"): 1}
