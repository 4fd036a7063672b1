"""Laws of the counting rules on seeded random lines, and the shape of the plans."""

from __future__ import annotations

import contextlib
import io
import random

import pytest

from lexispark.operators.matching import tag_with_fallback, tally
from lexispark.operators.tokens import token_keys, tokenize
from lexispark.plans import corpus_counts
from lexispark.plans.corpus_counts import corpus_label_counts
from lexispark.sources.tables import lexicon_from_lists

# Invented vocabulary and lists: overlapping, duplicated and case-varied on purpose.
WORDS = ["tax", "Tax", "vote", "law", "budget", "school", "", "x-y", "a.b", "ΟΔΟΣ", "οδος", "İyi", "iyi", "ılık"]
LISTS = {
    "economic": ["tax", "budget", "TAX", "οδοσ"],
    "politic": ["vote", "budget", "law", "iyi"],
    "social": ["school", "", "ILIK"],
}


def random_lines(seed: int, n: int = 300) -> list[str | None]:
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        if rng.random() < 0.05:
            lines.append(None)
            continue
        parts = [rng.choice(WORDS) for _ in range(rng.randint(0, 8))]
        sep = rng.choice([" ", "  ", ", ", " - "])
        lines.append(sep.join(parts) + rng.choice(["", " ", "\t", "."]))
    return lines


@pytest.fixture(scope="module")
def lexicon(spark):
    return lexicon_from_lists(spark, {"topics": LISTS})


def as_dict(df):
    return {r["label"]: r["n"] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_all_match_dominates_first_match(spark, lexicon, seed):
    lines = spark.createDataFrame([(x,) for x in random_lines(seed)], "line string")
    all_counts = as_dict(corpus_label_counts(lines, lexicon, "all"))
    first_counts = as_dict(corpus_label_counts(lines, lexicon, "first"))
    for label, n in first_counts.items():
        assert all_counts.get(label, 0) >= n


@pytest.mark.parametrize("seed", [4, 5])
def test_counts_add_over_splits_and_ignore_partitioning(spark, lexicon, seed):
    rows = [(x,) for x in random_lines(seed)]
    half = len(rows) // 2
    whole = spark.createDataFrame(rows, "line string")
    a = spark.createDataFrame(rows[:half], "line string")
    b = spark.createDataFrame(rows[half:], "line string")
    for rule in ("all", "first"):
        total = as_dict(corpus_label_counts(whole, lexicon, rule))
        parts = [as_dict(corpus_label_counts(p, lexicon, rule)) for p in (a, b)]
        summed = {k: parts[0].get(k, 0) + parts[1].get(k, 0) for k in set(parts[0]) | set(parts[1])}
        assert summed == total
        assert as_dict(corpus_label_counts(whole.repartition(7), lexicon, rule)) == total
        assert as_dict(corpus_label_counts(whole.coalesce(1), lexicon, rule)) == total


def test_first_match_sums_to_matching_tokens(spark, lexicon):
    lines = spark.createDataFrame([(x,) for x in random_lines(6)], "line string")
    tokens = tokenize(lines, "line", keep=[])
    tagged = tag_with_fallback(tokens, lexicon)
    assert tagged.count() == tokens.count()
    matched = tagged.where("weight = 1").count()
    assert sum(as_dict(corpus_label_counts(lines, lexicon, "first")).values()) == matched


def test_duplicate_entries_change_only_all_match(spark):
    lines = spark.createDataFrame([(x,) for x in random_lines(7)], "line string")
    once = lexicon_from_lists(spark, {"t": {k: sorted(set(v)) for k, v in LISTS.items()}})
    twice = lexicon_from_lists(spark, {"t": {k: v + v for k, v in LISTS.items()}})
    assert as_dict(corpus_label_counts(lines, once, "first")) == as_dict(corpus_label_counts(lines, twice, "first"))
    doubled = {k: 2 * v for k, v in as_dict(corpus_label_counts(lines, once, "all")).items()}
    assert as_dict(corpus_label_counts(lines, twice, "all")) == doubled


def test_shuffle_path_matches_broadcast_path(spark, lexicon):
    lines = spark.createDataFrame([(x,) for x in random_lines(8)], "line string")
    keys = token_keys(lines, "line", keep=[])
    broadcast = sorted(tally(keys, lexicon, ("all", "first")).collect())
    spark.conf.set("lexispark.broadcast.maxBytes", "1")
    try:
        shuffled = sorted(tally(keys, lexicon_from_lists(spark, {"topics": LISTS}), ("all", "first")).collect())
    finally:
        spark.conf.unset("lexispark.broadcast.maxBytes")
    assert shuffled == broadcast


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_counting_plan_broadcasts_lists_and_stays_in_the_jvm(spark, small_dir):
    df = corpus_counts.sentiment_first_match(spark, small_dir)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan
    # Only the line column of the corpus is read.
    assert "ReadSchema: struct<line:string>" in plan


def test_grouped_counts_aggregate_before_their_shuffle(spark, small_dir):
    from lexispark.plans import feeds

    for query in (corpus_counts.file_label_counts, feeds.author_sentiment_totals, feeds.hashtag_topic_counts):
        plan = _plan(query(spark, small_dir), "simple")
        assert "partial_sum" in plan, query.__name__
        assert "SortAggregate" not in plan, query.__name__
        assert "BroadcastHashJoin" in plan, query.__name__
