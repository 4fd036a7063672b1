"""Analyses on a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from pathlib import Path

import pytest

from lexispark.operators.matching import label_totals, tag_all_matches, tag_first_match, tag_with_fallback
from lexispark.operators.tokens import tokenize
from lexispark.plans import corpus_counts
from lexispark.plans.inputs import load_lexicon
from lexispark.sources.tables import TABLE_SCHEMAS

DAY = dt.datetime(2026, 1, 1, 23, tzinfo=dt.timezone.utc)

# "tax" is listed twice under economic, and in another case under politic; the file of
# the topic "social" also serves the lexicon "moderation".
LISTS = [("/eco", "topics", "economic", 0), ("/pol", "topics", "politic", 1), ("/soc", "topics", "social", 2),
         ("/neg", "sentiment", "Negative", 0), ("/pos", "sentiment", "Positive", 1), ("/stop", "sentiment", "Stop", 2),
         ("/soc", "moderation", "insult", 0), ("/none", "moderation", "threat", 1)]
ENTRIES = [("/eco", 1, "tax"), ("/eco", 2, "tax"), ("/pol", 1, "TAX"), ("/pol", 2, "vote"), ("/soc", 1, "school"),
           ("/neg", 1, "bad"), ("/pos", 1, "good"), ("/pos", 2, "very good"), ("/stop", 1, "the")]
LINES = [(1, "/a", 1, "the Tax is bad.", DAY), (2, "/a", 2, "good vote", DAY), (1, "/a", 1, "the Tax is bad.", DAY),
         (3, "/b", 1, "nothing", DAY), (4, "/b", 2, None, DAY)]
POSTS = [(10, 1, DAY, DAY, "en", "tax\ngood", None, ["x", "x", "y"], None), (11, 1, DAY, DAY, None, "school bad", 10, None, None),
         (11, 1, DAY, DAY, None, "school bad", 10, None, None), (12, 2, DAY, DAY, "fr", "hm", 99, ["y"], None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    rows = {
        "word_lists": [(*r, None) for r in LISTS],
        "word_list_lines": ENTRIES,
        "corpus_lines": LINES,
        "corpus_files": [("/a", "news", "none", "UTF-8", "LF", None, DAY)],
        "posts": POSTS,
        "documents": [(1, "you school", None, None, 1), (2, "school", None, None, 1), (3, "fine", None, None, 1), (4, None, None, None, 0)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    labels = [(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 1, 0), (5, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(map(repr, got)))
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got}


def test_tagging_rules(spark, tables):
    tokens = tokenize(spark.createDataFrame([("TAX vote x",)], "line string"), "line", pos_col=None)
    topics = load_lexicon(spark, tables, "topics")
    every = tag_all_matches(tokens, topics)
    assert sorted(map(tuple, every.collect())) == [
        ("TAX", "economic", 1), ("TAX", "economic", 1), ("TAX", "politic", 1), ("vote", "politic", 1)
    ]
    assert rows(label_totals(every)) == {("economic", 2), ("politic", 2)}
    assert rows(tag_first_match(tokens, topics)) == {("TAX", "economic", 1), ("vote", "politic", 1)}
    assert rows(tag_with_fallback(tokens, topics)) == {("TAX", "economic", 1), ("vote", "politic", 1), ("x", "social", 0)}


def test_finding_copies_moves_no_text(spark, tables):
    plan = corpus_counts.deduplicated_sentiment_first_match(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("line#") and plan.count("FileScan parquet [line_id") == 1
    assert not [l for l in plan.splitlines() if "Exchange hashpartitioning" in l and "line#" in l]


def test_command_line_runs_from_any_folder(tmp_path):
    """Made-up corpus and lists; an input that doesn't exist gives exit status 1."""
    (tmp_path / "in.txt").write_text("tax vote\n")
    (tmp_path / "eco.txt").write_text("tax\n")
    script = Path(__file__).parent.parent / "count_job.py"
    for name, status in (("in.txt", 0), ("missing.txt", 1)):
        argv = ["--input", str(tmp_path / name), "--output", str(tmp_path / f"out-{name}"), "--list", f"eco={tmp_path}/eco.txt"]
        assert subprocess.run([sys.executable, script, *argv], cwd=tmp_path, capture_output=True).returncode == status
    assert "eco\t1\n" in "".join(p.read_text() for p in (tmp_path / "out-in.txt").glob("part-*"))


def test_topic_sentiment_reads_the_corpus_once(spark, small_dir):
    plan = corpus_counts.topic_sentiment(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("corpus_lines.parquet") == 1
