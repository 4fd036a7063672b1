"""Totals after a change of lists, from stored term counts, against a full recount."""

from __future__ import annotations

from lexispark.operators.matching import tally
from lexispark.operators.tokens import token_keys
from lexispark.plans import list_changes
from lexispark.sources.tables import lexicon_from_lists

OLD = {"taste": {"bad": ["sour", "Stale", "stale"], "good": ["sweet"], "other": ["the", ""]}}
NEW = {"taste": {"bad": ["stale"], "good": ["sweet", "sour", "crisp", ""], "other": []}}
LINES = ["The sour, stale  bread", "crisp sweet crisp", None, "", "12", "sour"]


def recount(lines, lexicon):
    rows = tally(token_keys(lines, "line", keep=[]), lexicon).collect()
    return {(r.match_rule, r.label): r.n for r in rows}


def test_impact_equals_a_recount(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(list_changes, "MAX_ADDED", 2)
    old, new = lexicon_from_lists(spark, OLD), lexicon_from_lists(spark, NEW)
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    table = str(tmp_path / "terms")
    for i in range(4):
        assert list_changes.store_term_counts(lines, table, f"day {i}")
    assert not list_changes.store_term_counts(lines, table, "day 3")
    every = lines.union(lines).union(lines).union(lines)
    before, after = recount(every, old), recount(every, new)
    for limit in (None, "1"):
        if limit:
            spark.conf.set("lexispark.broadcast.maxBytes", limit)
        try:
            rows = list_changes.list_change_impact(spark, table, old, new).collect()
        finally:
            spark.conf.unset("lexispark.broadcast.maxBytes")
        assert {(r.match_rule, r.label): (r.n_before, r.n_after) for r in rows} == {
            key: (before.get(key, 0), after.get(key, 0)) for key in before.keys() | after.keys()
        }
    assert before != after
