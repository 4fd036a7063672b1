"""Word pairs against SQL and the plain formula, to nine digits."""

from __future__ import annotations

import math

import pytest

from lexispark.plans.word_pairs import corpus_collocations, pair_counts, scored_pairs
from lexispark.plans.word_pairs_sql import CORPUS_COLLOCATIONS
from oracle import duckdb_rows


def assert_close(got, wanted):
    got, wanted = ({tuple(r[:3]): tuple(r[3:]) for r in rows} for rows in (got, wanted))
    assert got.keys() == wanted.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9) for k in got for a, b in zip(got[k], wanted[k]))


@pytest.mark.parametrize("limit", [None, "1"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_collocations_equal_sql(spark, request, folder, limit):
    base_dir = request.getfixturevalue(folder)
    if limit:
        spark.conf.set("lexispark.broadcast.maxBytes", limit)
    try:
        got = corpus_collocations(spark, base_dir).collect()
    finally:
        spark.conf.unset("lexispark.broadcast.maxBytes")
    assert got
    assert_close(got, duckdb_rows(base_dir, CORPUS_COLLOCATIONS))


def test_pairs_of_repeated_lines_and_words(spark):
    rows = [(1, "Red red, RED  wine"), (1, "Red red, RED  wine"), (2, "12 wine"), (3, None), (4, ""), (5, "red wine")]
    counts = pair_counts(spark.createDataFrame(rows, "line_id long, line string"))
    assert sorted(tuple(r) for r in counts.collect()) == [("red", "red", 2), ("red", "wine", 2)]
    # Every pair starts with "red", so none occurs more often than expected.
    assert scored_pairs(counts, 0.0).collect() == []


def test_no_lines(spark):
    assert scored_pairs(pair_counts(spark.createDataFrame([], "line_id long, line string"))).collect() == []


def test_copies_in_any_number_count_once(spark):
    rows = [(i, "red wine") for i in range(1, 8) for _ in range(i)] + [(None, "red wine")] * 2 + [(9, None)] * 3
    counts = pair_counts(spark.createDataFrame(rows, "line_id long, line string"))
    assert [tuple(r) for r in counts.collect()] == [("red", "wine", 9)]


def test_pairs_are_shuffled_once(spark, capsys):
    lines = spark.createDataFrame([(1, "red wine")], "line_id long, line string")
    pair_counts(lines).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
