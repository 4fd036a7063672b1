"""Candidates for the word lists: what their tasks hold, and lines that are odd or repeated."""

from __future__ import annotations

import pytest

from lexispark.operators.sizing import MAX_SPLIT_CONF, SMALL_SPLIT_BYTES
from lexispark.operators.tokens import token_keys
from lexispark.plans import vocabulary
from lexispark.sources.tables import lexicon_from_lists

LISTS = {"sentiment": {"Negative": ["bad"], "Positive": ["good"], "Stop": ["the"]}}


@pytest.fixture
def keys(spark):
    rows = [(1, "the good wine wine"), (1, "the good wine wine"), (2, "bad  Wine"), (3, "the"), (4, None), (5, ""), (None, "good tea"), (None, "tea")]
    return token_keys(spark.createDataFrame(rows, "line_id long, line string"), "line", keep=["line_id"])


def test_repeated_null_and_empty_lines(spark, keys):
    got = vocabulary.candidate_polarity_of(keys, lexicon_from_lists(spark, LISTS))
    # Two lines are positive and one is negative.
    assert sorted(tuple(r) for r in got.collect()) == [
        ("tea", 1, 1, 0, pytest.approx(1.5 * 1.5 / (0.5 * 2.5))),
        ("wine", 2, 1, 1, pytest.approx(1.5 * 1.5 / (1.5 * 2.5))),
    ]


def test_only_stop_words_give_no_candidates(spark, keys):
    got = vocabulary.candidate_polarity_of(keys.where("key = 'the'"), lexicon_from_lists(spark, LISTS))
    assert got.collect() == []


def test_tokens_are_grouped_in_small_parts_of_the_table(spark, keys, monkeypatch):
    splits, stored_rows = [], vocabulary.stored_rows

    def stored(df, name):
        splits.append(int(spark.conf.get(MAX_SPLIT_CONF)))
        return stored_rows(df, name)

    monkeypatch.setattr(vocabulary, "stored_rows", stored)
    vocabulary.candidate_polarity_of(keys, lexicon_from_lists(spark, LISTS))
    assert splits == [SMALL_SPLIT_BYTES]
