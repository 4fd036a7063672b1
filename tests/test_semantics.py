"""Golden cases for cleaning, splitting, matching and both counting rules.

Word lists and lines are small invented examples; each case pins one rule.
"""

from __future__ import annotations

import pytest

from lexispark.operators.matching import tag_with_fallback
from lexispark.operators.tokens import text_to_lines, tokenize
from lexispark.plans.corpus_counts import corpus_label_counts, lexicon_counts_of
from lexispark.sources.tables import lexicon_from_lists

SENTIMENT = {
    "Negative": ["bad", "sad", "bad", "envious", "two-faced", "not good"],
    "Positive": ["Good", "happy", "envious", "great"],
    "Stop": ["the", "a", "is"],
}
BLANK_ENTRY = {"Negative": ["sad"], "Positive": ["good"], "Stop": [""]}
TOPICS = {"economic": ["tax", "market", "budget"], "politic": ["vote", "budget", "law"], "social": ["school", "health"]}
EMPTY = {"economic": [], "politic": [], "social": []}

F1_LINES = [
    "The day is GOOD, the night is bad.",
    '"Happy" 2good gr-eat; sad:',
    "good! bad? (happy) good,bad",
    "a two-faced envious man is not good",
    "good\tbad",
    "",
    " sad  2024 ",
    "12/3 34",
]

CASES = [
    ("F1", SENTIMENT, F1_LINES, {"Negative": 5, "Positive": 6, "Stop": 6}, {"Negative": 4, "Positive": 5, "Stop": 6}),
    ("F2", TOPICS, ["Tax law: the budget vote.", "Market, market; BUDGET"],
     {"economic": 5, "politic": 4}, {"economic": 5, "politic": 2, "social": 0}),
    ("F3", TOPICS, ["tax vote"], {"economic": 1, "politic": 1}, {"economic": 1, "politic": 1}),
    ("F4", TOPICS, ["nothing here"], {}, {"social": 0}),
    ("F5", TOPICS, [], {}, {}),
    ("F6", BLANK_ENTRY, ["", " sad  good  ", "   "],
     {"Negative": 1, "Positive": 1, "Stop": 3}, {"Negative": 1, "Positive": 1, "Stop": 3}),
    ("F7", EMPTY, ["tax vote"], {}, {"social": 0}),
    ("F8", TOPICS, ["tax vote "], {"economic": 1, "politic": 1}, {"economic": 1, "politic": 1}),
    ("F9", TOPICS, ["tax  vote"], {"economic": 1, "politic": 1}, {"economic": 1, "politic": 1, "social": 0}),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def counts(df) -> dict[str, int]:
    return {r["label"]: r["n"] for r in df.collect()}


@pytest.mark.parametrize("case,lists,lines,all_counts,first_counts", CASES, ids=[c[0] for c in CASES])
def test_counts_under_both_rules(spark, case, lists, lines, all_counts, first_counts):
    lexicon = lexicon_from_lists(spark, {"lex": lists})
    lines = lines_df(spark, lines)
    assert counts(corpus_label_counts(lines, lexicon, "all")) == all_counts
    assert counts(corpus_label_counts(lines, lexicon, "first")) == first_counts


def test_tokens_of_f1(spark):
    tokens = tokenize(lines_df(spark, F1_LINES).selectExpr("monotonically_increasing_id() AS id", "line"), "line")
    got = [r["token"] for r in tokens.orderBy("id", "pos").collect()]
    assert got == [
        "The", "day", "is", "GOOD", "the", "night", "is", "bad",
        "Happy", "good", "great", "sad",
        "good!", "bad?", "(happy)", "goodbad",
        "a", "twofaced", "envious", "man", "is", "not", "good",
        "good\tbad", "", "", "sad",
    ]


def test_token_positions_and_null_lines(spark):
    df = spark.createDataFrame([(1, " sad  2024 "), (2, "tax  vote"), (3, None), (4, "   "), (5, "")], "id int, line string")
    got = sorted((r["id"], r["pos"], r["token"]) for r in tokenize(df, "line").collect())
    assert got == [(1, 1, ""), (1, 2, "sad"), (2, 1, "tax"), (2, 2, ""), (2, 3, "vote"), (5, 1, "")]


@pytest.mark.parametrize(
    "token,term,matches",
    [
        ("ÉTÉ", "été", True),
        ("ete", "été", False),
        ("STRASSE", "straße", False),
        ("İYİ", "iyi", True),
        ("ILIK", "ılık", True),
        ("ΟΔΟΣ", "οδοσ", True),
        ("οδος", "οδοσ", True),
        ("", "", True),
        ("a", "", False),
    ],
)
def test_case_insensitive_match(spark, token, term, matches):
    lexicon = lexicon_from_lists(spark, {"lex": {"hit": [term], "other": []}})
    got = counts(corpus_label_counts(lines_df(spark, [token]), lexicon, "all"))
    assert got == ({"hit": 1} if matches else {})


def test_every_token_gets_one_fallback_row(spark):
    lexicon = lexicon_from_lists(spark, {"lex": SENTIMENT})
    tokens = tokenize(lines_df(spark, F1_LINES), "line", keep=[])
    tagged = tag_with_fallback(tokens, lexicon)
    assert tagged.count() == tokens.count() == 27
    assert counts(tagged.groupBy("label").sum("weight").withColumnRenamed("sum(weight)", "n")) == {
        "Negative": 4, "Positive": 5, "Stop": 6,
    }


def test_lexicon_counts_keep_lexicons_independent(spark):
    both = lexicon_from_lists(spark, {"sentiment": SENTIMENT, "topics": TOPICS})
    lines = lines_df(spark, F1_LINES + ["Tax law: the budget vote."])
    rows = {(r["lexicon"], r["match_rule"], r["label"]): r["n"] for r in lexicon_counts_of(lines, both).collect()}
    alone = lexicon_from_lists(spark, {"topics": TOPICS})
    topic_rows = {(r["lexicon"], r["match_rule"], r["label"]): r["n"] for r in lexicon_counts_of(lines, alone).collect()}
    assert {k: v for k, v in rows.items() if k[0] == "topics"} == topic_rows
    assert topic_rows[("topics", "first", "social")] == 0


def test_text_values_become_lines(spark):
    df = spark.createDataFrame(
        [(1, "a\r\nb\rc\n\nd\n"), (2, "\n"), (3, ""), (4, None), (5, "x\r\n")], "id int, text string"
    )
    got = sorted((r["id"], r["line_no"], r["line"]) for r in text_to_lines(df, "text").collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"), (2, 1, ""), (5, 1, "x")]
