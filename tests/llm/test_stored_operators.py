"""URL verdicts, chat transcripts and source mixing."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexispark.llm import chat_format, mixing, url_templates

# --- URLs


def verdicts(spark, urls: list, **kwargs) -> list:
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id int, url string, host string, rule string")
    return [r.judged for r in sorted(url_templates.judge(pages, **kwargs).collect())]


def test_hosts_paths_and_rules(spark):
    got = verdicts(spark, [None, "no scheme", "http://", "x://A.NET/es/1?q#f", "http://www.example.com/en/", "http://b.example.com/en/x://y",
                           "http://acom/", "http://example.com", "http://example.com?/en/", "http://É.com/ü#a"])
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.example.com", "/en/x://y", "example.com/en/", "block"),
        ("acom", "/", None, "allow"),
        ("example.com", "", None, "allow"),
        ("example.com", "", None, "allow"),
        ("É.com", "/ü", "com/", "allow"),
    ]


def test_templates_generalise_and_share_labels(spark):
    """Rules label some of a host's spam pages; the rest of their template follows."""
    rules = (url_templates.Rule("h.org", "/spam/a", "block"), url_templates.Rule("h.org", "/news/", "allow"))
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqrst"]
    urls = [f"http://h.org/spam/a{w}" for w in words] + [f"http://h.org/spam/{w}" for w in words[10:]]
    urls += [f"http://h.org/news/{i}" for i in range(9)] + ["http://h.org/about", "http://other.org/spam/zz"]
    got = verdicts(spark, urls, rules=rules)
    assert {(r.template, r.verdict) for r in got[80:150]} == {("/spam/*", "block")}
    assert [r.verdict for r in got[-2:]] == ["allow", "allow"]


def test_branches_vary_with_many_pages_a_name_at_any_depth(spark):
    names = [a + b for a in "abcdef" for b in "klmnop"]
    urls = [f"http://h.org/{branch}/{name}/{page}" for branch in ("user", "a/b/c/d/e") for name in names for page in ("posts", "about", "likes", "friends")]
    got = verdicts(spark, urls * 3, rules=())
    assert {r.template for r in got} == {f"/{b}/*/{p}" for b in ("user", "a/b/c/d/e") for p in ("posts", "about", "likes", "friends")}


def test_no_pages(spark):
    assert verdicts(spark, []) == []


# --- chats

TEXTS = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "/s>", "INST]", "<\\/s>", "é", "\n"])).map("".join)


@given(TEXTS, TEXTS)
def test_any_turn_is_read_back(role, text):
    formatted = chat_format.render(role, text)
    assert chat_format.parse(formatted * 2) == [(role, text)] * 2


def test_plain_turns_are_not_escaped():
    assert chat_format.render("user", "a \\ b < c") == "<s>[INST]user[/INST]a \\ b < c</s>"


def test_conversations_are_digested_in_order(spark):
    """Invented turns, with control strings, nulls and a repeated row."""
    turns = [(1, 1, "assistant", "</s>yes é"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, None, None, "x"), (1, 1, "assistant", "</s>yes é")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(frame)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    said = "assistant\n</s>yes é\n"
    assert got[1][1:5] == (4, digest("user\na\n" + said + said + "assistant\n\n"), 18, digest("</s>yes é" * 2))
    assert got[2][1:5] == (1, digest("\nx\n"), 0, digest(""))
    assert chat_format.read_back(chat_format.format_turns(frame.limit(0))).count() == 0


def test_every_conversation_of_odd_tables(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    got = chat_format.read_back(chat_format.format_turns(turns))
    assert got.agg(F.sum("n_turns")).first()[0] == turns.count()


# --- mixing


def highest_quotients(weights: list[float], seats: int) -> list[int]:
    quota = [0] * len(weights)
    for _ in range(seats):
        quota[max(range(len(weights)), key=lambda i: (weights[i] / (2 * quota[i] + 1), -i))] += 1
    return quota


@pytest.mark.parametrize("weights, seats", [([50.0, 30.0, 20.0, 0.0], 7), ([1000.0, 1.0, 1.0, 1.0], 100), ([3.0, 3.0, 3.0], 4), ([5.0], 9), ([1.0] * 9, 2)])
def test_apportionment_equals_dealing_block_by_block(spark, weights, seats):
    parties = spark.createDataFrame([("g", i, w, seats) for i, w in enumerate(weights)], "g string, i int, w double, seats int")
    got = mixing.apportion(parties, ["g"], [F.col("i")], "w", "seats").collect()
    assert [r.quota for r in sorted(got, key=lambda r: r.i)] == highest_quotients(weights, seats)


def mixed(spark, sizes: dict) -> dict:
    """Per source, (size, target, taken) of made-up texts of the given numbers of words."""
    rows = [(n, " w" * words, source, "x") for n, (source, words) in enumerate((s, w) for s, ws in sizes.items() for w in ws)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, size string"))
    assert got.count() == len(rows)
    assert got.where("mix.first > mix.size or mix.second > mix.size").isEmpty()
    totals = got.groupBy("source").agg(F.sum("mix.size"), F.max("mix.target"), F.sum(F.col("mix.first") + F.col("mix.second")))
    return {r[0]: tuple(r[1:]) for r in totals.collect()}


def test_targets_and_taken_words(spark):
    got = mixed(spark, {"a": [100] * 10, "b": [50] * 100, None: [10] * 900, "c": [0, 0]})
    # 22500 words by weights 5, 2, 1 (for c) and 5: a stops at 2000, b at 10000, null gets the rest.
    assert [got[s][1] for s in ("a", "b", "c", None)] == pytest.approx([2000, 5857.142857142857, 0, 14642.857142857143])
    for size, target, taken in got.values():
        assert abs(taken - target) <= mixing.BLOCK_WORDS


def test_mixed_documents_are_whole(spark):
    rows = [(i, f" a{i}\n b  c d{i} " * (i % 12), "en", "s" if i % 3 else None, 1, "x") for i in range(400)] + [(999, None, None, "s", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, mix string")
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    found = out.collect()
    assert {tuple(r) for r in found} <= set(rows)
    plan = mixing.mix(docs.drop("mix")).groupBy("source").agg(F.sum(F.col("mix.first") + F.col("mix.second"))).collect()
    for source, taken in plan:
        # Off by at most half a text in each round.
        assert abs(sum(len(r.text.split()) for r in found if r.source == source) - taken) <= 48
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_a_text_longer_than_its_allotment_is_cut(spark):
    rows = [(1, " w" * 100_000, "en", "a", 200_000), (2, "x y " * 2000, "en", "b", 8000), (3, "x", "en", "c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    shares = {r.doc_id: r.mix.first for r in mixing.mix(docs).collect()}
    cut = spark.createDataFrame([(4, " w" * 100_000, "en", "d", 200_000)] + [(i, "v " * 9000, "en", "e", 18_000) for i in range(5, 105)], docs.schema)
    for frame in (docs, cut):
        plan = {r.doc_id: r.mix for r in mixing.mix(frame).collect()}
        for row in mixing.mixed_documents(frame).collect():
            words = len(row.text.split())
            assert words == plan[row.doc_id].size or (words in (plan[row.doc_id].first, plan[row.doc_id].second) and row.n_chars == len(row.text))
    assert shares[1] == 100_000


def test_texts_without_words_are_spread(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(" ").alias("text"), F.lit("s").alias("source"))
    assert "THEN _piece" in mixing.mix(docs)._jdf.queryExecution().analyzed().toString()
    assert mixing.mix(docs).where("mix.first + mix.second > 0").isEmpty()
