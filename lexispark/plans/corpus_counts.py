"""Label counts over the corpus table: the sentiment and topic analyses and their variants.

Each analysis is one pass over ``corpus_lines``: lines are cleaned, case-folded and
split into match keys inside one generated stage, joined with the broadcast word lists
and partially aggregated before the only corpus-side shuffle, which carries a few rows
per label and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.matching import label_counts, regroup, tally
from lexispark.operators.sizing import fits_broadcast, spread
from lexispark.operators.tokens import token_keys
from lexispark.plans.inputs import ROW, corpus_lines, load_lexicon, tally_once, with_row
from lexispark.sources.tables import Lexicon, read_table

SENTIMENT = "sentiment"
TOPICS = "topics"
EMOTION = "emotion"
CIVIC = "civic"


def corpus_label_counts(
    lines: DataFrame, lexicon: Lexicon, rule: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """(group..., label, n) of a single lexicon over a table of raw lines (``line``)."""
    keys = token_keys(lines, "line", keep=list(group_cols))
    return label_counts(keys, lexicon, rule, group_cols)


def _lexicon_query(spark: SparkSession, base_dir: str, name: str, rule: str) -> DataFrame:
    lexicon = load_lexicon(spark, base_dir, name)
    return corpus_label_counts(corpus_lines(spark, base_dir, "line"), lexicon, rule)


def sentiment_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, Positive and Stop hits of every corpus line, counting every matching entry."""
    return _lexicon_query(spark, base_dir, SENTIMENT, "all")


def sentiment_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens counted once for the first of Negative, Positive, Stop that holds them;
    misses add 0 to Stop."""
    return _lexicon_query(spark, base_dir, SENTIMENT, "first")


def topics_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """economic, politic and social hits of every corpus line, counting every matching entry."""
    return _lexicon_query(spark, base_dir, TOPICS, "all")


def topics_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens counted once for the first of economic, politic, social that holds them;
    misses add 0 to social."""
    return _lexicon_query(spark, base_dir, TOPICS, "first")


def emotion_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens counted once for the first of anger, fear, joy, sadness, trust that holds
    them; misses add 0 to trust."""
    return _lexicon_query(spark, base_dir, EMOTION, "first")


def lexicon_counts_of(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(lexicon, match_rule, label, n) for every lexicon and both rules, in one pass."""
    keys = token_keys(lines, "line", keep=[])
    return tally(keys, lexicon, ("all", "first")).select("lexicon", "match_rule", "label", "n")


def lexicon_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts of every lexicon of the word-list tables under both match rules.

    Labels, priorities and fallbacks come from the tables, so new lexicons need no code.
    """
    return lexicon_counts_of(corpus_lines(spark, base_dir, "line"), load_lexicon(spark, base_dir))


def match_rule_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment totals under both rules side by side; the gap is what overlapping and
    duplicated entries add under all-match."""
    lexicon = load_lexicon(spark, base_dir, SENTIMENT)
    keys = token_keys(corpus_lines(spark, base_dir, "line"), "line", keep=[])
    raw = tally(keys, lexicon, ("all", "first"))
    wide = raw.groupBy("label").agg(
        F.sum(F.when(F.col("match_rule") == "all", F.col("n")).otherwise(0)).alias("all_n"),
        F.sum(F.when(F.col("match_rule") == "first", F.col("n")).otherwise(0)).alias("first_n"),
    )
    return wide.select(
        "label",
        F.col("all_n").cast("long").alias("all_n"),
        F.col("first_n").cast("long").alias("first_n"),
        (F.col("all_n") - F.col("first_n")).cast("long").alias("gap"),
    )


def _line_tallies(
    spark: SparkSession, base_dir: str, lexicon: Lexicon, rule: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """The tally of each line_id, its re-delivered copies counted once."""
    keep = ["line_id", *group_cols]
    lines = with_row(read_table(spark, base_dir, "corpus_lines").select(*keep, "line"))
    return tally_once(token_keys(spread(lines), "line", keep=[*keep, ROW]), lexicon, (rule,), "line_id", group_cols)


def deduplicated_sentiment_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment totals with re-delivered lines (same line_id) counted once."""
    lexicon = load_lexicon(spark, base_dir, SENTIMENT)
    return regroup(_line_tallies(spark, base_dir, lexicon, "first"), []).select("label", "n")


def file_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per corpus file.

    Counts are partially aggregated per file before the shuffle, so a file holding a
    large share of the corpus costs no more than any other.
    """
    lexicon = load_lexicon(spark, base_dir, SENTIMENT)
    lines = corpus_lines(spark, base_dir, "file_path", "line")
    return corpus_label_counts(lines, lexicon, "first", ["file_path"])


def line_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-match sentiment hits per distinct corpus line, for line-level inspection."""
    lexicon = load_lexicon(spark, base_dir, SENTIMENT)
    counts = _line_tallies(spark, base_dir, lexicon, "all", ["file_path", "line_no"])
    return counts.select("line_id", "file_path", "line_no", "label", "n")


def with_collection(per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``corpus`` (the collection) to rows keyed by ``file_path``.

    The file catalog is broadcast when small; otherwise both sides are shuffled, which
    is cheap because ``per_file`` is already aggregated per file.
    """
    catalog = files.select("file_path", "corpus")
    if fits_broadcast(catalog, F.octet_length("file_path") + F.octet_length("corpus") + F.lit(32)):
        catalog = F.broadcast(catalog)
    return per_file.join(catalog, "file_path", "left")


def corpus_collection_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per corpus collection (speech, tweets, news, ...).

    Tallies are made per file first and only then mapped to collections and summed,
    so the join with the file catalog runs on a handful of rows per file.
    """
    lexicon = load_lexicon(spark, base_dir, SENTIMENT)
    lines = corpus_lines(spark, base_dir, "file_path", "line")
    keys = token_keys(lines, "line", keep=["file_path"])
    per_file = tally(keys, lexicon, ("first",), ["file_path"])
    files = read_table(spark, base_dir, "corpus_files")
    return regroup(with_collection(per_file, files), ["corpus"]).select("corpus", "label", "n")


def civic_counts_by_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match civic counts per corpus collection; the civic fallback's list is
    empty, so it only ever shows the 0 row of collections with misses."""
    lexicon = load_lexicon(spark, base_dir, CIVIC)
    lines = corpus_lines(spark, base_dir, "file_path", "line")
    per_file = tally(token_keys(lines, "line", keep=["file_path"]), lexicon, ("first",), ["file_path"])
    files = read_table(spark, base_dir, "corpus_files")
    return regroup(with_collection(per_file, files), ["corpus"]).select("corpus", "label", "n")


def topic_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """(topic, label, n): first-match sentiment counts over the lines that mention a topic.

    Lines are read once and tallied with both lexicons. A line's few tallies, not its text,
    are then put together: each of its topics gets all of its sentiment counts.
    """
    lines = with_row(read_table(spark, base_dir, "corpus_lines").select("line"))
    keys = token_keys(spread(lines), "line", keep=[ROW])
    tallies = tally(keys, load_lexicon(spark, base_dir, TOPICS, SENTIMENT), ("all", "first"), [ROW])
    of = lambda lexicon, rule: (F.col("lexicon") == lexicon) & (F.col("match_rule") == rule)
    per_line = tallies.groupBy(ROW).agg(
        F.collect_list(F.when(of(TOPICS, "all"), F.col("label"))).alias("topics"),
        F.collect_list(F.when(of(SENTIMENT, "first"), F.struct("label", "n"))).alias("counts"),
    )
    per_topic = per_line.select(F.explode("topics").alias("topic"), "counts").select("topic", F.inline("counts"))
    return per_topic.groupBy("topic", "label").agg(F.sum("n").alias("n"))
