"""Label counts over tables whose text column holds whole messages or documents.

Texts are cut into lines as if each were a small file, then counted exactly like
corpus lines. Posts are re-delivered by the feed as exact copies, so every post analysis
counts each delivery and keeps one count per ``post_id``. All groupings are partially
aggregated before their shuffle, so a very busy author, a frequent hashtag or a much
re-delivered post is never collected into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.functions.text import utc_day
from lexispark.operators.matching import label_counts, regroup, tally
from lexispark.operators.sizing import spread
from lexispark.operators.tokens import text_to_lines, token_keys
from lexispark.plans.corpus_counts import SENTIMENT, TOPICS
from lexispark.plans.inputs import ROW, load_lexicon, tally_once, text_table, with_row
from lexispark.sources.tables import Lexicon, read_table

MODERATION = "moderation"


def text_keys(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Match keys of every token of every line of a text column, keeping ``keep``."""
    lines = text_to_lines(df, text_col, keep=list(keep), line_no_col=None)
    return token_keys(lines, "line", keep=list(keep))


def text_label_counts(
    df: DataFrame, lexicon: Lexicon, rule: str, group_cols: Sequence[str] = (), text_col: str = "text"
) -> DataFrame:
    """(group..., label, n) of one lexicon over the lines of a text column."""
    return label_counts(text_keys(df, text_col, group_cols), lexicon, rule, group_cols)


def post_tallies(
    spark: SparkSession,
    base_dir: str,
    lexicon_name: str,
    rule: str,
    group_cols: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The tally of each post and its groups, re-delivered copies counted once.

    ``derived`` adds grouping columns computed from the post's own.
    """
    posts = with_row(read_table(spark, base_dir, "posts"))
    posts = posts.withColumns(dict(derived or {})) if where is None else posts.where(where)
    groups = list(dict.fromkeys(["post_id", *group_cols, *(derived or {})]))
    keys = text_keys(spread(posts.select(*groups, ROW, "text")), "text", [*groups, ROW])
    return tally_once(keys, load_lexicon(spark, base_dir, lexicon_name), (rule,), "post_id", groups)


def _post_counts(
    spark: SparkSession, base_dir: str, lexicon_name: str, rule: str, group_cols: Sequence[str] = (), **options
) -> DataFrame:
    """(group..., label, n) over the post feed, each post counted once."""
    tallies = post_tallies(spark, base_dir, lexicon_name, rule, group_cols, **options)
    groups = [*group_cols, *options.get("derived", {})]
    return regroup(tallies, groups).select(*groups, "label", "n")


def post_sentiment_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment totals over the post feed, each post counted once."""
    return _post_counts(spark, base_dir, SENTIMENT, "first")


def post_sentiment_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-match sentiment totals over the post feed, each post counted once."""
    return _post_counts(spark, base_dir, SENTIMENT, "all")


def post_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match topic counts of each post: its topic profile."""
    return _post_counts(spark, base_dir, TOPICS, "first", ["post_id"])


def author_sentiment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per author over all their posts."""
    return _post_counts(spark, base_dir, SENTIMENT, "first", ["author_id"])


def post_lang_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per declared post language (null is its own group)."""
    return _post_counts(spark, base_dir, SENTIMENT, "first", ["lang"])


def daily_post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per UTC day of posting (event time, so late
    deliveries count on the day they were posted)."""
    return _post_counts(spark, base_dir, SENTIMENT, "first", derived={"posted_day": utc_day("posted_at")})


def weekly_author_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per author and ISO week of posting (its Monday)."""
    week = {"week_start": F.trunc(utc_day("posted_at"), "week")}
    return _post_counts(spark, base_dir, SENTIMENT, "first", ["author_id"], derived=week)


def post_reply_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment of the direct replies to each post, known or not."""
    replies = F.col("reply_to_post_id").isNotNull()
    return _post_counts(spark, base_dir, SENTIMENT, "first", ["reply_to_post_id"], where=replies)


def hashtag_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match topic counts per hashtag; a post counts for every distinct hashtag
    (null entries of a hashtag list are no hashtag).

    Tokens are tallied per post first, and only the few tally rows of each post are
    copied to its hashtags and summed again, so long posts with many tags are not
    multiplied token by token.
    """
    tags = {"tags": F.array_compact(F.array_distinct("hashtags"))}
    per_post = post_tallies(spark, base_dir, TOPICS, "first", derived=tags)
    per_tag = per_post.select(F.explode("tags").alias("hashtag"), "match_rule", "lexicon", "label", "n", "priority")
    return regroup(per_tag, ["hashtag"]).select("hashtag", "label", "n")


def moderation_flagged_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(post_id, author_id, posted_at, hits, labels) of posts that hit the moderation
    lists: total hits, and the distinct labels hit in ascending priority."""
    cols = ["post_id", "author_id", "posted_at"]
    per_label = post_tallies(spark, base_dir, MODERATION, "all", cols)
    return per_label.groupBy(*cols).agg(
        F.sum("n").alias("hits"),
        F.array_sort(F.collect_list(F.struct("priority", "label"))).alias("_labels"),
    ).select(*cols, F.col("hits").cast("long").alias("hits"), F.col("_labels.label").alias("labels"))


def document_sentiment_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment totals over the lines of the ``documents`` text column."""
    docs = text_table(spark, base_dir, "documents", "text")
    return text_label_counts(docs, load_lexicon(spark, base_dir, SENTIMENT), "first")


def conversation_role_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match sentiment counts per speaker role over all conversation turns."""
    turns = text_table(spark, base_dir, "conversations", "role", "text")
    return text_label_counts(turns, load_lexicon(spark, base_dir, SENTIMENT), "first", ["role"])


def author_moderation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-match moderation hits per author and label over their de-duplicated posts,
    for spotting repeat offenders; authors without hits have no rows."""
    return _post_counts(spark, base_dir, MODERATION, "all", ["author_id"])


def document_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match topic counts per document of the ``documents`` table: its topic profile."""
    docs = text_table(spark, base_dir, "documents", "doc_id", "text")
    return text_label_counts(docs, load_lexicon(spark, base_dir, TOPICS), "first", ["doc_id"])


def moderation_list_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each moderation list, and all together (label null), find the documents
    that people labelled toxic: counts of right and wrong flags, precision and recall."""
    lexicon = load_lexicon(spark, base_dir, MODERATION)
    judged = read_table(spark, base_dir, "labels").where("toxic in (0, 1)").select("doc_id", "toxic")
    docs = text_table(spark, base_dir, "documents", "doc_id", "text")
    flags = tally(text_keys(docs, "text", ["doc_id"]), lexicon, ("all",), ["doc_id"]).select("doc_id", "label")
    judged = judged.join(docs.select("doc_id"), "doc_id")
    flagged = flags.unionByName(flags.select("doc_id", F.lit(None).cast("string").alias("label")).distinct()).join(judged, "doc_id")
    hits = flagged.groupBy("label").agg(F.count_if(F.col("toxic") == 1).alias("tp"), F.count_if(F.col("toxic") == 0).alias("fp"))
    labels = read_table(spark, base_dir, "word_lists").where(F.col("lexicon") == MODERATION).select("label").distinct()
    labels = labels.unionByName(labels.select(F.lit(None).cast("string").alias("label")).distinct())
    totals = judged.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    tp, fp = F.coalesce("tp", F.lit(0)), F.coalesce("fp", F.lit(0))
    return labels.join(hits, labels["label"].eqNullSafe(hits["label"]), "left").select(
        labels["label"],
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (F.lit(totals["toxic"]) - tp).alias("false_negatives"),
        (F.lit(totals["clean"]) - fp).alias("true_negatives"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, F.lit(totals["toxic"])).alias("recall"),
    )


BURST_SECONDS = 24 * 3600


def bursts_of(flagged: DataFrame) -> DataFrame:
    """(author_id, started_at, ended_at, posts, hits) of (author_id, post_id, posted_at, hits).

    Three posts in a row within 24 hours belong together, as do triples that share a post.
    Only flagged posts reach the windows, which run over each author's posts in time order.
    """
    by_time = Window.partitionBy("author_id").orderBy("posted_at", "post_id")
    seconds = (F.unix_micros(F.lead("posted_at", 2).over(by_time)) - F.unix_micros("posted_at")) / 1_000_000
    starts = lambda posts_ago: F.lag("starts", posts_ago, False).over(by_time)
    # A post is tied to the one before it by a triple that holds both.
    return (
        flagged.withColumn("starts", F.coalesce(seconds <= BURST_SECONDS, F.lit(False)))
        .withColumn("tied", starts(1) | starts(2))
        .withColumn("burst", F.count_if(~F.col("tied")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("starts") | F.col("tied"))
        .groupBy("author_id", "burst")
        .agg(
            F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at"),
            F.count("*").alias("posts"), F.sum("hits").alias("hits"),
        )
        .drop("burst")
    )


def moderation_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors with three or more posts that hit the moderation lists within any 24 hours,
    one row for each such burst."""
    return bursts_of(moderation_flagged_posts(spark, base_dir))


def author_topic_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """(author_id, month, label, n, share, previous_share, change): every author's topic shares
    by UTC month, next to those of the month before, from their first post to their last.

    Months without posts are filled in, so that the row before is always the month before.
    """
    month = F.trunc(utc_day("posted_at"), "month")
    counts = _post_counts(spark, base_dir, TOPICS, "first", ["author_id"], derived={"month": month})
    posts = read_table(spark, base_dir, "posts").groupBy("author_id").agg(F.min(month).alias("first"), F.max(month).alias("last"))
    labels = read_table(spark, base_dir, "word_lists").where(F.col("lexicon") == TOPICS)
    labels = labels.agg(F.sort_array(F.collect_set("label")).alias("labels"))
    every = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    # One row holding the few labels of a lexicon.
    rows = posts.select("author_id", every).join(F.broadcast(labels)).select("author_id", "month", F.explode("labels").alias("label"))
    share = F.try_divide(F.col("n"), F.sum("n").over(Window.partitionBy("author_id", "month")))
    before = F.lag("share").over(Window.partitionBy("author_id", "label").orderBy("month"))
    return (
        rows.join(counts, ["author_id", "month", "label"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("share", share)
        .withColumn("previous_share", before)
        .withColumn("change", F.col("share") - F.col("previous_share"))
    )
