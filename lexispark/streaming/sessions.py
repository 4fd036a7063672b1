"""Label counts per author session, kept current while posts arrive in any order.

A session is a longest run of one author's posts in which each follows the one before by at
most an hour. Since a post may arrive after any delay and join two sessions, no watermark
closes them. Instead the stream keeps counts per author and time of posting, which late posts
only add to, and sessions are put together from these when they are read.

Posts of the same author and clock hour always share a session, so reading sums them up first:
however much an author posts, the windows over an author hold a few rows per hour of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexispark.functions.text import clean_text, line_pieces, match_key, split_tokens
from lexispark.sources.tables import Lexicon
from lexispark.streaming.counts import read_upserted, run_upserts

MICROS_PER_HOUR = 3_600_000_000
GROUPS = ["author_id", "posted_at", "has_token"]
COUNTS = "author_id long, posted_at timestamp, has_token boolean, label string, n long"


def timed_keys(posts: DataFrame) -> DataFrame:
    """(author_id, posted_at, has_token, key) of every token of each post, once per ``post_id``.

    Posts without tokens still extend sessions, so they give a row without a key.
    """
    lines = posts.dropDuplicates(["post_id"]).select(
        "author_id", "posted_at", F.explode_outer(F.when(F.col("text") != "", line_pieces("text"))).alias("line")
    )
    folded = lines.select("author_id", "posted_at", match_key(clean_text("line")).alias("folded"))
    tokens = folded.select("author_id", "posted_at", F.explode_outer(split_tokens("folded")).alias("key"))
    return tokens.withColumn("has_token", F.col("key").isNotNull())


def run_session_counts(posts: DataFrame, lexicon: Lexicon, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Count the posts that have arrived into the table behind ``read_sessions``."""
    return run_upserts(timed_keys(posts), lexicon, "first", table_path, checkpoint_path, GROUPS)


def sessions_of(counts: DataFrame) -> DataFrame:
    """(author_id, session_start, session_end, label, n) of counts with the columns ``COUNTS``.

    Sessions without tokens have no rows.
    """
    micros = F.unix_micros("posted_at")
    per_hour = counts.groupBy(
        "author_id", F.floor(micros / MICROS_PER_HOUR).alias("hour"), F.when(F.col("has_token"), F.col("label")).alias("label")
    ).agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.sum("n").alias("n"))
    by_time = Window.partitionBy("author_id").orderBy("first", "last", "label")
    until_now = by_time.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first") - F.max("last").over(until_now) > MICROS_PER_HOUR, F.lit(True))
    numbered = per_hour.withColumn("starts", starts).withColumn(
        "session", F.count_if("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    whole = Window.partitionBy("author_id", "session")
    return (
        numbered.withColumn("session_start", F.timestamp_micros(F.min("first").over(whole)))
        .withColumn("session_end", F.timestamp_micros(F.max("last").over(whole)))
        .where(F.col("label").isNotNull())
        .groupBy("author_id", "session_start", "session_end", "label")
        .agg(F.sum("n").alias("n"))
    )


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The sessions of all posts counted so far."""
    return sessions_of(read_upserted(spark, table_path, COUNTS))
