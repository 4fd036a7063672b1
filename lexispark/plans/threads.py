"""Discussion threads: every post's way back, over replies to replies, to where it started.

Each pass doubles the distance that all posts look back, so the number of passes grows with
the logarithm of the longest chain of replies. Passes carry three numbers a post, and are
written to shared storage. A post with very many replies makes one hot key, whose rows
Spark's adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.matching import regroup
from lexispark.plans.corpus_counts import SENTIMENT
from lexispark.plans.feeds import post_tallies
from lexispark.sources.scratch import stored_rows
from lexispark.sources.tables import read_table


def thread_ids(posts: DataFrame) -> DataFrame:
    """(post_id, thread_id) of (post_id, reply_to_post_id), once for each post_id.

    A thread's id is its first post's, or the id of an unknown post that it replies to. Where
    replies run in a circle, it is the smallest id of the circle.
    """
    replies = posts.select("post_id", F.col("reply_to_post_id").alias("to")).distinct()
    # ``lowest`` is the smallest id from a post up to, but without, the one it looks back to.
    state = replies.select(
        "post_id", F.coalesce("to", "post_id").alias("to"), F.col("post_id").alias("lowest"), F.col("to").isNull().alias("done")
    )
    state, reach, left = stored_rows(state, "threads"), 1, None
    while True:
        before, left = left, state.where(~F.col("done")).count()
        # Any chain that ends has posts that reach its end in every pass. If none did, all that
        # is left runs in circles, which are covered once the reach exceeds their size.
        if not left or (left == before and reach >= left):
            break
        back = state.select(F.col("post_id").alias("to"), F.col("to").alias("next"), F.col("lowest").alias("low"), F.col("done").alias("ends"))
        ahead = state.where(~F.col("done")).join(back, "to", "left").select(
            "post_id",
            F.coalesce("next", "to").alias("to"),
            F.least("lowest", "low").alias("lowest"),
            F.coalesce("ends", F.lit(True)).alias("done"),
        )
        state, reach = stored_rows(state.where("done").unionByName(ahead), "threads"), 2 * reach
    ends = state.where("done").select("post_id", F.col("to").alias("thread_id"))
    # What is left looks back to a post in its circle, whose own way covers the whole circle.
    circling = state.where(~F.col("done"))
    circles = circling.select(F.col("post_id").alias("to"), F.col("lowest").alias("thread_id"))
    return ends.unionByName(circling.join(circles, "to").select("post_id", "thread_id"))


def post_thread_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """(thread_id, label, n): first-match sentiment counts over all posts of each thread."""
    threads = thread_ids(read_table(spark, base_dir, "posts").select("post_id", "reply_to_post_id"))
    tallies = post_tallies(spark, base_dir, SENTIMENT, "first").join(threads, "post_id")
    return regroup(tallies, ["thread_id"]).select("thread_id", "label", "n")
