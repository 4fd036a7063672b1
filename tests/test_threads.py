"""Thread ids of chains, trees and circles against walking back post by post."""

import random

from lexispark.plans.threads import thread_ids


def walked(replies: dict) -> dict:
    out = {}
    for post in replies:
        path = [post]
        while (up := replies.get(path[-1])) is not None and up not in path:
            path.append(up)
        out[post] = path[-1] if up is None else min(path[path.index(up) :])
    return out


def check(spark, replies: dict):
    rows = list(replies.items())
    posts = spark.createDataFrame(rows + rows[:5], "post_id long, reply_to_post_id long")
    got = [tuple(r) for r in thread_ids(posts).collect()]
    assert sorted(got) == sorted(walked(replies).items())


def test_long_chains_circles_and_unknown_posts(spark):
    replies = {1: None, 500: 499, 9000: 9000, 9001: 77_777, 9002: 9001}
    replies |= {i: i - 1 for i in range(2, 100)}
    # A circle of 20 with a tail that is longer, and a circle of two.
    replies |= {200 + i: 200 + (i + 1) % 20 for i in range(20)} | {i: i - 1 for i in range(301, 340)} | {300: 207}
    check(spark, replies | {400: 401, 401: 400})


def test_random_replies(spark):
    rng = random.Random(6)
    check(spark, {i: rng.choice([None, rng.randrange(320), rng.randrange(320)]) for i in range(300)})


def test_no_posts(spark):
    assert thread_ids(spark.createDataFrame([], "post_id long, reply_to_post_id long")).count() == 0
