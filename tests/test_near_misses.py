"""Words one character away from list entries, against edit distances of all pairs."""

from itertools import product

from lexispark.plans.vocabulary import near_misses


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) and len(long) == len(short) + 1


def test_pairs_equal_all_pairs_compared(spark):
    words = ["".join(p) for n in range(1, 5) for p in product("aé🙂", repeat=n)] + ["good!", "taxes", "coop", "ogod"]
    entries = ["a", "aa", "éa🙂", "aaaé", "good", "tax ", "tax", "co-op", "🙂🙂🙂🙂🙂", "good"]
    frames = spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(e,) for e in entries], "entry string")
    got = sorted(map(tuple, near_misses(*frames).collect()))
    assert got == sorted({(w, e) for w in words for e in entries if one_edit(w, e)})
    assert near_misses(frames[0].limit(0), frames[1]).count() == 0


def test_bursts_join_clusters_that_share_a_post(spark):
    """Made-up flagged posts, in hours of one week."""
    from lexispark.plans.feeds import bursts_of

    hours = {1: [0, 10, 24, 30, 50], 2: [0, 0, 0, 24.5, 25, 26, 100], 3: [1, 2], 4: [0, 12, 24.001], 5: [0, 12, 24, 36, 48, 60]}
    rows = [(author, i, h * 3600.0, 2) for author, hs in hours.items() for i, h in enumerate(hs)]
    posts = spark.createDataFrame(rows, "author_id long, post_id long, s double, hits long")
    got = bursts_of(posts.selectExpr("author_id", "post_id", "timestamp_micros(cast(s * 1000000 as long)) posted_at", "hits"))
    got = got.selectExpr("author_id", "unix_seconds(started_at) / 3600", "posts", "hits").collect()
    assert sorted(map(tuple, got)) == [(1, 0.0, 4, 8), (2, 0.0, 3, 6), (2, 24.5, 3, 6), (5, 0.0, 6, 12)]
