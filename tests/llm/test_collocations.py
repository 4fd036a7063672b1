"""Mined phrases against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lexispark.llm import collocations

SCHEMA = "text string, lang string, phrase int, shard string, n string"


def plain(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= candidates[p[i:j]]}
        ranked = []
        for p in candidates.keys() - inside:
            score, cut = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def mined(spark, rows: list[tuple], **options) -> list[tuple]:
    docs = spark.createDataFrame([(text, lang, 1, "x", "y") for text, lang in rows], SCHEMA)
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: few words in random order, fixed phrases, and odd rows."""
    rng = random.Random(4)
    words = ["Mill", "river", "é", "ÉTÉ", "of", "the", "old", "a\x85b", "und", "\x00"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 40))) + rng.choice([".", " ", "\n", "!?"])
        rows.append((text + rng.choice(["by the old mill", "as far as\twe know", ""]) + rng.choice(["\r", ",", " "]) + "the end", rng.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), ("one text", "fr"), ("stand by me " * 5000, "en"), ("...", "xx")]


def test_phrases_equal_plain_counts(spark, texts, monkeypatch):
    for min_count, top in ((5, 2000), (30, 7)):
        assert mined(spark, texts, min_count=min_count, top=top) == plain(texts, min_count, top)
    # Small shards, so that the local support falls to 1 and below what most shards hold.
    monkeypatch.setattr(collocations, "SHARD_BYTES", 1000)
    assert mined(spark, texts, min_count=30) == plain(texts, 30, 2000)


def test_false_positives_of_the_filter_leave(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "MAX_BITS", 1 << 6)
    assert mined(spark, texts, min_count=30) == plain(texts, 30, 2000)


def test_no_phrases(spark):
    assert mined(spark, []) == mined(spark, [(None, None), ("too few words", "en")]) == []


def test_odd_tables(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, odd_dir).collect())) == plain(rows, 100, 2000)
