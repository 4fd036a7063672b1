"""Phrases whose words stand together more often than chance, by partitioned mining.

A phrase that a language's texts hold ``min_count`` times must reach its proportional share
of that in at least one of any shards the texts are dealt to. So each shard is mined
completely at that lower support, phrase length by phrase length, as longer frequent
phrases consist of shorter ones. What the shards found is united: a phrase's local counts,
and at most the support minus one from every shard that didn't report it, bound its total,
and phrases that can't reach ``min_count`` are left out. A second pass counts all others
exactly over all texts.

Between the passes phrases are hashes. The second pass gets a bit array of bounded size
with a bit set for every candidate's hash; a phrase that falls on a set bit by chance is
counted too, and leaves by its exact count. A language may have any number of shards; where
it has more than ``min_count``, the local support is 1 and the first pass reports every
phrase it reads, so raise ``min_count`` with the size of the corpus.

Null texts are empty, a null language is ``und``, and repeated rows count each. Frequent
phrases are few next to the text, and all steps on them are joins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.llm.storage import stored, table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# Text mined at once, and the tasks that share a language as long as each has some.
SHARD_BYTES = 24 << 20
SPREAD, LEAST_BYTES = 16, 256 << 10
# Bits of the candidate filter: this many a candidate, up to a bound.
BITS_EACH, MAX_BITS = 32, 1 << 28
FILTER_PARTS = 8
UNKNOWN_LANGUAGE = "und"

_BREAK = b"\xff"  # no byte of UTF-8
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_TEXT_AT_ONCE = 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Texts of one language as an array of word numbers, with 0 between their pieces."""

    def __init__(self, language: str, texts: Iterator[bytes]):
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[_BREAK]
        parts, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > _TEXT_AT_ONCE:
                parts.append(self._numbered(waiting, numbers))
                waiting, size = [], 0
        parts.append(self._numbered(waiting, numbers))
        self.ids = np.concatenate([*parts, np.zeros(1, np.int32)])
        self.words = list(numbers)
        seed = xxhash.xxh64_intdigest(language)
        self.hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words], dtype=np.uint64)

    @staticmethod
    def _numbered(texts: list[bytes], numbers: defaultdict) -> np.ndarray:
        words = _BREAK.join([*texts, b""]).translate(_FOLDED).replace(_BREAK, b" \xff ").split()
        return np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))

    def phrases(self, keep: Callable[[np.ndarray, np.ndarray], np.ndarray], max_words: int = MAX_WORDS):
        """Yield (length, first places, counts, hashes) of the phrases of 1 to ``max_words``
        words that ``keep`` chooses by count and hash, among those whose parts were chosen."""
        places, keys = np.flatnonzero(self.ids), self.ids[self.ids > 0]
        for length in range(1, max_words + 1):
            _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            first = places[first]
            hashes = np.full(len(first), length, dtype=np.uint64)
            for i in range(length):
                hashes = (hashes ^ self.hashes[self.ids[first + i]]) * _SPREAD
                hashes ^= hashes >> np.uint64(29)
            kept = keep(counts, hashes)
            if not kept.any():
                return
            yield length, first[kept], counts[kept], hashes[kept]
            # A longer phrase is known by the kept phrases that start at its first two words.
            codes = np.full(len(self.ids), -1, dtype=np.int32)
            codes[places] = np.where(kept, kept.cumsum() - 1, -1).astype(np.int32)[inverse]
            del inverse, keys
            places = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
            keys = codes[places] * np.int64(kept.sum()) + codes[places + 1]

    def text(self, first: int, length: int) -> bytes:
        return b" ".join([self.words[i] for i in self.ids[first : first + length].tolist()])


def dealt_texts(texts: DataFrame) -> DataFrame:
    """(lang, shard, bytes, text): texts dealt evenly to shards of their language, of which
    ``bytes`` is the size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    sizes = stored(texts.groupBy("lang").agg(F.sum(size).alias("bytes")), "language-sizes")
    shards = F.greatest(
        F.ceil(F.col("bytes") / SHARD_BYTES), F.least(F.lit(SPREAD), F.ceil(F.col("bytes") / LEAST_BYTES)), F.lit(1)
    )
    dealt = texts.withColumn("row", F.monotonically_increasing_id()).join(sizes.withColumn("shards", shards), "lang")
    return dealt.select("lang", F.pmod(F.xxhash64("row"), "shards").alias("shard"), "bytes", "text")


def shard_phrases(dealt: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """(lang, phrase, above): hashes of each shard's locally frequent phrases, and by how much
    their counts exceed what unreported phrases can have there. That limit itself is the
    row without a phrase."""

    def mine(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        texts = (text.as_py() or b"" for text in rows["text"])
        own = sum(len(text.as_py() or b"") for text in rows["text"])
        support = max(1, -(-min_count * own // max(1, rows["bytes"][0].as_py())))
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for _, _, counts, hashes in Words(key[0].as_py(), texts).phrases(lambda counts, _: counts >= support, max_words):
            found.append((hashes, counts - support + 1))
        hashes, above = map(np.concatenate, zip(*found))
        phrase = pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(hashes.view(np.int64))])
        return pa.table({"lang": [key[0].as_py()] * len(phrase), "phrase": phrase, "above": np.r_[support - 1, above]})

    return dealt.groupBy("lang", "shard").applyInArrow(mine, "lang string, phrase long, above long")


def candidate_bits(found: DataFrame, min_count: int) -> np.ndarray:
    """A bit array, packed, with the bits of all phrases set that may reach ``min_count``."""
    limits = stored(found.where("phrase is null").groupBy("lang").agg(F.sum("above").alias("unseen")), "unseen-phrases")
    sums = found.where("phrase is not null").groupBy("lang", "phrase").agg(F.sum("above").alias("above"))
    candidates = stored(sums.join(limits, "lang").where(F.col("above") + F.col("unseen") >= min_count).select("phrase"), "candidates")
    size = min(MAX_BITS, 1 << max(10, (BITS_EACH * candidates.count()).bit_length()))
    part = size // FILTER_PARTS
    bit = F.col("phrase").bitwiseAND(size - 1)

    def pack(rows: pa.Table) -> pa.Table:
        flags = np.zeros(part, dtype=bool)
        flags[rows["bit"].to_numpy() % part] = True
        return pa.table({"part": [rows["bit"][0].as_py() // part], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    parts = candidates.select(bit.alias("bit")).distinct().groupBy(F.floor(F.col("bit") / part)).applyInArrow(pack, "part long, bits binary")
    bits = np.zeros((FILTER_PARTS, part // 8), dtype=np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def exact_counts(dealt: DataFrame, bits: np.ndarray, min_count: int, max_words: int) -> DataFrame:
    """(lang, phrase, words, f): all phrases that occur ``min_count`` times or more, and as
    the phrase of 0 words every language's number of words."""

    def chosen(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(bits) - 1)
        return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        words = Words(key[0].as_py(), (text.as_py() or b"" for text in rows["text"]))
        found = [(b"", 0, np.count_nonzero(words.ids))]
        for length, first, counts, _ in words.phrases(chosen, max_words):
            found += [(words.text(at, length), length, n) for at, n in zip(first.tolist(), counts.tolist())]
        phrases, lengths, counts = zip(*found)
        columns = [pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())]
        return pa.table([[key[0].as_py()] * len(found), *columns], ["lang", "phrase", "words", "n"])

    counted = dealt.groupBy("lang", "shard").applyInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f")).where((F.col("f") >= min_count) | (F.col("words") == 0))


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases.

    A phrase that occurs a times among n words, cut into parts that occur l and r times,
    scores floor(1000 * a * n / (l * r)) at its weakest cut. Phrases are left out that
    occur nowhere but inside a longer frequent phrase.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    dealt = dealt_texts(texts)
    bits = candidate_bits(stored(shard_phrases(dealt, min_count, max_words), "local-phrases"), min_count)
    counts = stored(exact_counts(dealt, bits, min_count, max_words), "phrase-counts")
    totals = stored(counts.where("words = 0").select("lang", F.col("f").alias("n")), "language-words")
    phrases = counts.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("w"), F.col("f").alias("a"))
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    # Whatever holds a phrase as often as it occurs does so through a phrase one word longer.
    inside = (
        phrases.where(F.size("w") > 2)
        .select("lang", "a", F.explode(F.array(part(F.lit(1), F.size("w") - 1), part(F.lit(2), F.size("w") - 1))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    free = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")
    known = counts.where("words > 0")
    cuts = (
        free.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("cut"))
        .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                part(F.col("cut") + 1, F.size("w") - F.col("cut")).alias("right"))
        .join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    # Decimal whole numbers of up to 38 digits.
    score = F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("weakest")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        cuts.groupBy("lang", "phrase", "a")
        .agg(weakest)
        .select("lang", "phrase", "a", "weakest.*")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    return collocations(table(spark, base_dir, "documents"))
