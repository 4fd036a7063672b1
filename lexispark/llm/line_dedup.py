"""Repeated lines: found through sharded minimal perfect hashes of line hashes.

A line's key is the line without white space around it, in lower case; lines with keys of
some length that several documents hold are dropped everywhere but in the document with
the smallest id. Texts are hashed where they are read: a line is a 128-bit hash from then
on. The hashes that several documents hold are dealt to shards of bounded size, and each
shard is indexed by a minimal perfect hash, which gives every one of its n keys its own
place from 0 to n-1 in a few bits a key. Arrays hold, at that place, a fingerprint that
tells the key from others, the number of documents with the line, and the smallest id.

Documents then probe the arrays: their line hashes stream past the shard's index, many
tasks holding a copy of it where a shard has popular lines. Only the hashes of lines to
drop come back, at most a document's own, and texts are cut where they are read again.

Null and empty texts are one empty line. Rows without an id keep all lines and count for
none. Rows with the same id are parts of one document. Equal hashes of different lines are
the only source of error, with a chance of 2**-128 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.storage import stored, table

MIN_CHARACTERS = 10
MIN_DOCUMENTS = 2
SHARD_KEYS = 1 << 18
# Line hashes that one task compares with a shard, about.
TASK_PROBES = 1 << 20

_SPACE = b" \t\n\x0b\x0c\r"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Odd multipliers that spread a key's bits anew on every level of a perfect hash.
_SPREAD, _LEVEL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def line_hashes(text: bytes, min_characters: int) -> list[bytes | None]:
    """The 16-byte hash of every line's key; None for lines with shorter keys."""
    digest = xxhash.xxh3_128_digest
    keys = [line.strip(_SPACE) for line in text.translate(_LOWER).split(b"\n")]
    return [
        digest(key) if len(key) >= min_characters and (key.isascii() or len(key.decode()) >= min_characters) else None
        for key in keys
    ]


@dataclass(frozen=True)
class PerfectHash:
    """Places 0 to n-1 for n distinct keys, each a pair of 64-bit numbers.

    Keys that fall on a bit of their own on the first level are placed there; the others
    go on to the next, smaller one. A key's place is the number of bits set before its own.
    """

    sizes: np.ndarray  # bits of each level, whole 64-bit words
    words: np.ndarray
    before: np.ndarray  # bits set before each word

    @staticmethod
    def _bits(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ (low + np.uint64(level)) * _LEVEL) * _SPREAD
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        sizes, flags = [], []
        while len(high):
            size = -(-2 * len(high) // 64) * 64
            bits = cls._bits(high, low, len(sizes), size)
            alone = np.bincount(bits, minlength=size) == 1
            sizes.append(size)
            flags.append(alone)
            left = ~alone[bits]
            high, low = high[left], low[left]
        words = np.packbits(np.concatenate([*flags, np.zeros(64, bool)]), bitorder="little").view("<u8")
        return cls(np.array(sizes, dtype=np.int64), words, np.r_[0, np.bitwise_count(words).cumsum(dtype=np.int64)[:-1]])

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's place; any place or -1 for keys that the hash was not built on."""
        places, left, start = np.full(len(high), -1), np.arange(len(high)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bits = start + self._bits(high[left], low[left], level, size)
            word, bit = self.words[bits >> 6], (bits & 63).astype(np.uint64)
            found = word >> bit & np.uint64(1) == 1
            rank = self.before[bits >> 6] + np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            places[left[found]] = rank[found]
            left, start = left[~found], start + size
        return places


def index_shards(repeated: DataFrame) -> DataFrame:
    """One row a shard of (high, low, documents, keeper): its perfect hash and its arrays."""

    def build(rows: pa.Table) -> pa.Table:
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        index = PerfectHash.build(high, low)
        order = np.argsort(index.places(high, low))
        arrays = {
            "sizes": index.sizes, "words": index.words, "before": index.before, "fingerprints": low[order],
            "documents": rows["documents"].to_numpy()[order], "keepers": rows["keeper"].to_numpy()[order],
        }
        columns = {"shard": [rows["shard"][0].as_py()], "probes": [int(arrays["documents"].sum())]}
        return pa.table(columns | {name: [array.tobytes()] for name, array in arrays.items()})

    return repeated.groupBy("shard").applyInArrow(
        build,
        "shard long, probes long, sizes binary, words binary, before binary, "
        "fingerprints binary, documents binary, keepers binary",
    )


def lines_to_drop(lines: DataFrame, min_documents: int, shard_keys: int, task_probes: int) -> DataFrame:
    """(id, high, low) of lines that ``min_documents`` or more documents hold, for all of
    them but the one with the smallest id. ``lines`` has each document's distinct hashes."""
    repeated = lines.groupBy("high", "low").agg(F.count("*").alias("documents"), F.min("id").alias("keeper"))
    repeated = stored(repeated.where("documents > 1"), "repeated-lines")
    shards = max(1, -(-repeated.count() // shard_keys))
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    index = stored(index_shards(repeated.select("*", shard)), "line-index")
    # Lines outside the index are spread evenly; those inside count in their own shard.
    others = lines.count() // shards
    parts = F.ceil((F.col("probes") + others) / task_probes)
    index = index.withColumn("parts", parts)
    arrays = F.struct("sizes", "words", "before", "fingerprints", "documents", "keepers")
    none = F.lit(0).cast("long")
    carried = index.select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        none.alias("id"), none.alias("high"), none.alias("low"),
        arrays.alias("arrays"),
    )
    # One small number a shard, so the table of parts is sent to all tasks.
    probes = (
        lines.withColumn("shard", shard)
        .join(F.broadcast(index.select("shard", "parts")), "shard")
        .select("shard", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "high", "low",
                F.lit(None).cast(carried.schema["arrays"].dataType).alias("arrays"))
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, kept = None, {}
        for batch in batches:
            # Rows are sorted: a shard's arrays come right before the lines that probe it.
            carrying = np.flatnonzero(batch["arrays"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            starts = sorted({0, *carrying})
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                if start in carrying:
                    kept = {name: np.frombuffer(a, "<i8") for name, a in batch["arrays"][start].as_py().items()}
                    index = PerfectHash(kept["sizes"], kept["words"].view("<u8"), kept["before"])
                    start += 1
                if start >= end:
                    continue
                rows = batch.slice(start, end - start)
                ids, high, low = (rows[c].to_numpy(zero_copy_only=False) for c in ("id", "high", "low"))
                places = index.places(high.view(np.uint64), low.view(np.uint64))
                drop = (
                    (places >= 0)
                    & (kept["fingerprints"][places] == low)
                    & (kept["documents"][places] >= min_documents)
                    & (kept["keepers"][places] != ids)
                )
                yield rows.select(["id", "high", "low"]).filter(pa.array(drop))

    return (
        carried.unionByName(probes)
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", F.col("arrays").isNull())
        .select("id", "high", "low", "arrays")
        .mapInArrow(probe, "id long, high long, low long")
    )


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    shard_keys: int = SHARD_KEYS,
    task_probes: int = TASK_PROBES,
) -> DataFrame:
    """(id, n_lines, n_dropped, text): every text without the lines it repeats from others."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{*line_hashes(text or b"", min_characters)} - {None} for text in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), list(map(len, found)))
            pairs = np.frombuffer(b"".join(h for each in found for h in each), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (ids, pairs[:, 0], pairs[:, 1])], ["id", "high", "low"])

    lines = texts.where("id is not null").mapInArrow(hashes, "id long, high long, low long")
    drops = lines_to_drop(stored(lines, "line-hashes"), min_documents, shard_keys, task_probes)
    dropped = drops.groupBy("id").agg(F.collect_set(F.struct("high", "low")).alias("dropped"))

    @F.arrow_udf("n_lines long, n_dropped long, text string")
    def cut(text: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(text.to_pylist(), dropped):
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop.is_valid:
                gone = np.column_stack([drop.values.field(i).to_numpy() for i in (0, 1)]).astype("<i8").tobytes()
                gone = {gone[i : i + 16] for i in range(0, len(gone), 16)}
                kept = [line for line, h in zip(lines, line_hashes(text, min_characters)) if h not in gone]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept)))
        n_lines, n_dropped, kept = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_lines", "n_dropped", "text"])

    # Spark knows the stored table's size, and sends it to all tasks only if it is small.
    joined = texts.join(stored(dropped, "dropped-lines"), "id", "left")
    return joined.select(F.col("id").alias(id_col), cut("text", "dropped").alias("kept")).select(
        id_col, "kept.n_lines", "kept.n_dropped", F.col("kept.text").alias(text_col)
    )


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) for every row of ``documents``."""
    kept = dedup_lines(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
