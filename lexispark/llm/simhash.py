"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A text's fingerprint has a bit set where over half of its word shingles' hashes do.
Fingerprints that differ in few bits are linked, and linked texts form groups.

Equal fingerprints are first reduced to one. The distinct ones are laid out in tiles by
how many bits are set in each half of the fingerprint; two fingerprints within ``radius``
bits of each other cannot differ by more than ``radius`` in these counts, so only tiles
that near are compared, by exclusive-or and bit count. A large tile is split by a hash,
so no task holds more than two tiles however many texts look alike. A task reports how
its fingerprints hang together, not every pair.

Null and empty texts have the fingerprint 0, which is linked like any other. Repeated
rows are copies of each other and keep their rows in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.llm.components import Forest, connected_components
from lexispark.llm.storage import stored, table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
TILE_ROWS = 65_536
_HASHES_AT_ONCE = 65_536
_COMPARED_AT_ONCE = 1 << 18


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of the text's shingles, repeats included."""
    parts = text.lower().split()
    if not parts:
        return 0
    columns = [parts[i : len(parts) - words + 1 + i] for i in range(words)] if len(parts) >= words else [[p] for p in parts]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*columns))], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        octets = hashes[start : start + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of every whole text, as a signed 64-bit number."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    schema = T.StructType([T.StructField("id", source.schema["id"].dataType), T.StructField("fp", T.LongType())])
    return source.mapInArrow(run, schema)


def _near(fp_a: np.ndarray, fp_b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in both arrays whose fingerprints differ in at most ``radius`` bits."""
    step = max(1, _COMPARED_AT_ONCE // max(1, len(fp_b)))
    for start in range(0, len(fp_a), step):
        close = np.bitwise_count(fp_a[start : start + step, None] ^ fp_b[None, :]) <= radius
        if close.any():
            a, b = np.nonzero(close)
            yield a + start, b


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(a, b): links that connect the distinct values of ``fp`` as all near pairs would."""
    low, high = F.lit(0xFFFFFFFF), F.shiftrightunsigned("fp", 32)
    prints = prints.select(
        "fp", F.bit_count(F.col("fp").bitwiseAND(low)).alias("x"), F.bit_count(high).alias("y")
    )
    # At most 33 x 33 rows, whatever the number of fingerprints.
    cells = prints.groupBy("x", "y").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tile = lambda x, y, part: (x * 33 + y) * F.lit(1 << 32) + part
    steps = [(i, j) for i in range(-radius, radius + 1) for j in range(-radius, radius + 1) if abs(i) + abs(j) <= radius]
    near = F.explode(F.array(*[F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y")) for i, j in steps]))
    own = cells.withColumnRenamed("parts", "own_parts")
    dealt = (
        prints.join(F.broadcast(own), ["x", "y"])
        .select("fp", tile(F.col("x"), F.col("y"), F.pmod(F.xxhash64("fp"), "own_parts")).alias("own"), near.alias("n"))
        .select("fp", "own", F.col("n.x").alias("x"), F.col("n.y").alias("y"))
        .join(F.broadcast(cells), ["x", "y"])
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("their", tile(F.col("x"), F.col("y"), F.col("part")))
        .select(
            F.least("own", "their").alias("tile_a"),
            F.greatest("own", "their").alias("tile_b"),
            (F.col("own") <= F.col("their")).alias("first"),
            "fp",
        )
    )

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        first = rows["first"].to_numpy()
        fps = rows["fp"].to_numpy()
        order = np.argsort(fps)
        first, fps = first[order], fps[order]
        a = np.flatnonzero(first)
        b = a if key[0].as_py() == key[1].as_py() else np.flatnonzero(~first)
        forest = Forest(len(fps))
        bits = fps.view(np.uint64)
        for i, j in _near(bits[a], bits[b], radius):
            forest.link(a[i], b[j])
        node, root = forest.links()
        return pa.table({"a": fps[node], "b": fps[root]})

    return dealt.groupBy("tile_a", "tile_b").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """(id, fp, component): every row's fingerprint and the smallest id in its group.

    ``component`` is the smallest id reachable over links of at most ``radius`` bits.
    """
    ids = stored(with_fingerprints(docs, id_col, text_col, words), "fingerprints")
    prints = stored(ids.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, radius), "a", "b")
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    groups = stored(grouped.join(least, "root").select("fp", "component"), "fingerprint-groups")
    return ids.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component")


def document_fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``."""
    groups = near_duplicate_groups(table(spark, base_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each group of a documents table: the one with the smallest doc_id.

    Ids are expected to be unique. Should the table repeat one, its copies become one row.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component").alias("component"))
    # Most documents stay, so the join looks for the few that don't.
    changed = stored(
        rows.where("n > 1 or component != doc_id").select("doc_id", (F.col("component") == F.col("doc_id")).alias("repeated")),
        "dropped-documents",
    )
    once = docs.join(changed, "doc_id", "left_anti")
    if changed.where("repeated").isEmpty():
        return once
    copies = docs.join(changed.where("repeated"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(copies)
