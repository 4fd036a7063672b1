"""Approximate nearest neighbours by cosine: a forest of sorted hash strings.

Rows are dealt evenly into shards of bounded size. Each shard holds a forest: per tree,
the rows' long hash strings (one bit per random hyperplane) in sorted order. A query
descends every tree to the rows that share its longest prefix, then ascends all trees
together, one bit at a time, until the matching ranges hold enough rows. Those rows are
scored exactly, and the best of all shards are merged. No query scores fewer than
``LEAST_SCORED`` different rows of a shard that has them, so copies of the query don't hide
other neighbours, and small tables are searched completely.

A query looks at the same share of every shard at any size of the table, so recall does
not change with growth. Rows with equal vectors share all hashes and are found together.
How far to ascend (``reach``) is set for vectors without any cluster structure, where a
neighbour at cosine 0.4 must be told from rows at 0; for clustered vectors a tenth of it
is enough.

Vectors that are null, zero or hold null or non-finite components take no part. Queries
are compared with vectors of their own length. Rows repeating an id count once, with
their best score. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.llm.embedding_dedup import unit_rows
from lexispark.llm.storage import table, usable_vector

NEIGHBOURS = 5
TREES = 32
BITS = 32
REACH = 0.75
LEAST_SCORED = 128
SHARD_ROWS = 4096
QUERY_ROWS = 4096
SEED = 7


class HashForest:
    """Sorted arrays of hash strings over the rows of one shard."""

    def __init__(self, unit: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        self.trees, self.bits = trees, bits
        self.planes = np.random.default_rng(seed).standard_normal((unit.shape[1], trees * bits))
        keys = self.hashes(unit)
        self.order = np.argsort(keys, axis=0, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=0)

    def hashes(self, unit: np.ndarray) -> np.ndarray:
        """One hash string per row and tree, as an integer whose first bit is the highest."""
        out = np.empty((len(unit), self.trees), dtype=np.int64)
        value = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        for start in range(0, len(unit), 1024):
            signs = (unit[start : start + 1024] @ self.planes > 0).reshape(-1, self.trees, self.bits)
            out[start : start + 1024] = signs @ value
        return out

    def candidates(self, unit: np.ndarray, wanted: float, least: int = LEAST_SCORED):
        """Yield, per query, the rows in reach: all trees' matches of the longest prefix
        at which they hold ``wanted`` rows, counting a row once per tree, and ``least``
        different ones."""
        keys = self.hashes(unit)
        starts = np.zeros((self.bits + 1, *keys.shape), dtype=np.int64)
        ends = np.full((self.bits + 1, *keys.shape), len(self.keys), dtype=np.int64)
        chosen = np.zeros(len(keys), dtype=np.int64)
        for length in range(1, self.bits + 1):
            rest = self.bits - length
            low = keys >> rest << rest
            for t in range(self.trees):
                starts[length, :, t] = np.searchsorted(self.keys[:, t], low[:, t])
                ends[length, :, t] = np.searchsorted(self.keys[:, t], low[:, t] + (1 << rest))
            enough = (ends[length] - starts[length]).sum(axis=1) >= wanted
            chosen[enough] = length
            if not enough.any():
                break
        for q, length in enumerate(chosen):
            found = np.zeros(len(self.keys), dtype=bool)
            while True:
                for t in range(self.trees):
                    found[self.order[starts[length, q, t] : ends[length, q, t], t]] = True
                if not length or np.count_nonzero(found) >= least:
                    break
                length -= 1
            yield np.flatnonzero(found)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to the earlier position."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def nearest(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    reach: float = REACH,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """(query_id, rank, id, score): the k nearest rows found for every row that is a query."""
    rows = vectors.where(usable_vector(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("d"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    )
    sizes = rows.groupBy("d").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"), F.ceil(F.count_if("query") / query_rows).alias("blocks")
    )
    rows = rows.join(sizes, "d")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    indexed = (
        rows.where("blocks > 0").withColumn("shard", F.pmod(F.xxhash64("id"), "shards")).withColumn("block", each("blocks"))
    )
    asked = (
        rows.where("query").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("shard", each("shards"))
    )
    columns = ["d", "shard", "block", "id", "v"]
    dealt = indexed.select(*columns, F.lit(False).alias("asks")).unionByName(
        asked.select(*columns, F.lit(True).alias("asks"))
    )

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        asks, ids, unit = rows["asks"].to_numpy(), rows["id"].to_numpy(), unit_rows(rows["v"])
        row_ids, query_ids, row_units, query_units = ids[~asks], ids[asks], unit[~asks], unit[asks]
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(row_ids) and len(query_ids):
            found = HashForest(row_units).candidates(query_units, reach * len(row_ids), max(LEAST_SCORED, k + 1))
            for query, unit, near in zip(query_ids, query_units, found):
                near = near[row_ids[near] != query]
                scores = np.einsum("nd,d->n", row_units[near], unit)
                best = _best(scores, k)
                out.append((np.full(len(best), query), row_ids[near[best]], scores[best]))
        query, near, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query, "id": near, "score": score})

    found = dealt.groupBy("d", "shard", "block").applyInArrow(search, "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 50."""
    return nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
