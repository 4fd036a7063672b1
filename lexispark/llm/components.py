"""Connected components: inside one task with numpy, and over whole tables with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.storage import stored

# A node with very many links is dealt to this many tasks.
SALTS = 16


class Forest:
    """Groups of the elements 0..n-1 of one tile; a group's root is its smallest element."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(self.root, above := self.root[self.root]):
                self.root = above

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every element that is not a root, with its root: as connected as all links given."""
        joined = np.flatnonzero(self.root != np.arange(len(self.root)))
        return joined, self.root[joined]


def _with_lowest(pairs: DataFrame, lowest: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the node's ``lowest``, a popular node's rows salted."""
    salted = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return pairs.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int")).join(
        salted, ["node", "salt"]
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every linked node that is not itself the smallest of its component.

    Alternates two steps until nothing changes: every node tells its larger neighbours,
    then its smaller ones, of the smallest node it knows. The number of passes grows
    with the logarithm of the longest chain. Each pass is written to shared storage.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where("node != other")
        .distinct(),
        "links",
    )
    state = None
    while state != (state := _fingerprint(edges)):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        lowest = lowest.withColumn("lowest", F.least("node", "lowest"))
        up = (
            _with_lowest(both, lowest)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
            .distinct()
        )
        up = stored(up, "links")
        lowest = up.groupBy("node").agg(F.min("other").alias("lowest"))
        down = _with_lowest(up, lowest).select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        edges = stored(
            down.where("node != other").unionByName(lowest.withColumnRenamed("lowest", "other")).distinct(), "links"
        )
    return edges.withColumnRenamed("other", "root")


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and the sum of their hashes."""
    digest = F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
