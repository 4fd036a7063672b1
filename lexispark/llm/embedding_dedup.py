"""Near-duplicate embeddings: cosine similarity in tiles of quantised vectors.

Vectors of one group (a label) are split into tiles, and each pair of tiles is one task.
A task rounds its unit vectors to 8-bit integers and multiplies the tiles. The length of
what rounding took from a vector bounds how far a quantised product can be from the true
cosine: pairs surely below the threshold are dropped, pairs surely above it are linked,
and only the others are computed again in double precision. The result is exact.

Vectors that are null, zero or hold null or non-finite components link with nothing, nor
do rows without a group. Vectors of different lengths are never compared. Ids are
expected to be unique; rows repeating an id count as separate vectors of that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.components import Forest, connected_components
from lexispark.llm.storage import stored, table, usable_vector

MIN_COSINE = 0.98
TILE_ROWS = 4096
_ROWS_AT_ONCE = 256
# Room for rounding in the double-precision sums of the bounds themselves.
_SLACK = 1e-9


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as double-precision rows of length 1."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, and the length of each vector's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, min_cosine: float):
    """Yield positions (in x, in y) of all pairs of unit vectors with that cosine or more."""
    qx, sx, ex = quantise(x)
    qy, sy, ey = quantise(y)
    # Products of 8-bit values summed over up to 1040 components are exact in 32-bit floats.
    exact = np.float32 if x.shape[1] <= 1040 else np.float64
    qy_t = qy.astype(exact).T
    for start in range(0, len(x), _ROWS_AT_ONCE):
        part = slice(start, start + _ROWS_AT_ONCE)
        near = (qx[part].astype(exact) @ qy_t) * sx[part, None] * sy[None, :]
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|.
        error = ex[part, None] + (1 + ex[part, None]) * ey[None, :] + _SLACK
        linked = near - error >= min_cosine
        i, j = np.nonzero(~linked & (near + error >= min_cosine))
        for k in range(0, len(i), 65_536):
            a, b = i[k : k + 65_536], j[k : k + 65_536]
            linked[a, b] = np.einsum("nd,nd->n", x[start + a], y[b]) >= min_cosine
        if linked.any():
            a, b = np.nonzero(linked)
            yield a + start, b


def tile_links(
    vectors: DataFrame, id_col: str, vector_col: str, group_col: str, min_cosine: float, tile_rows: int
) -> DataFrame:
    """(a, b, n): n links of vector a found in one pair of tiles; b is a vector of a's group."""
    rows = vectors.where(usable_vector(vector_col) & F.col(group_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(group_col).alias("g"), F.size(vector_col).alias("d")
    )
    parts = rows.groupBy("g", "d").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    dealt = (
        rows.join(parts, ["g", "d"])
        .withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("their", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            "g", "d", F.least("own", "their").alias("tile_a"), F.greatest("own", "their").alias("tile_b"),
            (F.col("own") <= F.col("their")).alias("first"), "id", "v",
        )
    )

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        first, ids, unit = rows["first"].to_numpy(), rows["id"].to_numpy(), unit_rows(rows["v"])
        same = key[2].as_py() == key[3].as_py()
        a = np.flatnonzero(first)
        b = a if same else np.flatnonzero(~first)
        forest, n = Forest(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for i, j in close_pairs(unit[a], unit[b], min_cosine):
            i, j = a[i], b[j]
            if same:
                i, j = i[i != j], j[i != j]
            else:
                n += np.bincount(j, minlength=len(n))
            n += np.bincount(i, minlength=len(n))
            forest.link(i, j)
        found = np.flatnonzero(n)
        return pa.table({"a": ids[found], "b": ids[forest.root[found]], "n": n[found]})

    return dealt.groupBy("g", "d", "tile_a", "tile_b").applyInArrow(compare, "a long, b long, n long")


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    min_cosine: float = MIN_COSINE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """(id, n_links, component): each row's number of links and its component's smallest id."""
    found = stored(tile_links(vectors, id_col, vector_col, group_col, min_cosine, tile_rows), "vector-links")
    roots = connected_components(found, "a", "b").select(F.col("node").alias(id_col), "root")
    counts = found.groupBy(F.col("a").alias(id_col)).agg(F.sum("n").alias("n_links"))
    return (
        vectors.select(id_col)
        .join(counts, id_col, "left")
        .join(roots, id_col, "left")
        .select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", id_col).alias("component"))
    )


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``."""
    groups = near_duplicate_vectors(table(spark, base_dir, "embeddings"))
    return groups.withColumnRenamed("component", "component_id").withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )
