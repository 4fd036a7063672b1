"""Nearest neighbours and near-duplicate vectors against brute force."""

import numpy as np
import pytest

from lexispark.llm.components import connected_components
from lexispark.llm.embedding_dedup import close_pairs, embedding_components, near_duplicate_vectors
from lexispark.llm.nearest import nearest, nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, d int, id string"
ODD = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3]


def clustered(n: int, dims: int = 8, seed: int = 3) -> np.ndarray:
    """Vectors around a few centres, near enough that some are near-duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, dims))
    return (centres[rng.integers(0, 6, n)] + 0.15 * rng.standard_normal((n, dims))).astype(np.float32)


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, [float(x) for x in v], i % 2, 0, "x") for i, v in enumerate(clustered(300))]
    rows += [(300 + i, rows[7][1], 1, 0, "x") for i in range(40)]  # copies of one vector
    rows += [(1000 + i, v, 1, 0, "x") for i, v in enumerate(ODD)] + [(2000, rows[0][1], None, 0, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def cosines(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000 or r.vec_id == 2000]
    v = np.array([r.embedding for r in rows], dtype=np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return rows, v @ v.T


def test_nearest_with_full_reach_is_exact(vectors):
    got = nearest(vectors, vectors["vec_id"] % 50 == 0, reach=1e9, shard_rows=64, query_rows=3).collect()
    rows, cosine = cosines(vectors)
    ids = [r.vec_id for r in rows]
    for i, query in enumerate(ids):
        if query % 50 == 0:
            found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
            want = sorted((-round(c, 12), v) for c, v in zip(cosine[i], ids) if v != query)[:5]
            assert [(-round(r.score, 12), r.vec_id) for r in found] == want


@pytest.mark.parametrize("n", [1, 2, 6, 40, 100])
def test_small_tables_are_searched_completely(spark, n):
    """Half of the rows are copies of the first one."""
    rows = clustered(n)
    rows[: n // 2] = rows[0]
    vectors = spark.createDataFrame([(i, [float(x) for x in v], 1, 0, "x") for i, v in enumerate(rows)], SCHEMA)
    got = nearest(vectors, vectors["vec_id"] % 3 == 0).collect()
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    for query in range(0, n, 3):
        want = sorted((-round(float(unit[i] @ unit[query]), 10), i) for i in range(n) if i != query)[:5]
        assert sorted((-round(r.score, 10), r.vec_id) for r in got if r.query_id == query) == want


def test_recall_of_default_reach(spark, mid_dir):
    vectors = spark.read.parquet(f"{mid_dir}/embeddings.parquet")
    near = {(r.query_id, r.vec_id) for r in nearest_embeddings(spark, mid_dir).collect()}
    exact = nearest(vectors, vectors["vec_id"] % 50 == 0, reach=1e9).collect()
    assert len(near) == len(exact)
    assert np.mean([(r.query_id, r.vec_id) in near for r in exact]) >= 0.9


@pytest.mark.parametrize("threshold", [0.9, 0.98])
def test_quantised_products_find_exactly_the_close_pairs(threshold):
    unit = clustered(700).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    got = {(int(i), int(j)) for a, b in close_pairs(unit, unit[:300], threshold) for i, j in zip(a, b)}
    assert got == set(zip(*map(lambda x: x.tolist(), np.nonzero(unit @ unit[:300].T >= threshold))))


def test_vector_groups_equal_brute_force(vectors):
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors, tile_rows=50).collect()}
    rows, cosine = cosines(vectors)
    links = {
        r.vec_id: {s.vec_id for j, s in enumerate(rows) if r is not s and r.label == s.label and r.label is not None and cosine[i, j] >= 0.98}
        for i, r in enumerate(rows)
    }
    assert len(got) == vectors.count()
    for vec_id, row in got.items():
        reached, new = set(), {vec_id}
        while new:
            reached |= new
            new = set().union(*(links.get(v, set()) for v in new)) - reached
        assert (row.n_links, row.component) == (len(links.get(vec_id, ())), min(reached)), vec_id


def test_components_of_chains_hubs_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 300)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + hub, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 300)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_empty_and_odd_tables(spark, odd_dir):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest(empty, empty["vec_id"] == 0).count() == 0
    assert near_duplicate_vectors(empty).count() == 0
    nearest_embeddings(spark, odd_dir).collect()
    assert {r.vec_id for r in embedding_components(spark, odd_dir).collect()} == {
        r.vec_id for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    }
