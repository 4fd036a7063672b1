"""Repeated lines against a plain version."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lexispark.llm.line_dedup import PerfectHash, dedup_lines, document_lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, id string, dropped int, high string"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows: list[tuple], min_characters: int = 10, min_documents: int = 2) -> list[tuple]:
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        repeated = lambda k: len(k) >= min_characters and len(holders[k]) >= min_documents and min(holders[k]) != doc
        kept = [line for line in lines if doc is None or not repeated(key(line))]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def check(spark, rows: list[tuple], min_documents: int = 2, **sizes):
    docs = spark.createDataFrame([(doc, text, "x", 1, "y") for doc, text in rows], SCHEMA)
    got = dedup_lines(docs, min_documents=min_documents, **sizes).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows, min_documents=min_documents)


@given(st.sets(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 2**64 - 1)), min_size=1, max_size=300))
@settings(max_examples=50, deadline=None)
def test_every_key_has_a_place_of_its_own(keys):
    high, low = np.array(sorted(keys), dtype=np.uint64).T
    index = PerfectHash.build(high, low)
    assert sorted(index.places(high, low).tolist()) == list(range(len(keys)))
    others = index.places(low + np.uint64(1), high)
    assert ((others >= -1) & (others < len(keys))).all()


def test_lines_equal_plain_version(spark):
    common, rare = "All Rights Reserved", "  Ein längerer Satz ÄÖ \r"
    rows = [(i, f"{common}\nown line number {i // 2}\nshort\n\n{rare if i % 5 == 0 else 'x'}\n{common.upper()} ") for i in range(60, 0, -1)]
    rows += [(100, None), (101, ""), (102, "\n"), (None, common), (103, "0123456é9"), (104, "0123456é9"), (105, "0123456é90"), (106, "0123456é90")]
    rows += [(107, "a line within one text\n" * 3), (3, "a second part of row three\n" + common), (108, "word " * 100_000), (109, "word " * 100_000)]
    check(spark, rows)
    # Many shards, and each shard's lines dealt to many tasks.
    check(spark, rows, shard_keys=5, task_probes=7)
    check(spark, rows, min_documents=3)


def test_nothing_repeated(spark):
    check(spark, [(1, "a line of its own"), (2, "another line of its own")])
    check(spark, [])


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {r[0]: r[1:3] for r in plain([tuple(r) for r in docs])}
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in document_lines(spark, odd_dir).collect()} == want
