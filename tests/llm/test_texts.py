"""Fingerprints, scores, license labels and tokens of whole texts."""

import base64
import hashlib
import os
import re

import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from lexispark.llm import byte_bpe, licenses, quality, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


def documents(spark, texts: list):
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", 0) for i, t in enumerate(texts)], DOCS)


# --- fingerprints


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_version():
    for text in ["", " \t", "One", "a b", "A b C", "a b c d é É ſ", "x y z " * 30_000, "w\x0bv\x0cu\x85t s"]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text), text[:20]


def test_groups_equal_brute_force(spark):
    base = "the quick brown fox jumps over the lazy dog near the old mill by the river bank at dawn " * 6
    texts = [None, "", " ", base, base, base + "again", base.replace("dawn", "dusk", 1), "other words here now", "x"]
    texts += [f"{base} {i}" for i in range(60)]
    prints = [plain_fingerprint(t or "") for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    for i in range(len(texts)):
        reached, new = set(), {i}
        while new:
            reached |= new
            new = {j for j, p in enumerate(prints) if any((p ^ prints[k]).bit_count() <= 3 for k in new)} - reached
        assert (got[i].fp % 2**64, got[i].component) == (prints[i], min(reached))


def test_split_tiles_lose_no_link(spark):
    prints = [0, 1, 3, 7, 15, 2**63, 2**40 - 1, 2**40 - 2] + [1 << b for b in range(20, 60)]
    frame = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fp long")
    for rows in (3, 10_000):
        links = simhash.fingerprint_links(frame, tile_rows=rows)
        roots = simhash.connected_components(links, "a", "b").collect()
        # 0 and all its neighbours form one group, whose smallest signed value is 2**63's.
        assert {r.node for r in roots if r.root == -(2**63)} == set(prints) - {2**63, 2**40 - 1, 2**40 - 2}


def test_distinct_documents_keeps_one_of_each_group(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", None, "", "f g h i j"])
    docs = docs.unionByName(docs.where("doc_id = 4"))
    kept = simhash.distinct_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4] and kept.columns == docs.columns


# --- toxicity


@pytest.mark.parametrize(
    "text, pattern",
    [
        ("You are an idiot.", ("insult", True, "")),
        ("What trash", ("insult", False, "")),
        ("You are not an idiot!", ("insult", True, "negated")),
        ("The paper said he was a moron.", ("insult", True, "reported")),
        ("I will kill you", ("threat", True, "")),
        ("She said no; you are a LOSER", ("insult", True, "")),
        ("You aren't stupid", ("insult", True, "negated")),
    ],
)
def test_clause_patterns(text, pattern):
    """Made-up sentences, one for each path through the grammar."""
    assert toxicity.Grammar().text_patterns(text) == 1 << 2 * toxicity.PATTERNS.index(pattern)


def test_clean_and_empty_texts_match_nothing():
    for text in ["", "  ", "A kind word.", "The idiotic plan", "." * 10_000]:
        assert toxicity.Grammar().text_patterns(text) == 0


def test_held_out_toxicity(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, mid_dir).join(labels, "doc_id").where("held_out")
    toxic, flagged = F.col("toxic") == 1, F.col("predicted") == 1
    found, missed, wrong = scored.agg(F.count_if(toxic & flagged), F.count_if(toxic & ~flagged), F.count_if(~toxic & flagged)).first()
    # This table has too few labelled texts to learn slurs that the grammar doesn't list.
    assert found / (found + missed) >= 0.6 and found / (found + wrong) >= 0.95


def labelled(spark) -> tuple:
    """Invented slurs with changing endings, and the insults that the grammar lists."""
    toxic = [f"zorkle{'abcdefg'[i % 7]} stood by mill {i}" for i in range(20)] + [f"you pathetic idiot by the mill on day {i}" for i in range(20)]
    texts = toxic + [f"they stood by the mill on day {i}" for i in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, toxic string, patterns int")
    labels = spark.createDataFrame([(i, int(i < len(toxic)), 7) for i in range(len(texts) - 1)] + [(-1, None, 7)], "doc_id long, toxic int, text int")
    return docs, labels


def test_stems_are_learned_from_unlisted_words(spark):
    docs, labels = labelled(spark)
    grammar, weights = toxicity.learn(docs, labels)
    assert grammar.stems == frozenset({"zorkle"})
    clean = ["He took the path to the mill.", "The path is long. The path is narrow.", "This idiom is old. That idiom is new.", "The zorkian plan"]
    frame = spark.createDataFrame([(t,) for t in [*clean, "A zorklest thing", "You are pathetic"]], "text string")
    scores = [r[0] for r in frame.select(toxicity.score(toxicity.patterns("text", grammar), weights)).collect()]
    assert max(scores[:4]) < 0.1 and min(scores[4:]) > toxicity.MIN_SCORE
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(40, 442))


# --- quality


def test_held_out_quality(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = quality.document_quality(spark, mid_dir).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95


def test_copies_of_a_text_are_sampled_apart(spark):
    same = spark.range(4000).select(F.col("id").alias("doc_id"), F.array(F.lit(0.5)).alias("stats"), F.lit(1).alias("quality"))
    assert 800 < quality.fitting_rows(same, "doc_id", 1000).count() < 1200
    assert quality.fitting_rows(same, "doc_id", 4000).count() == 4000


def test_isotonic_pools_what_is_out_of_order():
    x, y = quality.isotonic([1.0, 2.0, 3.0, 4.0], [0.0, 0.8, 0.4, 1.0], [1, 1, 3, 1])
    assert x.tolist() == [1, 2, 3, 4] and y.round(9).tolist() == [0, 0.5, 0.5, 1]


def test_classifiers_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(spark, [None, "", "fine", "x " * 50_000])
    for frame in (docs, docs.limit(0)):
        assert quality.good_documents(frame, labels).count() == frame.count()
        assert toxicity.without_toxic(frame, labels).count() == frame.count()


# --- licenses


def test_repeated_notices_are_all_found():
    words = licenses.words_of(b"mit license Licensed under CC BY-NC 4.0 " * 50)
    assert licenses.phrase_places(words, licenses.PHRASES) == [(9 * i, "mit") for i in range(50)]
    found = licenses.TemplateJoin(licenses.TEMPLATES, {}).matches(words)
    # The plain CC BY notice lies in the narrower one and isn't reported beside it.
    assert {label for label, _ in found} == {"cc-by-nc-4.0"}
    assert {start for _, start in found} >= set(range(0, 420, 7))


def test_license_places_and_labels(spark):
    notice = "Permission is hereby granted free of charge to any person getting a copy of this software and associated documentation files to deal in the software without restriction"
    texts = [None, "MIT License, mit-license", "the GNU General Public\nLicense", "é " * 100 + notice, "Licensed under CC BY-NC 4.0.", "mit licenses"]
    docs = documents(spark, texts)
    got = [tuple(r[:-1]) for r in docs.select(licenses.scan(docs).alias("f")).select("f.*").collect()]
    assert got[0] == (0, 0, None, None, "", "")
    assert got[1] == (4, 2, 0, 2, "mit", "mit")
    assert got[2] == (5, 1, 2, 2, "gpl", "gpl")
    assert got[3][1:] == (0, None, None, "", "mit-notice")
    assert got[4] == (7, 0, None, None, "", "cc-by-nc-4.0")
    assert got[5][1] == 0


@pytest.mark.parametrize("before", range(20))
@pytest.mark.parametrize(
    "notice, labels",
    [
        ("Licensed under a Creative Commons CC BY 4.0", {"cc-by-4.0"}),
        ("Licensed to you under the terms of the Apache License, Version 2.0", {"apache-2.0"}),
    ],
)
def test_notices_are_found_wherever_they_stand(before, notice, labels):
    words = licenses.words_of(b"x " * before + notice.encode() + b" y" * 30)
    assert {label for label, _ in licenses.TemplateJoin(licenses.TEMPLATES, {}).matches(words)} == labels


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Code licensed under CC BY 4.0. Images licensed under CC BY-SA 4.0.", {"cc-by-4.0", "cc-by-sa-4.0"}),
        ("Images licensed under CC BY-SA 4.0. Code licensed under CC BY 4.0.", {"cc-by-4.0", "cc-by-sa-4.0"}),
        ("Licensed under CC BY 4.0 and CC BY-SA 4.0", {"cc-by-4.0", "cc-by-sa-4.0"}),
        ("Licensed under CC BY-NC 4.0. " * 2 + "Licensed under CC BY 4.0. " + "Licensed under CC BY-NC 4.0. ", {"cc-by-4.0", "cc-by-nc-4.0"}),
        ("Photo by A, licensed under CC BY-NC 4.0. " * 5, {"cc-by-nc-4.0"}),
        ("Licensed under CC BY-NC 4.0 or licensed under CC BY-SA 4.0", {"cc-by-nc-4.0", "cc-by-sa-4.0"}),
    ],
)
def test_narrower_notices_beside_wider_ones(text, labels):
    found = licenses.TemplateJoin(licenses.TEMPLATES, {}).matches(licenses.words_of(text.encode()))
    assert {label for label, _ in found} == labels


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""


@pytest.mark.parametrize(
    "text, labels",
    [
        (GNU_HEADER.format("General Public License", "3"), {"gpl-3.0"}),
        (GNU_HEADER.format("General Public License", "2"), {"gpl-2.0"}),
        (GNU_HEADER.format("General Public License", "4"), set()),
        (GNU_HEADER.format("Lesser General Public License", "2.1"), {"lgpl-2.1"}),
        (GNU_HEADER.format("Lesser General Public License", "3"), {"lgpl-3.0"}),
        (GNU_HEADER.format("Affero General Public License", "3"), {"agpl-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2", set()),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by-4.0"}),
        ("Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.", {"cc-by-sa-4.0"}),
        ("Licensed under the Creative Commons Attribution 3.0 International License.", set()),
        (
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            {"isc"},
        ),
    ],
)
def test_usual_notices_and_their_versions(text, labels):
    text = "a b 1 2 3 " + "x " * 200 + text + " y" * 50
    found = licenses.TemplateJoin(licenses.TEMPLATES, {}).matches(licenses.words_of(text.encode()))
    assert {label for label, _ in found} == labels


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("a b 7 8 the of".split()), max_size=40))
def test_telling_words_are_never_missing(words):
    """The number, and the word that the second template has beyond the first."""
    templates = {"narrow": ("a the of 7", "b the of 8"), "wide": "a the of 7 b"}
    join = licenses.TemplateJoin(templates, {b"the": 9, b"of": 8}, 0.6)
    words = [w.encode() for w in words]
    found = join.matches(words)
    for start in range(len(words)):
        block = set(words[start : start + 10])
        assert (("wide", start) in found) == ({b"7", b"b"} <= block and len(block & {b"a", b"the", b"of"}) >= 1)
    for label, start in found:
        assert label == "wide" or {b"7", b"8"} & set(words[start : start + 8])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("a b c d e f g x y the of".split()), max_size=60))
def test_template_filters_lose_no_block(words):
    templates = {"one": "a b c d e the", "two": "f g a of x"}
    join = licenses.TemplateJoin(templates, {b"the": 9, b"of": 8, b"a": 3}, 0.6)
    words = [w.encode() for w in words]
    want = {}
    for label, text in templates.items():
        template = set(licenses.words_of(text.encode()))
        size = len(text.split())
        for start in range(len(words)):
            share = len(template & set(words[start : start + 2 * size])) / len(template)
            if share >= 0.6:
                want[label, start] = share
    assert join.matches(words) == want


# --- tokens


@pytest.fixture(scope="module")
def reference():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return byte_bpe.BytePairs(byte_bpe.read_ranks(path)), tiktoken.Encoding("t", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t\r\x1c\x85'sdt.!?0aeé½ß漢🙂"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_tokens_equal_reference_encoder(reference, text):
    pairs, encoding = reference
    pieces = pairs.texts([text])[0]
    ids = [int(i) for p, _ in pieces for i in p.split(b",")]
    assert ids == encoding.encode_ordinary(text)
    assert b"".join(octets for _, octets in pieces) == text.encode()


def test_long_and_empty_texts(spark, reference):
    texts = [None, "", "a" * 3000, " " * 5000, "word " * 20_000, "é=" * 700]
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    docs = documents(spark, texts)
    ids = [r.token_ids for r in byte_bpe.encoded_documents(docs).collect()]
    assert ids == [reference[1].encode_ordinary(t or "") for t in texts]
    rows = docs.select(byte_bpe.round_trip(F.col("text"), ranks).alias("t")).select("t.*").collect()
    assert [r.n_tokens for r in rows] == [len(i) for i in ids]
    assert [r.decoded_sha256 for r in rows] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_pipeline_ends_in_the_tokens_of_every_row(spark, reference):
    texts = [None, "", "a b c", "é= 漢🙂\n", "word " * 700]
    docs = documents(spark, texts)
    for frame, want in ((docs, texts), (docs.where("doc_id < 2"), texts[:2]), (docs.limit(0), [])):
        rows = sorted(corpus_pipeline.tokenise(spark, frame, "").collect())
        assert [reference[0].decode(r.token_ids).decode() for r in rows] == [t or "" for t in want]
        assert [r.n_tokens for r in rows] == [len(r.token_ids) for r in rows]
