"""Byte-level BPE encoding and decoding with segment trees.

A text is split into pieces, and each piece's bytes are merged pair by pair, lowest rank
first and leftmost among equals. A segment tree over the piece's byte positions holds the
rank of the pair that starts at each living position, so the next merge stands at its
root and a merge updates only the positions it touches. Pieces of similar length share
their trees' arrays: one step merges the next pair of all of them at once.

The ranks are a parameter (a file of base64 tokens and ranks). Null and empty texts have
no tokens. Results are equal to those of other encoders of the same ranks and pattern.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.storage import table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before merging, as the vocabulary was made.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encodings kept by a worker, so that common words are merged once.
MAX_KEPT = 150_000
_NONE = np.int64(1) << 62
_SPLIT = regex.compile(PIECES)
# The same for texts of ASCII characters, where the standard library is faster.
_SPLIT_ASCII = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
_TEXTS_AT_ONCE = 512
# Trees merged at once: few enough to stay in a core's cache.
_TREE_CELLS = 1 << 16


def read_ranks(path: str) -> bytes:
    """The contents of a ranks file, small enough to travel with the tasks."""
    with open(path, "rb") as f:
        return f.read()


class BytePairs:
    """Encodes and decodes pieces of bytes by a ranks file's contents."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted(
            (self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank)
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        )
        self.pair_keys, self.pair_ranks = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.kept: dict[str, tuple[bytes, bytes]] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids, _NONE where they don't merge; -1 is no token."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of pieces of up to the same power of two of bytes."""
        m, depth = len(pieces), max(1, (max(map(len, pieces)) - 1).bit_length())
        n = 1 << depth
        width = 2 * n  # of a piece's part in every array; positions n and n + 1 stand for "no neighbour"
        sizes = np.array([len(p) for p in pieces])
        ids = np.full((m, width), -1, dtype=np.int64)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 1), n), m)
        before = np.tile(np.r_[n + 1, np.arange(width - 1)], m)
        # A node holds rank and position of its leftmost lowest pair as one number.
        tree = np.full((m, width), _NONE, dtype=np.int64)
        ranks = self._ranks_of(ids[:, :n], ids[:, 1 : n + 1])
        tree[:, n:] = np.where(ranks < _NONE, ranks << 32 | np.arange(n), _NONE)
        for level in range(depth - 1, -1, -1):
            k = 1 << level
            tree[:, k : 2 * k] = np.minimum(tree[:, 2 * k : 4 * k : 2], tree[:, 2 * k + 1 : 4 * k : 2])
        ids, tree = ids.ravel(), tree.ravel()
        base = np.arange(m) * width
        while True:
            best = tree[base + 1]
            more = best < _NONE
            if not more.all():
                base, best = base[more], best[more]
                if not len(base):
                    break
            at = best & 0xFFFFFFFF
            here = base + at
            gone = after[here]
            following, previous = after[base + gone], before[here]
            merged = best >> 32
            ids[here] = merged
            ids[base + gone] = -1
            after[here] = following
            before[base + following] = at
            # The pairs that start at the merged token and before it are new; one is gone.
            new = self._ranks_of(
                np.concatenate([merged, ids[base + previous]]), np.concatenate([ids[base + following], merged])
            )
            starts = np.concatenate([at, previous])
            new = np.where(new < _NONE, new << 32 | starts, _NONE)
            live = previous < n
            pair = np.concatenate([base, base[live], base])
            leaf = np.concatenate([at, previous[live], gone]) + n
            tree[pair + leaf] = np.concatenate([new[: len(base)], new[len(base) :][live], np.full(len(base), _NONE)])
            for _ in range(depth):
                leaf >>= 1
                child = pair + 2 * leaf
                tree[pair + leaf] = np.minimum(tree[child], tree[child + 1])
        left = ids.reshape(m, width)
        kept = left >= 0
        flat, ends = left[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, pieces: set[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each piece; a piece that is itself a token stays whole."""
        out = {p: [self.ranks[p]] for p in pieces if p in self.ranks}
        by_size: dict[int, list[bytes]] = {}
        for piece in pieces - out.keys():
            by_size.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for bits, alike in by_size.items():
            step = max(1, _TREE_CELLS >> bits + 1)
            for start in range(0, len(alike), step):
                part = alike[start : start + step]
                out.update(zip(part, self.merge(part)))
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def texts(self, texts: list[str]) -> list[list[tuple[bytes, bytes]]]:
        """Per text, its pieces in order as (ids joined by commas, decoded bytes)."""
        if len(self.kept) > MAX_KEPT:
            self.kept.clear()
        split = [(_SPLIT_ASCII if text.isascii() else _SPLIT).findall(text) for text in texts]
        new = {piece: piece.encode() for piece in set().union(*split) - self.kept.keys()}
        encoded = self.encode(set(new.values()))
        for piece, octets in new.items():
            ids = encoded[octets]
            self.kept[piece] = ",".join(map(str, ids)).encode(), self.decode(ids)
        return [list(map(self.kept.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def encoder(ranks_file: bytes) -> BytePairs:
    """One encoder per worker process and vocabulary."""
    return BytePairs(ranks_file)


def round_trip(text_col: Column, ranks_file: bytes) -> Column:
    """Struct of the token count and the digests of the ids and of the decoded bytes."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(column: pa.Array) -> pa.Array:
        pairs, counts, ids, decoded = encoder(ranks_file), [], [], []
        for start in range(0, len(column), _TEXTS_AT_ONCE):
            for parts in pairs.texts([t or "" for t in column[start : start + _TEXTS_AT_ONCE].to_pylist()]):
                joined = b",".join([ids for ids, _ in parts])
                counts.append(joined.count(b",") + bool(parts))
                ids.append(hashlib.sha256(joined).hexdigest())
                decoded.append(hashlib.sha256(b"".join([octets for _, octets in parts])).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return run(text_col)


def stored_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The ranks file of a folder, or of the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, token_ids) for every row of a documents table."""
    ranks_file = stored_ranks(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(ranks_file)
        for batch in batches:
            # Handed on in parts, as a batch of long texts holds many millions of tokens.
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                texts = pairs.texts([t or "" for t in part.column(1).to_pylist()])
                joined = [b",".join([ids for ids, _ in parts]) for parts in texts]
                counts = np.array([ids.count(b",") + bool(ids) for ids in joined], dtype=np.int64)
                flat = b",".join(filter(None, joined))
                ids = np.fromstring(flat, dtype=np.int32, sep=",") if flat else np.empty(0, dtype=np.int32)
                ends = pa.array(np.r_[0, counts.cumsum()], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.ListArray.from_arrays(ends, pa.array(ids))],
                    ["doc_id", "n_tokens", "token_ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_tokens long, token_ids array<int>")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents``."""
    docs = table(spark, base_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), stored_ranks()).alias("tokens")).select("doc_id", "tokens.*")
