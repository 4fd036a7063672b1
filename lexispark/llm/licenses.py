"""License notices in texts: exact phrases, and a set-similarity join with templates.

A template is met where a block of words holds most of its distinct words, in any order
and wording around them. A template of n words looks at the blocks of 2n words that start
at each word of the text, so it doesn't matter where in the text a notice stands.

Template words are ordered by how many texts hold them, rarest first, counted over the
whole corpus. A block that meets the threshold must hold one of a template's few rarest
words (prefix filter), so texts without them are not compared. The rarest word that text and
template share also bounds how many more they can share, since all of those come later in
both orders (positional filter). Nor are texts compared that have too few of a template's
words at all (length filter). These filters lose no match. In the other texts a running
count of distinct words covers all blocks in linear time.

Some words tell licenses apart: numbers, as versions, and the words that a template has
beyond a narrower one. A block must hold all of these, whatever its share.

Some templates hold all words of another and more, as CC BY-SA those of CC BY. The
narrower one is reported only where its words also stand together apart from the wider
notice.

Null and empty texts have no words and no labels. Repeated rows are scanned each.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.storage import table

# Phrases that name a license wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# How notices of the GNU licenses go on after the name of the license and its version.
GNU_TERMS = """under the terms of the GNU {} as published by the Free Software Foundation,
    either version {} of the License, or (at your option) any later version"""

# Usual wording of notices, by license; several where there are several.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "agpl-3.0": GNU_TERMS.format("Affero General Public License", "3"),
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met""",
    "cc-by-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "cc-by-nd-4.0": ("Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    "cc-by-sa-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "gpl-2.0": GNU_TERMS.format("General Public License", "2"),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        GNU_TERMS.format("General Public License", "3"),
    ),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    "lgpl-2.1": GNU_TERMS.format("Lesser General Public License", "2.1"),
    "lgpl-3.0": GNU_TERMS.format("Lesser General Public License", "3"),
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files, to deal in the software without restriction""",
    "mpl-2.0": "This source code form is subject to the terms of the Mozilla Public License, v. 2.0",
}
MIN_CONTAINED = 0.9

_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def wordings(templates: dict[str, str | tuple[str, ...]]) -> list[tuple[str, list[bytes]]]:
    """(label, words) of every wording."""
    texts = [(label, t) for label, given in templates.items() for t in ([given] if isinstance(given, str) else given)]
    return [(label, words_of(text.encode())) for label, text in texts]


@dataclass(frozen=True)
class Template:
    label: str
    size: int  # words of the notice, repeats included: half a block
    words: frozenset[int]  # distinct words, as places in the corpus-wide order
    needed: int  # how many of them a block must hold
    telling: frozenset[int]  # those that it must hold in any case


class TemplateJoin:
    """Templates indexed by their rarest words."""

    def __init__(
        self, templates: dict[str, str | tuple[str, ...]], texts_with: dict[bytes, int], min_contained: float = MIN_CONTAINED
    ):
        notices = wordings(templates)
        vocabulary = {w for _, words in notices for w in words}
        ordered = sorted(vocabulary, key=lambda w: (texts_with.get(w, 0), w))
        self.place = {word: i for i, word in enumerate(ordered)}
        numbers = {i for i, word in enumerate(ordered) if word.isdigit()}
        sets = [frozenset(self.place[w] for w in words) for _, words in notices]
        every = []
        # By rare word: the template, and how many of its words are more common.
        self.by_rare_word: dict[int, list[tuple[Template, int]]] = {}
        for (label, words), places in zip(notices, sets):
            needed = math.ceil(min_contained * len(places) - 1e-9)
            telling = places & numbers
            for narrower in sets:
                if narrower < places:
                    telling |= places - narrower
            template = Template(label, len(words), places, needed, telling)
            every.append(template)
            for i, place in enumerate(sorted(places)[: len(places) - needed + 1]):
                self.by_rare_word.setdefault(place, []).append((template, len(places) - i - 1))
        self.wider = {t: [other for other in every if t.words < other.words] for t in every}

    def candidates(self, held: list[int]) -> list[Template]:
        """Templates that a text may meet, from the places of its template words in order."""
        seen, found = set(), []
        for i, place in enumerate(held):
            for template, after in self.by_rare_word.get(place, ()):
                if template not in seen:
                    seen.add(template)
                    if 1 + min(after, len(held) - i - 1) >= template.needed:
                        found.append(template)
        return found

    def matches(self, words: list[bytes]) -> dict[tuple[str, int], float]:
        """(label, first word of the block) of every block that meets a template, with its share."""
        candidates = self.candidates(sorted({self.place[w] for w in self.place.keys() & set(words)}))
        if not candidates:
            return {}
        known = [(i, self.place[w]) for i, w in enumerate(words) if w in self.place]
        found = {}
        for template in candidates:
            if blocks := _blocks(template, [(i, p) for i, p in known if p in template.words]):
                found[template] = blocks
        for template in list(found):
            if wider := [(t, sorted(found[t])) for t in self.wider[template] if t in found]:
                found[template] = self._apart(template, wider, known)
        shares: dict[tuple[str, int], float] = {}
        for t, blocks in found.items():
            for start, n in blocks.items():
                shares[t.label, start] = max(n / len(t.words), shares.get((t.label, start), 0.0))
        return shares

    def _apart(self, template: Template, wider: list[tuple[Template, list[int]]], known: list[tuple[int, int]]) -> dict[int, int]:
        """The template's blocks that don't rest on the words of wider notices.

        Each word that only a wider notice has claims the nearest copy of every word of the
        template. Between two such words, a notice of its own may share claimed words with
        one of them ("under CC BY 4.0 and CC BY-SA 4.0"), but not consist of them, nor be
        pieced together from the notices on both sides.
        """
        extra = sorted({
            i for other, starts in wider for i, p in known
            if p in other.words - template.words and bisect_right(starts, i) > bisect_right(starts, i - 2 * other.size)
        })
        own = [(i, p) for i, p in known if p in template.words]
        copies: dict[int, list[int]] = {}
        for i, p in own:
            copies.setdefault(p, []).append(i)
        claims: dict[int, set[int]] = {}
        for x in extra:
            for at in copies.values():
                k = bisect_left(at, x)
                claims.setdefault(min(at[max(0, k - 1) : k + 1], key=lambda i: abs(i - x)), set()).add(x)
        blocks: dict[int, int] = {}
        for before, after in zip([-1, *extra], [*extra, math.inf]):
            stretch = own[bisect_left(own, (before + 1, -1)) : bisect_left(own, (after, -1))]
            for x in (before, after):
                usable = [(i, p) for i, p in stretch if claims.get(i, set()) <= {x}]
                free = [i for i, _ in usable if i not in claims]
                for start, n in _blocks(template, usable).items():
                    start = max(start, before + 1)
                    if bisect_left(free, start) < bisect_left(free, start + 2 * template.size):
                        blocks[start] = max(n, blocks.get(start, 0))
        return blocks


def _blocks(template: Template, places: list[tuple[int, int]]) -> dict[int, int]:
    """First word and distinct template words of every block that holds enough of them.

    ``places`` are the positions of template words, in order. A word counts for the blocks
    that start up to 2n - 1 words before it, but after its last copy.
    """
    if len(places) < template.needed:
        return {}
    changes: Counter[int] = Counter()
    telling: Counter[int] = Counter()
    last: dict[int, int] = {}
    for i, place in places:
        first = max(0, i - 2 * template.size + 1, last.get(place, -1) + 1)
        for counts in (changes, telling) if place in template.telling else (changes,):
            counts[first] += 1
            counts[i + 1] -= 1
        last[place] = i
    blocks, held, told, ends = {}, 0, 0, sorted(changes)
    for start, end in zip(ends, ends[1:]):
        held += changes[start]
        told += telling[start]
        if held >= template.needed and told == len(template.telling):
            blocks.update(dict.fromkeys(range(start, end), held))
    return blocks


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand consecutively."""
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        pattern = b" " + phrase.encode() + b" "
        word, counted, at = 0, 0, joined.find(pattern)
        while at >= 0:
            word += joined.count(b" ", counted, at)
            places.append((word, label))
            counted, at = at, joined.find(pattern, at + 1)
    return sorted(places)


def texts_with_template_words(docs: DataFrame, text_col: str, templates: dict[str, str | tuple[str, ...]]) -> dict[bytes, int]:
    """How many texts of the whole table hold each template word: one row per word."""
    vocabulary = {w for _, words in wordings(templates) for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
    rows = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def scan(
    docs: DataFrame,
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
):
    """Column of what each whole text holds: words, phrase places, labels and a score.

    ``score`` is the largest share of a template that a block holds, 1 with a phrase.
    """
    join = TemplateJoin(templates, texts_with_template_words(docs, text_col, templates))
    fields = {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    }

    def scan_text(text: bytes) -> tuple:
        words = words_of(text)
        places = phrase_places(words, phrases)
        matches = join.matches(words)
        base = {label for _, label in places}
        labels = base | {label for label, _ in matches}
        first, last = (places[0][0], places[-1][0]) if places else (None, None)
        score = 1.0 if places else max(matches.values(), default=0.0)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def run(column: pa.Array) -> pa.Array:
        rows = [scan_text(t or b"") for t in column.cast(pa.binary()).to_pylist()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(fields.values())]
        return pa.StructArray.from_arrays(columns, list(fields))

    return run(F.col(text_col))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases, labels and score for every row of ``documents``."""
    docs = table(spark, base_dir, "documents")
    return docs.select("doc_id", scan(docs).alias("found")).select("doc_id", "found.*")
