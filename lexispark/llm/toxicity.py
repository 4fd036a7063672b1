"""Toxic texts by a weighted finite-state grammar over clauses.

Small transducers read a clause word by word and are composed into one machine:

* *lexicon* turns words into symbols: insult, threat, target, negation, report, and slur
  for forms of unknown words that labelled texts show to be toxic (words with a learned stem,
  so that inflected and compound forms count);
* *negation* marks insults and threats that follow a negation within three words;
* *reported speech* marks those that follow a verb of saying;
* *clause* remembers whom the clause addresses and the strongest thing it says.

What the machine returns for a clause is a pattern such as "insult, aimed at someone" or
"threat, reported". A word alone scores nothing: its clause does, by the weight of the
pattern, which is another one where several clauses of a text repeat it. Weights start
from stated priors and are corrected by the labelled texts in which each pattern occurs.
A text's score combines the weights of all patterns in it.

Null and empty texts match nothing and score the share of toxic texts among labelled ones
without a match. Without labels the priors hold. Repeated rows are scored each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.storage import stored, table

# The words of the grammar, by the symbol they stand for.
WORDS = {
    "insult": """idiot idiots moron morons loser losers clown clowns scum trash garbage stupid dumb worthless
        pathetic disgusting imbecile fool fools coward cowards filth vermin parasite degenerate retard bastard
        bitch asshole crap idiota estúpido estúpida imbécil basura idiote crétin ordure dummkopf abschaum trottel""",
    "threat": "kill hurt destroy murder shoot stab strangle beat crush burn hunt matar tuer töten",
    "target": """you your yours youre u he him his she her they them their these those people everyone
        tú usted ustedes vous toi tu du dich ihr euch sie""",
    "negation": "not no never neither nor isnt arent wasnt dont doesnt didnt cannot cant wont without nunca jamais nicht kein",
    "report": """said says say called calls call claimed claims wrote writes quoted quotes told tells reported reports
        alleged accused according dijo dit sagte""",
}

# How likely a text is toxic that holds such a clause, before any labelled text is seen,
# if it is aimed at nobody and if it is aimed at someone.
PRIORS = {"insult": (0.6, 0.9), "threat": (0.1, 0.8), "slur": (0.3, 0.3)}
HEDGES = {"": 1.0, "negated": 0.3, "reported": 0.4}  # factors on the above
PRIOR_TEXTS = 5.0
PRIOR_UNMATCHED = 0.01
MIN_SCORE = 0.3

# Slurs that the grammar doesn't list are learned as stems of these lengths. The shortest
# stem is toxic if its labelled texts are so often toxic that this is many standard
# deviations from chance, and if enough of them are. It grows by all letters that its words
# share in most of these texts, so that "lowei" doesn't stand for "lower". Listed words are
# no evidence: "pathetic" says nothing about "path".
STEM_LETTERS = range(4, 9)
MIN_DEVIATIONS = 6.0
MIN_TOXIC_SHARE = 0.3
MIN_SHARED = 0.9
# Stems and weights are learned from about this many labelled texts at most, chosen by their ids.
MAX_LEARNED = 50_000

Symbol = tuple[str, str]  # kind of word, hedge
Pattern = tuple[str, bool, str]  # kind, aimed at someone, hedge
PATTERNS: list[Pattern] = [(kind, aimed, hedge) for kind in PRIORS for aimed in (False, True) for hedge in HEDGES]
_OTHER: Symbol = ("other", "")
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_CLAUSE_ENDS = re.compile(r"[.!?;:\n\r]+")


def prior(pattern: Pattern) -> float:
    kind, aimed, hedge = pattern
    return PRIORS[kind][aimed] * HEDGES[hedge]


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters, digits and non-ASCII characters, apostrophes left out."""
    return text.lower().replace("'", "").replace("’", "").encode().translate(_LETTERS).decode().split()


def negation(state: int, symbol: Symbol) -> tuple[int, Symbol]:
    """States 0-3: words left in which an insult or threat counts as negated."""
    kind, hedge = symbol
    if kind == "negation":
        return 3, symbol
    return max(0, state - 1), (kind, "negated" if state and kind in PRIORS else hedge)


def reported_speech(state: bool, symbol: Symbol) -> tuple[bool, Symbol]:
    """After a verb of saying, the rest of the clause is someone else's speech."""
    kind, hedge = symbol
    return state or kind == "report", (kind, hedge or ("reported" if state and kind in PRIORS else ""))


def clause(state: tuple, symbol: Symbol) -> tuple[tuple, tuple | None]:
    """State: whether someone is addressed, and the strongest insult or threat so far."""
    aimed, strongest = state
    kind, hedge = symbol
    if kind in PRIORS:
        strongest = max(filter(None, (strongest, symbol)), key=lambda s: prior((s[0], True, s[1])))
    aimed = aimed or kind == "target"
    return (aimed, strongest), strongest and (strongest[0], aimed, strongest[1])


def compose(*machines):
    """One transducer that feeds each machine's output to the next."""

    def step(states: tuple, symbol):
        after = []
        for machine, state in zip(machines, states):
            state, symbol = machine(state, symbol)
            after.append(state)
        return tuple(after), symbol

    return step


START = (0, False, (False, None))
# The composed machine has a few hundred transitions; each is worked out once.
step = cache(compose(negation, reported_speech, clause))


LISTED: dict[str, Symbol] = {word: (kind, "") for kind, words in WORDS.items() for word in words.split()}


def stems_of(word: str) -> set[str]:
    """The word's beginnings that may be learned as stems; none if the grammar lists it."""
    return set() if word in LISTED else {word[:n] for n in STEM_LETTERS if len(word) >= n}


class Grammar:
    """The composed machine over the listed words and the learned stems."""

    triggers = frozenset(word for word, (kind, _) in LISTED.items() if kind in PRIORS)

    def __init__(self, stems: frozenset[str] = frozenset()):
        self.stems = stems
        self.heads = frozenset(stem[: STEM_LETTERS[0]] for stem in stems)

    def symbol(self, word: str) -> Symbol:
        if word[: STEM_LETTERS[0]] in self.heads and not self.stems.isdisjoint(stems_of(word)):
            return ("slur", "")
        return LISTED.get(word, _OTHER)

    def clause_pattern(self, words: list[str]) -> Pattern | None:
        state, pattern = START, None
        for word in words:
            state, pattern = step(state, self.symbol(word))
        return pattern

    def text_patterns(self, text: str) -> int:
        """The patterns among a text's clauses: two bits each in the order of PATTERNS,
        the first where one clause has it, the second where several do."""
        words = words_of(text)
        if self.triggers.isdisjoint(words) and self.heads.isdisjoint({w[: STEM_LETTERS[0]] for w in words}):
            return 0
        counts = Counter(self.clause_pattern(words_of(part)) for part in _CLAUSE_ENDS.split(text))
        return sum((2 if counts[p] > 1 else 1) << 2 * i for i, p in enumerate(PATTERNS) if counts[p])


def learn_stems(texts: DataFrame, text_col: str, toxic_col: str) -> frozenset[str]:
    """Stems of the unlisted words that mark toxic texts, from a bounded set of labelled ones.

    The copies of one toxic text lend weight to all its words. So stems are chosen one by
    one, the strongest first, and texts that a chosen one explains count no more.
    """
    labelled = texts.where(F.col(toxic_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                stems = {"", *chain.from_iterable(map(stems_of, set(words_of(text or ""))))}
                texts.update(stems)
                if label:
                    toxic.update(stems)
        columns = [list(texts), list(texts.values()), [toxic[s] for s in texts]]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["stem", "n", "toxic"])

    kinds = pa.string(), pa.int64(), pa.int64()
    counts = stored(
        labelled.mapInArrow(count, "stem string, n long, toxic long")
        .groupBy("stem")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")),
        "word-stems",
    )
    everything = counts.where("stem = ''").first()
    if everything is None or everything["toxic"] in (0, everything["n"]):
        return frozenset()
    usual = everything["toxic"] / everything["n"]
    expected, n, toxic = F.col("n") * usual, F.col("n"), F.col("toxic")
    marked = counts.where(
        (F.col("stem") != "")
        & (toxic - expected >= MIN_DEVIATIONS * F.sqrt(expected * (1 - usual)))
        & (toxic >= MIN_TOXIC_SHARE * n)
    )
    candidates = frozenset(r["stem"] for r in marked.select("stem").collect())

    @F.arrow_udf("array<string>")
    def held(texts: pa.Array) -> pa.Array:
        found = [sorted(candidates.intersection(chain.from_iterable(map(stems_of, set(words_of(t or "")))))) for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    # One row per set of candidates, so no more than the texts learned from.
    sets = labelled.select(held("text").alias("held"), "toxic").where(F.size("held") > 0).groupBy("held", "toxic").count()
    return _strongest([(r["held"], r["toxic"], r["count"]) for r in sets.collect()], usual)


def _strongest(texts: list[tuple[list[str], int, int]], usual: float) -> frozenset[str]:
    """Choose stems from (stems held, toxic, number of such texts)."""
    chosen = set()
    while texts:
        n, toxic = Counter(), Counter()
        for held, label, count in texts:
            for stem in held:
                n[stem] += count
                toxic[stem] += count * label
        deviations = {s: (toxic[s] - n[s] * usual) / math.sqrt(n[s] * usual * (1 - usual)) for s in n}
        strong = [s for s in n if len(s) == STEM_LETTERS[0] and deviations[s] >= MIN_DEVIATIONS and toxic[s] >= MIN_TOXIC_SHARE * n[s]]
        if not strong:
            break
        best = min(strong, key=lambda s: (-deviations[s], s))
        chosen.add(max((s for s in n if s.startswith(best) and toxic[s] >= MIN_SHARED * toxic[best]), key=len))
        texts = [t for t in texts if best not in t[0]]
    return frozenset(chosen)


def patterns(text_col: str, grammar: Grammar) -> Column:
    """Column of ``Grammar.text_patterns`` of a text column."""

    @F.arrow_udf("long")
    def run(text: pa.Array) -> pa.Array:
        return pa.array([grammar.text_patterns(t or "") for t in text.to_pylist()], pa.int64())

    return run(text_col)


def fit_weights(found: DataFrame, pattern_col: str, toxic_col: str) -> list[float]:
    """Weight of each bit of ``patterns`` and, last, of no pattern, from labelled rows.

    One aggregation over all rows; a few dozen numbers reach the driver.
    """
    bits, toxic = F.col(pattern_col), F.col(toxic_col)
    has = [bits.bitwiseAND(1 << i) != 0 for i in range(2 * len(PATTERNS))] + [bits == 0]
    counts = found.where(toxic.isNotNull()).agg(*map(F.count_if, has), *[F.count_if(h & (toxic == 1)) for h in has])
    row = counts.first()
    priors = [prior(p) for p in PATTERNS for _ in "12"] + [PRIOR_UNMATCHED]
    return [(hits + PRIOR_TEXTS * p) / (n + PRIOR_TEXTS) for p, n, hits in zip(priors, row, row[len(has) :])]


def score(pattern_col: Column, weights: list[float]) -> Column:
    """Chance that at least one of the text's patterns is toxic, each by its own weight."""
    clean = F.lit(1.0 - weights[-1])
    for i, weight in enumerate(weights[:-1]):
        clean = clean * F.when(pattern_col.bitwiseAND(1 << i) != 0, 1.0 - weight).otherwise(1.0)
    return F.lit(1.0) - clean


def learning_row(id_col: str = "doc_id") -> Column:
    """Three quarters of the ids; the others' labels are kept for measuring."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2


def learn(docs: DataFrame, labels: DataFrame) -> tuple[Grammar, list[float]]:
    """The grammar and its patterns' weights, from the labels' learning rows."""
    toxic = labels.where(learning_row() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = int(1_000_000 * MAX_LEARNED / max(1, toxic.count()))
    sample = toxic.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # At most about MAX_LEARNED ids, so texts are looked up where they are read.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts")
    grammar = Grammar(learn_stems(texts, "text", "toxic"))
    return grammar, fit_weights(texts.select(patterns("text", grammar).alias("patterns"), "toxic"), "patterns", "toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``."""
    docs = table(spark, base_dir, "documents")
    grammar, weights = learn(docs, table(spark, base_dir, "labels"))
    found = docs.select("doc_id", patterns("text", grammar).alias("patterns"))
    scored = found.select("doc_id", (~learning_row()).alias("held_out"), score(F.col("patterns"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of a documents table that score below MIN_SCORE."""
    grammar, weights = learn(docs, labels)
    return docs.where(score(patterns("text", grammar), weights) < MIN_SCORE)
