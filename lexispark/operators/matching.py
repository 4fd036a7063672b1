"""Matching tokens against word lists and counting the matches per label.

Word lists are small next to a corpus, so every matching step is an equi-join on the
case-folded match key with the word lists on the build side. The word lists are
broadcast when their estimated size is within the limit of ``sizing``; beyond it the
corpus side is pre-aggregated per key (for counts) or shuffled with adaptive skew
handling (for per-token rows) so a hot key never lands whole in one task.

Two match rules exist. Under **all-match** each pair of a token occurrence and a
matching entry adds 1 to the entry's label: duplicate entries and words in several
lists all count. Under **first-match** a token counts once, for the matching label of
lowest priority; a token matching nothing (a miss) adds 0 to the lexicon's fallback
label, so the fallback shows a 0 row exactly when it has no hit but something missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.text import match_key
from lexispark.operators.sizing import fits_broadcast, max_broadcast_bytes
from lexispark.sources.tables import Lexicon, entry_bytes

RULES = ("all", "first")

# Tasks that share a popular key of a stream whose word lists are too large to broadcast.
STREAM_SALTS = 16

HIT_TYPE = T.StructType(
    [
        T.StructField("match_rule", T.StringType()),
        T.StructField("lexicon", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("w", T.LongType()),
    ]
)
HITS_TYPE = T.ArrayType(HIT_TYPE)


def _check_rules(rules: Sequence[str]) -> tuple[str, ...]:
    rules = tuple(rules)
    bad = [r for r in rules if r not in RULES]
    if bad or not rules:
        raise ValueError(f"match rules must be among {RULES}, got {rules}")
    return rules


def keyed_entries(lexicon: Lexicon) -> DataFrame:
    """Lexicon entries with their match key; null terms never match and are dropped."""
    return lexicon.entries.where(F.col("term").isNotNull()).withColumn("key", match_key("term"))


def lexicon_fits_broadcast(lexicon: Lexicon) -> bool:
    """Whether the word lists are small enough to be broadcast to every task.

    Uses the size estimate made when the lists were loaded, or measures the entries."""
    if lexicon.estimated_bytes is not None:
        return lexicon.estimated_bytes <= max_broadcast_bytes(lexicon.entries)
    return fits_broadcast(lexicon.entries, entry_bytes("term"))


def _hit(rule: str, lexicon: Column, label: Column, priority: Column, w: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("match_rule"),
        lexicon.cast("string").alias("lexicon"),
        label.cast("string").alias("label"),
        priority.cast("int").alias("priority"),
        w.cast("long").alias("w"),
    )


def miss_hits(lexicon: Lexicon, rules: Sequence[str]) -> Column:
    """What a token that matches no entry at all contributes: under first-match a 0 for
    the fallback label of every lexicon; under all-match nothing."""
    if "first" not in rules:
        return F.array().cast(HITS_TYPE)
    return F.array(
        *[
            _hit("first", F.lit(name), F.lit(fallback), F.lit(None), F.lit(0))
            for name, fallback in lexicon.fallbacks
        ]
    ).cast(HITS_TYPE)


def first_match_winners(lexicon: Lexicon) -> DataFrame:
    """(lexicon, key, label, priority, entries): the label each key wins under
    first-match, and how many entries of the lexicon match the key."""
    return (
        keyed_entries(lexicon)
        .groupBy("lexicon", "key")
        .agg(
            F.min_by("label", "priority").alias("label"),
            F.min("priority").alias("priority"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def _in_lexicon(name: str):
    def predicate(entry: Column) -> Column:
        return entry["lexicon"] == F.lit(name)

    return predicate


def build_dictionary(lexicon: Lexicon, rules: Sequence[str] = RULES) -> DataFrame:
    """One row per match key of any list: ``key`` and ``hits``, the array of what a token
    with that key contributes, per rule and lexicon (label and weight ``w``).

    Under all-match a key carries one element of weight 1 per matching entry, so an
    entry listed twice counts twice. Under first-match it carries one element per
    lexicon: the matching label of lowest priority with weight 1, or the lexicon's
    fallback with weight 0 where no entry of that lexicon matches. The entries are
    grouped by key once; the rest is array arithmetic on that small table.
    """
    rules = _check_rules(rules)
    entries = keyed_entries(lexicon)
    if lexicon_fits_broadcast(lexicon):
        # Lists small enough to broadcast are grouped in one task, without a shuffle.
        entries = entries.coalesce(1)
    grouped = (
        entries.groupBy("key")
        .agg(F.collect_list(F.struct("priority", "label", "lexicon")).alias("entries"))
    )
    parts = []
    if "all" in rules:
        parts.append(
            F.transform(
                "entries", lambda e: _hit("all", e["lexicon"], e["label"], e["priority"], F.lit(1))
            )
        )
    if "first" in rules:
        per_lexicon = []
        for name, fallback in lexicon.fallbacks:
            # Structs compare field by field, so the minimum is the entry of lowest priority.
            best = F.array_min(F.filter("entries", _in_lexicon(name)))
            per_lexicon.append(
                _hit(
                    "first",
                    F.lit(name),
                    F.coalesce(best["label"], F.lit(fallback)),
                    best["priority"],
                    best.isNotNull().cast("long"),
                )
            )
        parts.append(F.array(*per_lexicon))
    hits = parts[0] if len(parts) == 1 else F.concat(*parts)
    return grouped.select("key", hits.cast(HITS_TYPE).alias("hits"))


def tally(
    keys: DataFrame,
    lexicon: Lexicon,
    rules: Sequence[str] = RULES,
    group_cols: Sequence[str] = (),
    *,
    key_col: str = "key",
    count_col: str | None = None,
) -> DataFrame:
    """Label counts of token occurrences, per group, lexicon and match rule.

    ``keys`` has one row per token occurrence with its match key in ``key_col`` and the
    grouping columns, or stands for as many occurrences as ``count_col`` says. Returns (group..., match_rule, lexicon, label, n, priority), where
    ``priority`` is the label's priority (null for a fallback seen only through misses).
    The counts add up over any split of the input: summing ``n`` of two tallies per key
    gives the tally of the union, zero rows included, so results can be re-grouped or
    merged incrementally.
    """
    rules = _check_rules(rules)
    group_cols = list(group_cols)
    dictionary = build_dictionary(lexicon, rules).withColumnRenamed("key", key_col)
    occurrences = F.col(count_col) if count_col else F.lit(1).cast("long")
    if lexicon_fits_broadcast(lexicon):
        joined = keys.join(F.broadcast(dictionary), key_col, "left")
        weight = occurrences
    elif keys.isStreaming:
        # A stream cannot aggregate before a join, so large lists are joined per token,
        # and each key's tokens are dealt to several tasks.
        salts = F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
        salted = keys.withColumn("_salt", F.floor(F.rand(seed=1) * STREAM_SALTS).cast("int"))
        joined = salted.join(dictionary.withColumn("_salt", salts), [key_col, "_salt"], "left")
        weight = occurrences
    else:
        # Collapse repeated keys first, so a key holding a large share of the corpus is
        # one row per group and task before the shuffle join with the word lists.
        pre = keys.groupBy(*group_cols, key_col).agg(F.sum(occurrences).alias("_c"))
        joined = pre.join(dictionary, key_col, "left")
        weight = F.col("_c")
    exploded = joined.select(
        *group_cols, weight.alias("_c"), F.explode(F.coalesce("hits", miss_hits(lexicon, rules))).alias("h")
    )
    return exploded.groupBy(
        *group_cols,
        F.col("h.match_rule").alias("match_rule"),
        F.col("h.lexicon").alias("lexicon"),
        F.col("h.label").alias("label"),
    ).agg(F.sum(F.col("h.w") * F.col("_c")).alias("n"), F.min("h.priority").alias("priority"))


def label_counts(
    keys: DataFrame,
    lexicon: Lexicon,
    rule: str,
    group_cols: Sequence[str] = (),
    *,
    key_col: str = "key",
) -> DataFrame:
    """(group..., label, n) for a single lexicon under one match rule."""
    if len(lexicon.fallbacks) != 1:
        raise ValueError("label_counts takes a single lexicon; use tally for several")
    return tally(keys, lexicon, (rule,), group_cols, key_col=key_col).select(*group_cols, "label", "n")


def regroup(raw: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum a tally's counts over coarser groups; valid because tallies are additive."""
    return raw.groupBy(*group_cols, "match_rule", "lexicon", "label").agg(
        F.sum("n").alias("n"), F.min("priority").alias("priority")
    )


def _single(lexicon: Lexicon) -> str:
    if len(lexicon.fallbacks) != 1:
        raise ValueError("tagging takes a single lexicon; select one with Lexicon.only")
    return lexicon.fallbacks[0][0]


def _join_lists(tokens: DataFrame, side: DataFrame, lexicon: Lexicon, how: str) -> DataFrame:
    if lexicon_fits_broadcast(lexicon):
        side = F.broadcast(side)
    return tokens.join(side, "key", how)


def tag_all_matches(tokens: DataFrame, lexicon: Lexicon, *, token_col: str = "token") -> DataFrame:
    """One row per pair of token occurrence and matching entry: the token's columns plus
    label and weight 1. Entries listed twice give two rows; misses give none."""
    _single(lexicon)
    entries = keyed_entries(lexicon).select("key", "label")
    keyed = tokens.withColumn("key", match_key(token_col))
    return _join_lists(keyed, entries, lexicon, "inner").select(
        *tokens.columns, "label", F.lit(1).cast("long").alias("weight")
    )


def tag_first_match(tokens: DataFrame, lexicon: Lexicon, *, token_col: str = "token") -> DataFrame:
    """One row per matching token occurrence, with the label it wins under first-match."""
    _single(lexicon)
    winners = first_match_winners(lexicon).select("key", "label")
    keyed = tokens.withColumn("key", match_key(token_col))
    return _join_lists(keyed, winners, lexicon, "inner").select(
        *tokens.columns, "label", F.lit(1).cast("long").alias("weight")
    )


def tag_with_fallback(tokens: DataFrame, lexicon: Lexicon, *, token_col: str = "token") -> DataFrame:
    """One row per token occurrence: the first-match label with weight 1, or the
    fallback label with weight 0 for a token matching nothing."""
    name = _single(lexicon)
    winners = first_match_winners(lexicon).select("key", F.col("label").alias("_hit"))
    keyed = tokens.withColumn("key", match_key(token_col))
    return _join_lists(keyed, winners, lexicon, "left").select(
        *tokens.columns,
        F.coalesce("_hit", F.lit(lexicon.fallback(name))).alias("label"),
        F.col("_hit").isNotNull().cast("long").alias("weight"),
    )


def label_totals(tagged: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum tagged weights per label (and group) as 64-bit counts."""
    return tagged.groupBy(*group_cols, "label").agg(F.sum(F.col("weight").cast("long")).alias("n"))
