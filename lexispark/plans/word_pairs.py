"""Word pairs that stand next to each other more often than chance.

Pairs are counted once, partially within tasks, and written down; everything else comes
from those counts. Only pairs that occur more than once meet the totals of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.text import TOKEN_SEPARATOR, clean_text, match_key, split_tokens
from lexispark.operators.sizing import fits_broadcast, small_splits
from lexispark.plans.inputs import corpus_lines
from lexispark.sources.scratch import stored_rows

# The log-likelihood that one in a thousand pairs of unrelated words reaches by chance.
MIN_LOG_LIKELIHOOD = 10.83


def _broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df


def pair_counts(lines: DataFrame) -> DataFrame:
    """(first_word, second_word, n) of successive words of (line_id, line), each line once.

    Copies of a line are exact, so each pair of a line delivered c times counts 1/c. Only the
    ids of such lines are joined; texts aren't shuffled for it. Tasks hold every pair they
    count, so a pair is one text, which is smaller than two: words hold no spaces.
    """
    copies = lines.groupBy("line_id").agg(F.count("*").alias("copies")).where("copies > 1")
    copies = _broadcast_if_small(stored_rows(copies, "line-copies"), F.lit(64))
    folded = lines.join(copies, "line_id", "left").select(
        (1 / F.coalesce("copies", F.lit(1))).alias("weight"), match_key(clean_text("line")).alias("folded")
    )
    words = folded.select("weight", F.filter(split_tokens("folded"), lambda w: w != "").alias("words"))
    # The last word has no successor, which makes its pair null.
    pairs = F.transform("words", lambda w, i: F.concat(w, F.lit(TOKEN_SEPARATOR), F.get("words", i + 1)))
    counts = (
        words.select("weight", F.explode(pairs).alias("pair"))
        .where("pair is not null")
        .groupBy("pair")
        # Thirds and the like add up to a little less than a whole number.
        .agg(F.floor(F.sum("weight") + 0.001).alias("n"))
    )
    word = lambda at: F.substring_index("pair", TOKEN_SEPARATOR, at)
    return counts.select(word(1).alias("first_word"), word(-1).alias("second_word"), "n")


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the sum of O ln(O / E) over the four cells of a pair's table of counts."""

    def cell(observed: Column, row: Column, column: Column) -> Column:
        o = observed.cast("double")
        return F.when(observed > 0, o * F.log(o * total / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (
        cell(both, first, second)
        + cell(first - both, first, total - second)
        + cell(second - both, total - first, second)
        + cell(total - first - second + both, total - first, total - second)
    )


def scored_pairs(counts: DataFrame, min_score: float = MIN_LOG_LIKELIHOOD) -> DataFrame:
    """(first_word, second_word, occurrences, expected, log_likelihood) of the pairs that occur
    more than once, more often than expected, and score at least ``min_score``.

    ``counts`` is read several times, so it should be stored.
    """
    totals = {}
    for word, name in (("first_word", "f"), ("second_word", "s")):
        per_word = stored_rows(counts.groupBy(word).agg(F.sum("n").alias(name)), "word-totals")
        totals[word] = _broadcast_if_small(per_word, F.octet_length(word) * 2 + F.lit(64))
    # One row.
    all_pairs = F.broadcast(counts.agg(F.sum("n").alias("total")))
    known = counts.where("n > 1").join(totals["first_word"], "first_word").join(totals["second_word"], "second_word")
    expected = F.col("f").cast("double") * F.col("s") / F.col("total")
    score = log_likelihood(F.col("n"), F.col("f"), F.col("s"), F.col("total"))
    return (
        known.join(all_pairs)
        .select("first_word", "second_word", F.col("n").alias("occurrences"), expected.alias("expected"), score.alias("log_likelihood"))
        .where((F.col("occurrences") > F.col("expected")) & (F.col("log_likelihood") >= min_score))
    )


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of corpus words that belong together: candidates for entries of several words."""
    counts = pair_counts(corpus_lines(spark, base_dir, "line_id", "line"))
    with small_splits(spark):
        counts = stored_rows(counts, "word-pairs")
    return scored_pairs(counts)
