"""Places of phrases in the corpus: what word-list entries of several words would hit.

Tokens never hold a space or a deleted character, so such entries match nothing. Cleaned and
split like the corpus, they are sequences of words. A phrase is looked up by the word that
the corpus holds least often, and its other words are compared only where that word stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.text import TOKEN_SEPARATOR, clean_text, match_key
from lexispark.operators.sizing import fits_broadcast
from lexispark.operators.tokens import token_keys
from lexispark.plans.inputs import corpus_lines, load_lexicon
from lexispark.plans.lexicon_reports import unmatchable_entries_of
from lexispark.sources.scratch import stored_rows

# Lines are searched in windows, so that a very long one isn't copied for each of its words.
WINDOW_WORDS = 16


def words_of(text: Column | str) -> Column:
    """Match keys of a text's tokens in order, without the empty ones."""
    return F.array_remove(F.split(match_key(clean_text(text)), TOKEN_SEPARATOR, -1), "")


def rarest_words(phrases: DataFrame, lines: DataFrame) -> DataFrame:
    """(words, key, at): each distinct phrase with its rarest word and that word's position
    from 0; phrases with a word that the corpus doesn't hold are left out."""
    each = phrases.where(F.size("words") > 0).distinct().select("words", F.posexplode("words").alias("at", "key"))
    keys = each.select("key").distinct()
    if fits_broadcast(keys, F.octet_length("key") + F.lit(32)):
        counts = token_keys(lines, "line", keep=[]).join(F.broadcast(keys), "key").groupBy("key").count()
    else:
        counts = token_keys(lines, "line", keep=[]).groupBy("key").count().join(keys, "key")
    return (
        each.join(counts, "key", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "key")).alias("rarest"))
        .where("rarest.count > 0")
        .select("words", "rarest.key", "rarest.at")
    )


def phrase_places(phrases: DataFrame, lines: DataFrame) -> DataFrame:
    """(words, hits) of the phrases (``words``, arrays of match keys) that ``lines`` (``line``)
    hold: places where all words stand in order within one line, overlapping ones included."""
    index = stored_rows(rarest_words(phrases, lines), "phrase-index")
    longest = index.agg(F.max(F.size("words"))).first()[0] or 1
    step = max(WINDOW_WORDS, longest)
    # Every place starts in exactly one window, which reaches far enough to hold it whole.
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(step))
    windows = (
        lines.select(words_of("line").alias("all"))
        .where(F.size("all") > 0)
        .select(F.explode(F.transform(starts, lambda s: F.slice("all", s + 1, step + longest - 1))).alias("window"))
        .select("window", F.posexplode("window").alias("pos", "key"))
    )
    if fits_broadcast(index, F.octet_length(F.array_join("words", " ")) * 2 + F.lit(96)):
        # Beyond this size Spark shuffles by the rarest words, none of which is popular.
        index = F.broadcast(index)
    start = F.col("pos") - F.col("at")
    found = windows.join(index, "key").where((start >= 0) & (start < step))
    found = found.where(F.slice("window", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    return found.groupBy("words").agg(F.count("*").alias("hits"))


def unmatchable_entry_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(lexicon, label, entry_no, term, hits): what every entry that can never match a token
    would hit if it were cleaned and split like the corpus, to decide which to repair."""
    entries = unmatchable_entries_of(load_lexicon(spark, base_dir)).withColumn("words", words_of("term"))
    places = phrase_places(entries.select("words"), corpus_lines(spark, base_dir, "line"))
    return entries.join(places, "words", "left").select(
        "lexicon", "label", "entry_no", "term", F.coalesce("hits", F.lit(0)).alias("hits")
    )
