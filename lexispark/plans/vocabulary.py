"""Corpus vocabulary: collection sizes and the tokens the word lists do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.functions.text import clean_text, match_key, split_tokens_of
from lexispark.operators.matching import first_match_winners, keyed_entries, lexicon_fits_broadcast
from lexispark.operators.sizing import fits_broadcast, small_splits
from lexispark.operators.tokens import token_keys, tokenize
from lexispark.plans.corpus_counts import SENTIMENT, with_collection
from lexispark.plans.inputs import corpus_lines, load_lexicon
from lexispark.sources.scratch import stored_rows
from lexispark.sources.tables import Lexicon, read_table


def token_stats_by_collection(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(corpus, lines, null_lines, tokens, empty_tokens, distinct_tokens) per collection
    of the file catalog, zeros for collections without lines.

    One pass over the lines: each line becomes its tokens, or one row without token
    when it has none, and the first row of a line carries the line counters. Rows are
    counted per collection and token value with a partial aggregation and summed once
    more per collection; the number of token groups is then the number of distinct
    tokens. When the file catalog may be broadcast, lines learn their collection inside
    the scan stage; otherwise rows are first counted per file and token, and only those
    counts are joined to the catalog. No step holds a whole file, collection or token
    value in one task before partial aggregation.
    """
    catalog = files.select("file_path", "corpus")
    small_catalog = fits_broadcast(catalog, F.octet_length("file_path") + F.octet_length("corpus") + F.lit(32))
    if small_catalog:
        lines = lines.join(F.broadcast(catalog), "file_path", "left")
        where = "corpus"
    else:
        where = "file_path"
    cleaned = lines.select(where, F.col("line").isNull().alias("null_line"), clean_text("line").alias("c"))
    trimmed = cleaned.select(where, "null_line", "c", F.rtrim("c").alias("t"))
    exploded = trimmed.select(where, "null_line", F.posexplode_outer(split_tokens_of("c", "t")).alias("pos", "token"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    counted = exploded.groupBy(where, "token").agg(
        F.sum(first_of_line.cast("long")).alias("lines"),
        F.sum((first_of_line & F.col("null_line")).cast("long")).alias("null_lines"),
        F.count("token").alias("occurrences"),
    )
    if not small_catalog:
        counted = (
            with_collection(counted, files)
            .groupBy("corpus", "token")
            .agg(
                F.sum("lines").alias("lines"),
                F.sum("null_lines").alias("null_lines"),
                F.sum("occurrences").alias("occurrences"),
            )
        )
    stats = counted.groupBy("corpus").agg(
        F.sum("lines").alias("lines"),
        F.sum("null_lines").alias("null_lines"),
        F.sum("occurrences").alias("tokens"),
        F.sum(F.when(F.col("token") == "", F.col("occurrences")).otherwise(0)).alias("empty_tokens"),
        F.count("token").alias("distinct_tokens"),
    )
    collections = files.select("corpus").distinct()
    zero = F.lit(0).cast("long")
    return collections.join(stats, "corpus", "left").select(
        "corpus",
        *[
            F.coalesce(F.col(c).cast("long"), zero).alias(c)
            for c in ("lines", "null_lines", "tokens", "empty_tokens", "distinct_tokens")
        ],
    )


def corpus_token_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each corpus collection: lines, null lines, tokens, empty tokens and
    distinct tokens."""
    lines = corpus_lines(spark, base_dir, "file_path", "line")
    return token_stats_by_collection(lines, read_table(spark, base_dir, "corpus_files"))


def unmatched_tokens_of(tokens: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(token, occurrences): distinct token values, exact strings, that match no entry.

    Tokens are counted first, partially within their tasks; each distinct one is then
    folded and looked up in the lists once.
    """
    list_keys = keyed_entries(lexicon).select("key").distinct()
    if lexicon_fits_broadcast(lexicon):
        list_keys = F.broadcast(list_keys)
    counted = tokens.where(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.withColumn("key", match_key("token")).join(list_keys, "key", "left_anti").drop("key")


def unmatched_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vocabulary gap: occurrences of each token no sentiment entry matches."""
    tokens = tokenize(corpus_lines(spark, base_dir, "line"), "line", keep=[], pos_col=None)
    return unmatched_tokens_of(tokens, load_lexicon(spark, base_dir, SENTIMENT))


def top_by_occurrences(counts: DataFrame, k: int = 100) -> DataFrame:
    """(rank_no, token, occurrences): the ``k`` most frequent tokens, ties broken by
    token in ascending byte order. Spark keeps a top-k per task and merges them."""
    top = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(k)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank_no"), "token", "occurrences")


def top_unmatched_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent tokens no sentiment entry matches: candidates for the lists."""
    return top_by_occurrences(unmatched_token_counts(spark, base_dir), 100)


def candidate_polarity_of(keys: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(word, lines, positive_lines, negative_lines, polarity) of words that no entry matches.

    ``keys`` has the match key of every token with its ``line_id``. A line's distinct words
    are put together with whether it holds Positive and Negative ones, copies of the line
    included; words are then counted over lines, partially within tasks, so a word that
    stands in most lines is a few counts a task.
    """
    winners = first_match_winners(lexicon).select("key", "label")
    if lexicon_fits_broadcast(lexicon):
        winners = F.broadcast(winners)
    unlisted = F.when(F.col("label").isNull() & (F.col("key") != ""), F.col("key"))
    # Tasks hold all tokens that they group, so those that tell nothing, such as stop words, go first.
    telling = keys.join(winners, "key", "left").where(unlisted.isNotNull() | F.col("label").isin("Positive", "Negative"))
    per_line = telling.groupBy("line_id").agg(
        F.collect_set(unlisted).alias("words"),
        F.coalesce(F.bool_or(F.col("label") == "Positive"), F.lit(False)).alias("positive"),
        F.coalesce(F.bool_or(F.col("label") == "Negative"), F.lit(False)).alias("negative"),
    )
    # The empty word stands for the line itself and counts the totals.
    words = F.explode(F.array_append("words", F.lit(""))).alias("word")
    counts = per_line.select(words, "positive", "negative").groupBy("word").agg(
        F.count("*").alias("lines"), F.count_if("positive").alias("positive_lines"), F.count_if("negative").alias("negative_lines")
    )
    with small_splits(counts.sparkSession):
        counts = stored_rows(counts, "word-lines")
    totals = counts.where("word = ''").select(F.col("positive_lines").alias("p"), F.col("negative_lines").alias("n"))
    polarity = (F.col("positive_lines") + 0.5) * (F.col("n") + 0.5) / ((F.col("negative_lines") + 0.5) * (F.col("p") + 0.5))
    # One row of totals.
    return counts.where("word <> ''").join(F.broadcast(totals)).withColumn("polarity", polarity).drop("p", "n")


def lexicon_candidate_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that no sentiment list holds, by whether they share lines with Positive words
    (polarity above 1) or with Negative ones (below 1): suggestions for new entries."""
    keys = token_keys(corpus_lines(spark, base_dir, "line_id", "line"), "line", keep=["line_id"])
    return candidate_polarity_of(keys, load_lexicon(spark, base_dir, SENTIMENT))


def near_misses(words: DataFrame, entries: DataFrame) -> DataFrame:
    """(word, entry) of all ``words`` (``word``) and ``entries`` (``entry``) that one inserted,
    deleted or replaced character makes equal.

    Strings are compared through what is left of them without one character, so each word
    meets only entries that it is near to: a word without a character equals the entry, the
    word equals the entry without one, or both are equal without the character at one place.
    """

    def keyed(df: DataFrame, col: str, whole: int, cut: int) -> DataFrame:
        text = F.col(col)
        without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
        forms = [
            F.array(F.struct(F.lit(whole).alias("kind"), F.lit(0).alias("at"), text.alias("rest"))),
            F.transform(places, lambda i: F.struct(F.lit(cut).alias("kind"), F.lit(0).alias("at"), without(i).alias("rest"))),
            F.transform(places, lambda i: F.struct(F.lit(2).alias("kind"), i.alias("at"), without(i).alias("rest"))),
        ]
        return df.select(col, F.explode(F.array_distinct(F.concat(*forms))).alias("form")).select(col, "form.*")

    index = keyed(entries.select("entry").distinct(), "entry", 1, 0)
    if fits_broadcast(index, F.octet_length("rest") * 2 + F.octet_length("entry") * 2 + F.lit(64)):
        index = F.broadcast(index)
    near = keyed(words, "word", 0, 1).join(index, ["kind", "at", "rest"])
    return near.where("word <> entry").select("word", "entry").distinct()


def near_miss_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, label, entry_no, term, occurrences): corpus words that miss a sentiment entry by
    one character, such as typos and plurals, to repair lists or cleaning."""
    lexicon = load_lexicon(spark, base_dir, SENTIMENT)
    entries = keyed_entries(lexicon).where(F.trim("term") != "").withColumnRenamed("key", "entry")
    words = unmatched_token_counts(spark, base_dir).where("token <> ''").groupBy(match_key("token").alias("word"))
    words = stored_rows(words.agg(F.sum("occurrences").alias("occurrences")), "unmatched-words")
    near = near_misses(words.select("word"), entries)
    return near.join(words, "word").join(entries, "entry").select("word", "label", "entry_no", "term", "occurrences")
