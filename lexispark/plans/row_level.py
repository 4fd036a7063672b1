"""Row-level views of the counting pipeline: cleaned lines, tokens, match pairs and tags.

These expose each step of the counting analyses on its own, for inspection and for
downstream jobs that need per-token rows rather than totals. Every step is a narrow
projection or a broadcast join, so none of them shuffles the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.functions.text import clean_text, match_key
from lexispark.operators.matching import (
    keyed_entries,
    label_totals,
    lexicon_fits_broadcast,
    tag_all_matches,
    tag_first_match,
    tag_with_fallback,
)
from lexispark.operators.tokens import text_to_lines, tokenize
from lexispark.plans.corpus_counts import SENTIMENT, topics_all_matches
from lexispark.plans.inputs import corpus_lines, load_lexicon
from lexispark.sources.tables import read_table


def cleaned_corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, cleaned): every corpus line with the 17 deleted characters removed."""
    lines = corpus_lines(spark, base_dir, "line_id", "line")
    return lines.select("line_id", clean_text("line").alias("cleaned"))


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, pos, token): one row per token occurrence of every corpus line."""
    return tokenize(corpus_lines(spark, base_dir, "line_id", "line"), "line")


def matching_token_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(token, term): every distinct corpus token paired with every distinct list term
    it matches, ignoring case one character at a time.

    Distinct tokens are found with a partial aggregation before the shuffle, then
    joined on the match key with the distinct terms, broadcast when small.
    """
    tokens = tokenize(corpus_lines(spark, base_dir, "line"), "line", keep=[], pos_col=None)
    vocabulary = tokens.distinct().withColumn("key", match_key("token"))
    lexicon = load_lexicon(spark, base_dir)
    terms = keyed_entries(lexicon).select("term", "key").distinct()
    if lexicon_fits_broadcast(lexicon):
        terms = F.broadcast(terms)
    return vocabulary.join(terms, "key").select("token", "term")


def _sentiment_tokens(spark: SparkSession, base_dir: str):
    tokens = tokenize(corpus_lines(spark, base_dir, "line_id", "line"), "line")
    return tokens, load_lexicon(spark, base_dir, SENTIMENT)


def sentiment_tags_all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, pos, token, label, weight): one row per token occurrence and matching
    sentiment entry."""
    tokens, lexicon = _sentiment_tokens(spark, base_dir)
    return tag_all_matches(tokens, lexicon)


def sentiment_tags_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, pos, token, label, weight): each matching token occurrence once, with
    the sentiment label it wins under first-match."""
    tokens, lexicon = _sentiment_tokens(spark, base_dir)
    return tag_first_match(tokens, lexicon)


def sentiment_tags_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, pos, token, label, weight): every token occurrence; misses are tagged
    Stop with weight 0."""
    tokens, lexicon = _sentiment_tokens(spark, base_dir)
    return tag_with_fallback(tokens, lexicon)


def sentiment_label_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, n): the fallback-tagged sentiment rows summed per label."""
    return label_totals(sentiment_tags_with_fallback(spark, base_dir))


def sort_counts(counts: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based rank of each row by label in ascending byte order.

    Label totals have one row per label, so ordering them in one partition is cheap.
    """
    return counts.withColumn("pos", F.row_number().over(Window.orderBy("label")).cast("int"))


def sorted_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, n, pos): topic all-match totals in the order the tab-separated output
    lists them."""
    return sort_counts(topics_all_matches(spark, base_dir))


def post_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(post_id, line_no, line): every post's text cut into lines at CRLF, CR or LF."""
    posts = read_table(spark, base_dir, "posts").select("post_id", "text")
    return text_to_lines(posts, "text")
