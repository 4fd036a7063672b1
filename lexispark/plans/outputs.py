"""Writing label totals as text files and reading the written lines back.

The written folder is new and sits on the cluster's shared storage; reading it back
shows exactly what a downstream consumer of the job output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexispark.plans.corpus_counts import sentiment_all_matches, topics_first_match
from lexispark.sources.scratch import fresh_folder
from lexispark.sources.sinks import write_counts
from lexispark.sources.text_files import read_lines, read_numbered_lines


def written_lines(spark: SparkSession, counts: DataFrame, style: str, folder: str) -> DataFrame:
    """Write ``counts`` to the new ``folder`` in ``style`` and return its lines:
    (line_no, line) for the single sorted ``tsv`` file, (line) for ``tuple`` files."""
    write_counts(counts, folder, style)
    if style == "tsv":
        return read_numbered_lines(spark, folder).select("line_no", "line")
    return read_lines(spark, folder)


def sentiment_totals_as_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment all-match totals written as one sorted tab-separated file, read back."""
    counts = sentiment_all_matches(spark, base_dir)
    return written_lines(spark, counts, "tsv", fresh_folder(spark, "sentiment-tsv"))


def topic_totals_as_tuples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic first-match totals written as (label,n) lines, read back."""
    counts = topics_first_match(spark, base_dir)
    return written_lines(spark, counts, "tuple", fresh_folder(spark, "topics-tuple"))
