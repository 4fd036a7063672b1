"""What a change of word lists does to the totals of a corpus, without reading the corpus.

A stored table holds how often each case-folded token occurs. It knows every token, listed
or not, so it answers for any later lists. It is as large as the vocabulary, not the
corpus, and grows with new lines: each delivery is counted once, under its own name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.matching import RULES, tally
from lexispark.operators.tokens import token_keys
from lexispark.plans.tables import VersionedTable
from lexispark.sources.tables import Lexicon

TERM_SCHEMA = "key string, n long"
# Deliveries that may be added before the table is written whole again.
MAX_ADDED = 50


def store_term_counts(lines: DataFrame, table_path: str, delivery: str) -> bool:
    """Add the tokens of ``lines`` (``line``) to the table; False if ``delivery`` is in it."""
    table = VersionedTable(lines.sparkSession, table_path, TERM_SCHEMA)
    counts = token_keys(lines.select("line"), "line", keep=[]).groupBy("key").agg(F.count("*").alias("n"))
    added = table.commit(delivery, counts)
    if added and len(commits := table.commits()) > MAX_ADDED:
        merged = table.read().groupBy("key").agg(F.sum("n").alias("n"))
        table.commit(f"all up to {commits[-1][1]}", merged, whole=True)
    return added


def list_change_impact(spark: SparkSession, table_path: str, before: Lexicon, after: Lexicon) -> DataFrame:
    """(match_rule, lexicon, label, n_before, n_after) of every label with a total under the
    lists ``before`` or ``after``; 0 where only the other ones give it a total."""
    terms = VersionedTable(spark, table_path, TERM_SCHEMA).read()
    zero = F.lit(0).cast("long")
    old = tally(terms, before, RULES, count_col="n").withColumns({"n_before": F.col("n"), "n_after": zero})
    new = tally(terms, after, RULES, count_col="n").withColumns({"n_before": zero, "n_after": F.col("n")})
    return old.unionByName(new).groupBy("match_rule", "lexicon", "label").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )
