"""Loading the inputs of the analyses from a folder of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.matching import tally
from lexispark.operators.sizing import spread
from lexispark.sources.tables import Lexicon, lexicon_from_tables, read_table


def load_lexicon(spark: SparkSession, base_dir: str, *names: str) -> Lexicon:
    """All word lists of the ``word_lists`` / ``word_list_lines`` tables, or the named lexicons."""
    lexicon = lexicon_from_tables(
        read_table(spark, base_dir, "word_lists"), read_table(spark, base_dir, "word_list_lines")
    )
    return lexicon.only(*names) if names else lexicon


def corpus_lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The ``corpus_lines`` table, pruned to ``cols``."""
    df = read_table(spark, base_dir, "corpus_lines")
    return spread(df.select(*(cols or df.columns)))


ROW = "_row"


def with_row(df: DataFrame) -> DataFrame:
    """Number the rows as they are read, to tell the copies of a re-delivered row apart."""
    return df.withColumn(ROW, F.monotonically_increasing_id())


def tally_once(
    keys: DataFrame, lexicon: Lexicon, rules: Sequence[str], id_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """The tally of tokens whose rows may have been delivered several times, by (id, groups).

    ``keys`` carries ``id_col``, the number of ``with_row`` and the groups. Copies are
    exact, so each has the same tally, and one of them is kept. Texts are read once and
    never shuffled to find copies; a row delivered very often is a few counts a task.
    Ids must not be null.
    """
    groups = list(dict.fromkeys([id_col, *group_cols]))
    per_row = tally(keys, lexicon, rules, [*groups, ROW])
    return per_row.groupBy(*groups, "match_rule", "lexicon", "label").agg(
        F.max("n").alias("n"), F.max("priority").alias("priority")
    )


def text_table(spark: SparkSession, base_dir: str, name: str, *cols: str) -> DataFrame:
    """A table with a text column, pruned to ``cols``."""
    df = read_table(spark, base_dir, name)
    return spread(df.select(*(cols or df.columns)))
