"""Structured Streaming versions of the counting analyses.

Corpus lines or posts arrive as Parquet files in a folder. Each micro-batch is
tokenized and tallied against the static word lists (a stream-static broadcast join),
and the tallies are kept by a streaming aggregation whose state lives in the query's
checkpoint, so a query stopped at any point and restarted from its checkpoint neither
loses nor double counts a row. Running totals drop re-delivered posts with streaming
de-duplication on ``post_id``, which keeps every id seen so far in the state store
(configure the RocksDB state store provider for large feeds).

Sinks are versioned tables: each micro-batch is committed once, under the name of its
stream, so a replayed batch changes nothing and a reader never meets a half-written one.

* Running totals (a few rows per label) replace the table with each batch.
* Upsert tables get the rows that changed in a batch, and readers take each key's latest.
  A stream started anew counts from its start and replaces what an earlier one stored.
* The de-duplicated feed table gets the posts whose ids it doesn't hold yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lexispark.functions.text import utc_day
from lexispark.operators.matching import tally
from lexispark.operators.tokens import text_to_lines, token_keys
from lexispark.plans.tables import COUNTS_SCHEMA, VersionedTable
from lexispark.sources.scratch import stored_rows
from lexispark.sources.tables import Lexicon

# Versions that may be added to a table before it is written whole again.
MAX_ADDED = 50

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Partitions that a stream's state may always have, for clusters that start with few cores.
MIN_STATE_PARTITIONS = 8


def read_feed(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def line_keys(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Match keys of a stream (or table) of raw lines (``line``)."""
    return token_keys(lines, "line", keep=list(group_cols))


def post_keys(posts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Match keys of the lines of each post's ``text``, once per ``post_id``."""
    unique = posts.dropDuplicates(["post_id"])
    lines = text_to_lines(unique, "text", keep=list(group_cols), line_no_col=None)
    return token_keys(lines, "line", keep=list(group_cols))


@contextmanager
def _state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started within split their state by the cluster's cores, if the session asks for more.

    Every partition of the state writes several small files with each micro-batch, however
    few rows it gets, so more partitions than cores only add to the time of a batch. A stream
    copies the session's settings when it starts, and its checkpoint keeps this one.
    """
    wanted = spark.conf.get(SHUFFLE_PARTITIONS)
    enough = max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(wanted), enough)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, wanted)


def _start(rows: DataFrame, mode: str, checkpoint_path: str, write: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Run ``write`` with each micro-batch and a name that is the same when it is replayed."""
    return (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, number: write(batch, f"{checkpoint_path}#{number}"))
        .trigger(availableNow=True)
        .start()
    )


def run_totals(
    keys: DataFrame,
    lexicon: Lexicon,
    rule: str,
    sink_path: str,
    checkpoint_path: str,
    group_cols: Sequence[str] = (),
) -> StreamingQuery:
    """Keep (group..., label, n) of one lexicon current in the table at ``sink_path``."""
    counts = tally(keys, lexicon, (rule,), group_cols).select(*group_cols, "label", "n")
    table = VersionedTable(counts.sparkSession, sink_path, counts.schema)
    with _state_partition_per_core(counts.sparkSession):
        return _start(counts, "complete", checkpoint_path, lambda rows, name: table.commit(name, rows, whole=True))


def read_totals(spark: SparkSession, sink_path: str, schema: T.StructType | str = COUNTS_SCHEMA) -> DataFrame:
    """The latest totals; ``schema`` names their groups, if they have any."""
    return VersionedTable(spark, sink_path, schema).read().drop("version")


def run_upserts(
    keys: DataFrame,
    lexicon: Lexicon,
    rule: str,
    table_path: str,
    checkpoint_path: str,
    group_cols: Sequence[str],
) -> StreamingQuery:
    """Upsert the (group..., label, n) rows that changed in each micro-batch into the
    table at ``table_path``, keyed by the group columns and label.

    Every micro-batch reads the word lists, so they are put together once, before the first.
    """
    lexicon = replace(lexicon, entries=stored_rows(lexicon.entries, "list-entries"))
    counts = tally(keys, lexicon, (rule,), group_cols).select(*group_cols, "label", "n")
    table = VersionedTable(counts.sparkSession, table_path, counts.schema)

    def write(rows: DataFrame, name: str) -> None:
        if table.commit(name, rows) and len(commits := table.commits()) > MAX_ADDED:
            table.commit(f"all up to {commits[-1][1]}", _latest(table, [*group_cols, "label"]), whole=True)

    with _state_partition_per_core(counts.sparkSession):
        return _start(counts, "update", checkpoint_path, write)


def _latest(table: VersionedTable, key_cols: Sequence[str]) -> DataFrame:
    latest = Window.partitionBy(*key_cols).orderBy(F.desc("version"))
    return table.read().withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", "version")


def read_upserted(spark: SparkSession, table_path: str, schema: T.StructType | str) -> DataFrame:
    """The current rows of an upsert table: for each key, all columns but ``n``, the latest."""
    table = VersionedTable(spark, table_path, schema)
    return _latest(table, [c for c in table.schema.fieldNames() if c != "n"])


def run_feed_table(posts: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Insert the posts of the feed whose ``post_id`` the table doesn't hold yet.

    Only ids are read to find them, from whatever stream stored the posts.
    """
    table = VersionedTable(posts.sparkSession, table_path, posts.schema)

    def write(rows: DataFrame, name: str) -> None:
        new = rows.dropDuplicates(["post_id"]).join(table.read().select("post_id"), "post_id", "left_anti")
        if table.commit(name, new) and len(commits := table.commits()) > MAX_ADDED:
            table.commit(f"all up to {commits[-1][1]}", table.read().drop("version"), whole=True)

    return _start(posts, "append", checkpoint_path, write)


def read_feed_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The de-duplicated feed table with the feed's own columns."""
    return VersionedTable(spark, table_path, schema).read().select(*schema.fieldNames())


def daily_keys(posts: DataFrame) -> DataFrame:
    """Match keys of de-duplicated posts with ``posted_day``, the UTC day of posting."""
    dated = posts.dropDuplicates(["post_id"]).select(utc_day("posted_at").alias("posted_day"), "text")
    lines = text_to_lines(dated, "text", keep=["posted_day"], line_no_col=None)
    return token_keys(lines, "line", keep=["posted_day"])
