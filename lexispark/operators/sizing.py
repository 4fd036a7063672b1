"""Decisions that depend on the size of the data: broadcast or shuffle, how many partitions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast to every task. Above it the
# operators take a shuffle-based plan instead. Override per session with
# spark.conf.set("lexispark.broadcast.maxBytes", ...).
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_CONF = "lexispark.broadcast.maxBytes"


def max_broadcast_bytes(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_BYTES


def estimated_bytes(df: DataFrame, row_bytes: Column) -> int:
    """Sum of a per-row size estimate, computed by one aggregation over ``df``."""
    total = df.select(F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")).first()["b"]
    return int(total)


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """True when the estimated size of ``df`` is within the broadcast limit."""
    return estimated_bytes(df, row_bytes) <= max_broadcast_bytes(df)


# Least number of partitions for the text work, for clusters whose tables have few large
# row groups or unsplittable files. Unset, every input keeps the partitions it is read in.
MIN_PARTITIONS_CONF = "lexispark.input.minPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a table read in too few partitions round-robin, if the session asks for it."""
    wanted = int(df.sparkSession.conf.get(MIN_PARTITIONS_CONF, "0"))
    return df.repartition(wanted) if wanted and df.rdd.getNumPartitions() < wanted else df


MAX_SPLIT_CONF = "spark.sql.files.maxPartitionBytes"

# Stored text that becomes 100 to 200 MB of words or word pairs in a task.
SMALL_SPLIT_BYTES = 8 * 1024 * 1024


def _size_in_bytes(text: str) -> int:
    """A size as Spark's settings write it, such as 134217728b, 128m or 1gb."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Tables are read in many small parts by the jobs that run within.

    For tasks that turn each row into many and hold them until they end: parts of the usual
    size are more than their memory takes, and they spill. Row groups are never split.
    """
    usual = spark.conf.get(MAX_SPLIT_CONF)
    spark.conf.set(MAX_SPLIT_CONF, str(min(_size_in_bytes(usual), SMALL_SPLIT_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(MAX_SPLIT_CONF, usual)
