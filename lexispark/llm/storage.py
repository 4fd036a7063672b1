"""Intermediate tables on shared storage, and reading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.sources.scratch import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared storage once and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it,
    and Spark knows the table's size when it chooses a join.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def usable_vector(col: str):
    """Condition: the vector is not null or zero and holds only finite components."""
    finite = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(col).isNotNull() & finite & F.exists(col, lambda x: x != 0), F.lit(False))
