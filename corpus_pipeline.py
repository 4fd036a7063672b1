"""From raw documents to a tokenised, mixed training corpus.

Every stage takes (spark, docs, table_folder) and returns the documents it keeps; the last
returns their token ids. ``labels`` in the table folder teaches the two classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexispark.llm.byte_bpe import encoded_documents
from lexispark.llm.mixing import mixed_documents
from lexispark.llm.quality import good_documents
from lexispark.llm.simhash import distinct_documents
from lexispark.llm.storage import stored, table
from lexispark.llm.toxicity import without_toxic

# Texts handed to a Python worker at once. Spark's default of 10,000 takes a worker hundreds
# of megabytes where texts are long.
TEXTS_AT_ONCE = 500


def limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_batches(spark)
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_batches(spark)
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_batches(spark)
    return distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    limit_batches(spark)
    return encoded_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
