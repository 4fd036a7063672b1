"""Reading the stored tables: corpora, post feeds and labelled word lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.operators.sizing import max_broadcast_bytes

BYTE_ORDER_MARK = "\ufeff"

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("lexicon", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("entry_no", T.LongType()),
        T.StructField("term", T.StringType()),
    ]
)


# Columns and types of the input tables the analyses read. Declaring them spares the
# schema-inference job of every read; integers are declared 64-bit, which narrower
# stored integers widen to on read.
TABLE_SCHEMAS = {
    "corpus_lines": "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING, ingested_at TIMESTAMP",
    "corpus_files": (
        "file_path STRING, corpus STRING, compression STRING, encoding STRING, line_ending STRING, "
        "size_bytes BIGINT, modified_at TIMESTAMP"
    ),
    "posts": (
        "post_id BIGINT, author_id BIGINT, posted_at TIMESTAMP, received_at TIMESTAMP, lang STRING, "
        "text STRING, reply_to_post_id BIGINT, hashtags ARRAY<STRING>, "
        "geo STRUCT<country_code: STRING, city: STRING>"
    ),
    "word_lists": "list_file STRING, lexicon STRING, label STRING, priority BIGINT, description STRING",
    "word_list_lines": "list_file STRING, entry_no BIGINT, entry STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, base_dir: str, name: str, schema: str | T.StructType | None = None) -> DataFrame:
    """A Parquet table stored as ``<base_dir>/<name>.parquet``, read with ``schema``, the
    declared schema of a known input table, or else the schema stored in the files."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Lexicon:
    """Labelled word lists, one row per list entry, plus each lexicon's fallback label.

    ``entries`` has the columns of ``LEXICON_SCHEMA``. Within a lexicon a lower
    ``priority`` wins under first-match, and the fallback label (the one with the
    largest priority, even when its list is empty) collects first-match misses.
    ``fallbacks`` is the small catalog of lexicon names and their fallback labels.
    """

    entries: DataFrame
    fallbacks: tuple[tuple[str, str], ...]
    sizes: tuple[tuple[str, int], ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fallbacks)

    @property
    def estimated_bytes(self) -> int | None:
        """Estimated in-memory size of the entries, when known from loading them."""
        if not self.sizes:
            return None
        return sum(size for _, size in self.sizes)

    def fallback(self, lexicon: str) -> str:
        return dict(self.fallbacks)[lexicon]

    def only(self, *names: str) -> Lexicon:
        """The same word lists restricted to the named lexicons."""
        missing = set(names) - set(self.names)
        if missing:
            raise ValueError(f"unknown lexicon(s): {sorted(missing)}")
        return Lexicon(
            self.entries.where(F.col("lexicon").isin(list(names))),
            tuple(item for item in self.fallbacks if item[0] in names),
            tuple(item for item in self.sizes if item[0] in names),
        )


def lexicon_from_tables(word_lists: DataFrame, word_list_lines: DataFrame) -> Lexicon:
    """Word lists as their catalog table and line table hold them.

    ``word_lists`` has one row per list file (list_file, lexicon, label, priority);
    ``word_list_lines`` one row per line of each file (list_file, entry_no, entry). A file
    may serve several lexicons. Entries are kept verbatim, except that a byte-order mark
    opening a file is dropped, as a text reader drops it.

    One small job finds each lexicon's fallback label, the size of its entries and the
    size of the catalog, which decides whether the catalog is broadcast to the entries.
    """
    catalog = word_lists.select("list_file", "lexicon", "label", F.col("priority").cast("int"))
    lines = word_list_lines.select("list_file", F.col("entry_no").cast("long"), "entry")
    per_file = lines.groupBy("list_file").agg(F.sum(entry_bytes("entry")).alias("bytes"))
    row_bytes = F.octet_length("list_file") + F.octet_length("lexicon") + F.octet_length("label") + F.lit(96)
    summary = (
        catalog.join(per_file, "list_file", "left")
        .groupBy("lexicon")
        .agg(F.max_by("label", "priority").alias("fallback"), F.sum("bytes").alias("bytes"), F.sum(row_bytes).alias("catalog"))
        .orderBy("lexicon")
        .collect()
    )
    if sum(r["catalog"] for r in summary) <= max_broadcast_bytes(catalog):
        catalog = F.broadcast(catalog)
    term = (
        F.when((F.col("entry_no") == 1) & F.col("entry").startswith(BYTE_ORDER_MARK), F.expr("substring(entry, 2)"))
        .otherwise(F.col("entry"))
        .alias("term")
    )
    entries = lines.join(catalog, "list_file").select("lexicon", "label", "priority", "entry_no", term)
    return Lexicon(
        entries,
        tuple((r["lexicon"], r["fallback"]) for r in summary),
        tuple((r["lexicon"], int(r["bytes"] or 0)) for r in summary),
    )


def entry_bytes(term: str = "term") -> Column:
    """Rough in-memory size of one list entry on the build side of a join."""
    return F.coalesce(F.octet_length(term), F.lit(0)) * 2 + F.lit(96)


def lexicon_from_lists(
    spark: SparkSession, lists: Mapping[str, Mapping[str, Sequence[str]]]
) -> Lexicon:
    """A lexicon table built from in-memory lists: {lexicon: {label: [terms]}}.

    Labels take their priority from their order, and the last label is the fallback.
    """
    rows = []
    fallbacks = []
    for lexicon, labels in lists.items():
        labels = list(labels.items())
        if not labels:
            raise ValueError(f"lexicon {lexicon!r} has no labels")
        for priority, (label, terms) in enumerate(labels):
            for entry_no, term in enumerate(terms, start=1):
                rows.append((lexicon, label, priority, entry_no, term))
        fallbacks.append((lexicon, labels[-1][0]))
    entries = spark.createDataFrame(rows, LEXICON_SCHEMA)
    sizes = {}
    for lexicon, _, _, _, term in rows:
        sizes[lexicon] = sizes.get(lexicon, 0) + 2 * len((term or "").encode("utf-8")) + 96
    return Lexicon(
        entries, tuple(sorted(fallbacks)), tuple(sorted((name, sizes.get(name, 0)) for name, _ in fallbacks))
    )
