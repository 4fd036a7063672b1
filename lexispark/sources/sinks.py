"""Writing label totals as text, in the two layouts the counting jobs produce.

* ``tsv``: one file of ``label<TAB>n`` lines sorted by label (ascending UTF-8 bytes),
  no header.
* ``tuple``: ``(label,n)`` lines in no particular order, possibly several files.

The target folder must not exist: Spark's default save mode checks this before any
task runs, so a failed write leaves an existing folder untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STYLES = ("tsv", "tuple")


def format_counts(counts: DataFrame, style: str) -> DataFrame:
    """One ``value`` row per (label, n) row, formatted in ``style``; ``tsv`` rows come
    back sorted by label in a single partition (totals have one row per label)."""
    if style == "tsv":
        line = F.concat_ws("\t", F.col("label"), F.col("n").cast("string"))
        return counts.repartition(1).sortWithinPartitions("label").select(line.alias("value"))
    if style == "tuple":
        return counts.select(F.format_string("(%s,%d)", F.col("label"), F.col("n")).alias("value"))
    raise ValueError(f"style must be one of {STYLES}, got {style!r}")


def write_counts(counts: DataFrame, path: str, style: str = "tsv") -> None:
    """Write (label, n) rows to a new folder ``path`` as UTF-8 text lines ending in LF."""
    format_counts(counts, style).write.mode("errorifexists").text(path)
