"""Text quality by kernel ridge regression on document statistics.

Each text is described by a dozen shares and ratios (repeated words, capitals, symbols,
table bars and so on). Random Fourier features turn them into a vector whose products
approximate a Gaussian kernel. The ridge solution needs only two sums over the labelled
rows, which every partition adds up for itself; isotonic regression then turns the raw
scores into the share of good texts among those that score alike.

Null and empty texts have all statistics 0 and are scored like any other. Without labels
every text scores 0.5. Repeated rows are scored each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.storage import stored, table

COSINES = 256
WIDTH = 0.5
RIDGE = 0.1
SEED = 11
# At most about this many labelled rows are fitted, in this many partial sums.
MAX_LABELLED = 200_000
PARTIAL_SUMS = 16
MIN_SCORE = 0.3

STATISTICS = (
    "length", "mean_word", "distinct_words", "repeated_next", "commonest_word", "capitals", "digits",
    "end_marks", "exclamations", "symbols", "bars", "line_ends", "repeated_lines", "other_scripts",
)
_SYMBOLS = np.frombuffer(b"#$%&*+<=>@\\^_`{}~", dtype=np.uint8)
_END_MARKS = np.frombuffer(b".,;:?", dtype=np.uint8)


def statistics(text: bytes) -> list[float]:
    """The STATISTICS of a text, each about 0 to 1."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    chars = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    capitals, small = chars[65:91].sum(), chars[97:123].sum()
    lines = text.split(b"\n")
    counts = Counter(words)
    return [
        float(x)
        for x in (
            np.log1p(n) / 12,
            min(1.0, (size / n - 1) / 15),
            len(counts) / n,
            sum(map(eq, words, words[1:])) / n,
            max(counts.values()) / n,
            capitals / max(1, capitals + small),
            min(1.0, 5 * chars[48:58].sum() / size),
            min(1.0, chars[_END_MARKS].sum() / n),
            min(1.0, chars[33] / n),
            min(1.0, chars[_SYMBOLS].sum() / n),
            min(1.0, 2 * chars[124] / n),
            min(1.0, 5 * len(lines) / n),
            1 - len(set(lines)) / len(lines),
            chars[128:].sum() / size,
        )
    ]


def text_statistics(text_col: str) -> Column:
    """Column of the STATISTICS of a text column."""

    @F.arrow_udf("array<double>")
    def run(text: pa.Array) -> pa.Array:
        return pa.array([statistics(t or b"") for t in text.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    return run(text_col)


def fourier_features(stats: np.ndarray) -> np.ndarray:
    """Cosines whose products approximate exp(-|a - b|^2 / (2 WIDTH^2)), and a constant."""
    rng = np.random.default_rng(SEED)
    waves = rng.standard_normal((stats.shape[1], COSINES)) / WIDTH
    shift = rng.uniform(0, 2 * np.pi, COSINES)
    return np.hstack([np.sqrt(2 / COSINES) * np.cos(stats @ waves + shift), np.ones((len(stats), 1))])


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of y over increasing x: pools neighbours that are out of order."""
    pools: list[list[float]] = []  # mean, weight, first x, last x
    for at, value, w in zip(x, y, weight):
        pools.append([value, w, at, at])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, w, _, last = pools.pop()
            low = pools[-1]
            low[0] = (low[0] * low[1] + value * w) / (low[1] + w)
            low[1], low[3] = low[1] + w, last
    ends = [(end, pool[0]) for pool in pools for end in dict.fromkeys(pool[2:])]
    return np.array([e[0] for e in ends]), np.array([e[1] for e in ends])


@dataclass(frozen=True)
class QualityModel:
    """Ridge coefficients and the calibration curve of their scores."""

    ridge: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return fourier_features(stats) @ self.ridge

    def score(self, stats_col: Column) -> Column:
        """Score (0 to 1) of a column of text statistics."""

        @F.arrow_udf("double")
        def run(stats: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.raw_scores(_rows(stats)), self.raw, self.calibrated))

        return run(stats_col)


def fitting_rows(labelled: DataFrame, id_col: str, max_rows: int = MAX_LABELLED) -> DataFrame:
    """All rows, or above ``max_rows`` an even share: by id, so copies of a text are not in or out together."""
    share = max_rows / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64(id_col, F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000))
    return labelled


def fit(labelled: DataFrame, stats_col: str, good_col: str, id_col: str = "doc_id") -> QualityModel:
    """Fit on rows of (id, statistics, good as 0 or 1), or on an even share of very many."""
    labelled = fitting_rows(labelled.where(F.col(good_col).isNotNull()), id_col).select(
        F.col(stats_col).alias("stats"), F.col(good_col).cast("double").alias("good")
    )
    labelled = stored(labelled.repartition(PARTIAL_SUMS), "labelled-statistics")
    width = COSINES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            z = fourier_features(_rows(batch.column(0)))
            total += z.T @ np.hstack([z, batch.column(1).to_numpy()[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = labelled.coalesce(PARTIAL_SUMS).mapInArrow(sums, "sums binary").collect()
    total = sum((np.frombuffer(p["sums"]).reshape(width, width + 1) for p in parts), np.zeros((width, width + 1)))
    if not total[-1, -2]:
        return QualityModel(np.zeros(width), np.array([0.0]), np.array([0.5]))
    ridge = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(width), total[:, -1])
    raw = QualityModel(ridge, np.array([-1.0, 2.0]), np.array([-1.0, 2.0]))
    # At most 3001 rows: one for each rounded score.
    bins = (
        labelled.select(F.round(raw.score(F.col("stats")), 3).alias("raw"), "good")
        .groupBy("raw")
        .agg(F.avg("good").alias("good"), F.count("*").alias("n"))
        .orderBy("raw")
        .collect()
    )
    return QualityModel(ridge, *isotonic(*(np.array([b[c] for b in bins], dtype=float) for c in ("raw", "good", "n"))))


def learning_row(id_col: str = "doc_id") -> Column:
    """Four fifths of the ids; the others' labels are kept for measuring."""
    return F.crc32(F.col(id_col).cast("string")) % 5 != 0


def fit_documents(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on (doc_id, stats) and the ``labels`` table's learning rows."""
    good = labels.where(learning_row()).select("doc_id", "quality")
    return fit(stats.join(good, "doc_id"), "stats", "quality")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``."""
    docs = table(spark, base_dir, "documents")
    stats = stored(docs.select("doc_id", text_statistics("text").alias("stats")), "text-statistics")
    model = fit_documents(stats, table(spark, base_dir, "labels"))
    return stats.select(
        "doc_id", (~learning_row()).alias("held_out"), model.score(F.col("stats")).alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of a documents table that score MIN_SCORE or more."""
    stats = stored(docs.select("doc_id", text_statistics("text").alias("stats")), "text-statistics")
    model = fit_documents(stats, labels)
    return docs.where(model.score(text_statistics("text")) >= MIN_SCORE)
