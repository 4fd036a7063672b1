"""Row-level text operators: text values to lines, lines to cleaned lines and tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import clean_text, match_key, split_tokens_of, unix_breaks


def _others(df: DataFrame, exclude: str, keep: Sequence[str] | None) -> list[str]:
    return [c for c in df.columns if c != exclude] if keep is None else list(keep)


def text_to_lines(
    df: DataFrame,
    text_col: str = "text",
    *,
    keep: Sequence[str] | None = None,
    line_col: str = "line",
    line_no_col: str | None = "line_no",
) -> DataFrame:
    """One row per line of each non-null, non-empty text value, as if it were a file.

    One final CRLF, CR or LF is removed, then the text is cut at every CRLF, CR or LF;
    empty lines between breaks are kept. ``line_no`` counts lines from 1 within a text.
    Other columns (or ``keep``) are carried along.
    """
    keep = _others(df, text_col, keep)
    # The rewritten text is its own projection, so it is computed once per text.
    unix = df.where(F.col(text_col) != "").select(*keep, unix_breaks(text_col).alias("_unix"))
    pieces = F.split("_unix", "\n", -1)
    if line_no_col is None:
        return unix.select(*keep, F.explode(pieces).alias(line_col))
    return unix.select(*keep, F.posexplode(pieces).alias("_pos", line_col)).select(
        *keep, (F.col("_pos") + 1).cast("long").alias(line_no_col), line_col
    )


def clean_lines(df: DataFrame, line_col: str = "line", *, out_col: str = "cleaned") -> DataFrame:
    """Replace ``line_col`` by ``out_col``, the line with the deleted characters removed."""
    keep = [c for c in df.columns if c != line_col]
    return df.select(*keep, clean_text(line_col).alias(out_col))


def tokenize(
    df: DataFrame,
    line_col: str = "line",
    *,
    keep: Sequence[str] | None = None,
    token_col: str = "token",
    pos_col: str | None = "pos",
) -> DataFrame:
    """One row per token occurrence of each (raw) line: cleaned, then split on spaces.

    ``pos`` is the 1-based position of the token in its line. Null lines and lines
    made only of spaces give no rows; an empty cleaned line gives one empty token.
    """
    keep = _others(df, line_col, keep)
    cleaned = df.select(*keep, clean_text(line_col).alias("_cleaned"))
    return _explode_tokens(cleaned, keep, "_cleaned", token_col, pos_col)


def _explode_tokens(
    df: DataFrame, keep: list[str], cleaned_col: str, token_col: str, pos_col: str | None
) -> DataFrame:
    """Split a cleaned (or cleaned and folded) column into one row per token.

    The right-trimmed line is its own projection, so it is computed once per line;
    the split keeps inner and leading empty pieces and never yields trailing ones."""
    trimmed = df.select(*keep, cleaned_col, F.rtrim(cleaned_col).alias("_trimmed"))
    tokens = split_tokens_of(cleaned_col, "_trimmed")
    if pos_col is None:
        return trimmed.select(*keep, F.explode(tokens).alias(token_col))
    return trimmed.select(*keep, F.posexplode(tokens).alias("_pos", token_col)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(pos_col), token_col
    )


def with_match_key(df: DataFrame, col: str = "token", *, key_col: str = "key") -> DataFrame:
    """Add the case-folded key under which ``col`` matches word-list terms."""
    return df.withColumn(key_col, match_key(col))


def token_keys(
    df: DataFrame,
    line_col: str = "line",
    *,
    keep: Sequence[str] | None = None,
    key_col: str = "key",
) -> DataFrame:
    """One row per token occurrence holding only its match key.

    For counting, the original spelling of a token is not needed: the line is cleaned
    and case-folded once, then split, which gives the same keys as folding every token
    but does the string work once per line.
    """
    keep = _others(df, line_col, keep)
    # Separate projections, so no step re-evaluates the one before it.
    cleaned = df.select(*keep, clean_text(line_col).alias("_cleaned"))
    folded = cleaned.select(*keep, match_key("_cleaned").alias("_folded"))
    return _explode_tokens(folded, keep, "_folded", key_col, None)
