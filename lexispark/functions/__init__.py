"""Column expressions used by the operators."""

from lexispark.functions.text import (
    DELETED_CHARACTERS,
    clean_text,
    line_pieces,
    match_key,
    split_tokens,
    unmatchable_reason,
    utc_day,
)

__all__ = [
    "DELETED_CHARACTERS",
    "clean_text",
    "line_pieces",
    "match_key",
    "split_tokens",
    "unmatchable_reason",
    "utc_day",
]
