"""Column expressions for cleaning, splitting and case-folding corpus text.

Everything here is a built-in Spark SQL expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters deleted from every corpus line before it is split: the double
# quote and U+002C through U+003B, that is  " , - . / 0-9 : ;  (17 characters).
DELETED_CHARACTERS = '",-./0123456789:;'

# The same 17 characters as a regular-expression character class; a compiled class is
# cheaper per row than a character-by-character translation table.
DELETED_CLASS = r'[",\-./0-9:;]'

# Tokens are separated by single U+0020 spaces and by nothing else.
TOKEN_SEPARATOR = " "

# Characters whose fold (lower case of the simple upper case, one character at a time)
# differs from their plain lower case, and that fold, position by position:
#   µ ı ſ ͅ ς ϐ ϑ ϕ ϖ ϰ ϱ ϵ ᲀ ᲁ ᲂ ᲃ ᲄ ᲅ ᲆ ᲇ ᲈ ẛ ι(U+1FBE)
#   μ i s ι σ β θ φ π κ ρ ε в д о с т т ъ ѣ ꙋ ṡ ι(U+03B9)
FOLD_FROM = "\u00b5\u0131\u017f\u0345\u03c2\u03d0\u03d1\u03d5\u03d6\u03f0\u03f1\u03f5\u1c80\u1c81\u1c82\u1c83\u1c84\u1c85\u1c86\u1c87\u1c88\u1e9b\u1fbe"
FOLD_TO = "\u03bc\u0069\u0073\u03b9\u03c3\u03b2\u03b8\u03c6\u03c0\u03ba\u03c1\u03b5\u0432\u0434\u043e\u0441\u0442\u0442\u044a\u0463\ua64b\u1e61\u03b9"

# U+0130 (capital I with dot above) lower-cases to two characters in full case mapping;
# its one-character fold is a plain i.
DOTTED_CAPITAL_I = "\u0130"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Delete the 17 punctuation and digit characters; nothing is replaced by a space."""
    return F.regexp_replace(_col(c), DELETED_CLASS, "")


def split_tokens(cleaned: Column | str) -> Column:
    """Array of the tokens of an already cleaned line, split on single spaces.

    Trailing empty pieces are dropped while leading and inner ones stay, so a line made
    only of spaces gives no token, an empty line gives one empty token and a null line
    gives null (no tokens).
    """
    cleaned = _col(cleaned)
    trimmed = F.rtrim(cleaned)
    return F.when((cleaned == "") | (trimmed != ""), F.split(trimmed, TOKEN_SEPARATOR, -1))


def split_tokens_of(cleaned: Column | str, trimmed: Column | str) -> Column:
    """``split_tokens`` for a cleaned line whose right-trimmed form is already at hand."""
    cleaned, trimmed = _col(cleaned), _col(trimmed)
    return F.when((cleaned == "") | (trimmed != ""), F.split(trimmed, TOKEN_SEPARATOR, -1))


def match_key(c: Column | str) -> Column:
    """Case fold under which two strings match: equal length and, at each position,
    equal characters or characters with the same lower case of their upper case.

    ASCII values take the fast plain ``lower``; others get the exact per-character fold.
    The fold never adds or removes a space, so folding a whole line and then splitting it
    gives the same keys as splitting first.
    """
    c = _col(c)
    exact = F.translate(F.lower(F.translate(c, DOTTED_CAPITAL_I, "i")), FOLD_FROM, FOLD_TO)
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(exact)


def without_final_break(text: Column | str) -> Column:
    """The text without one final CRLF, CR or LF."""
    text = _col(text)
    return (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), F.length(text) - 2))
        .when(text.endswith("\n") | text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1))
        .otherwise(text)
    )


def unix_breaks(text: Column | str) -> Column:
    """The text without one final line terminator and with every remaining CRLF and
    lone CR rewritten as LF.

    Rewriting CRLF first and then lone CR pairs breaks exactly as reading CRLF, CR or
    LF from left to right does, so cutting the result at LF cuts the original at every
    terminator, with a plain single-character split instead of a regular expression."""
    return F.replace(F.replace(without_final_break(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def line_pieces(text: Column | str) -> Column:
    """Array of the lines of a text value: one final terminator removed, then cut at
    every CRLF, CR or LF, keeping empty lines."""
    return F.split(unix_breaks(text), "\n", -1)


def unmatchable_reason(term: Column | str) -> Column:
    """Why a word-list entry can never equal a token, or null if it can.

    Tokens never hold a space or one of the deleted characters.
    """
    term = _col(term)
    return (
        F.when(F.instr(term, TOKEN_SEPARATOR) > 0, F.lit("space"))
        .when(F.translate(term, DELETED_CHARACTERS, "") != term, F.lit("deleted_character"))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
