"""Chat transcripts as one marked-up text that can be read back exactly.

A turn is written as ``<s>[INST]role[/INST]text</s>``. A text may itself hold such
control strings. Each turn is therefore rendered, parsed again and compared with its
source; while they differ, the conflicting strings are escaped by a backslash after
their first character (one more if they have some), which the parser takes away.

A conversation's text is its turns' texts in order. It stays one row per turn, so that a
conversation of any length needs no memory, and later steps can stream over it.

Null roles and texts are empty. Rows repeating a turn are kept; turns with equal numbers
are ordered by role, then text, and null numbers come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn; raises ValueError where the text isn't a transcript."""
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def recovers(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn's markup, escaped only if it would be read back differently."""
    written_role, written_text = role, text
    while not recovers(formatted := f"<s>[INST]{written_role}[/INST]{written_text}</s>", role, text):
        if (written_role, written_text) != (role, text):
            raise ValueError("escaping did not make the turn readable")
        written_role, written_text = escape(role), escape(text)
    return formatted


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as (conv_id, turn, formatted, loss_start, loss_end).

    The loss mask covers characters loss_start to loss_end of ``formatted``: the texts a
    model learns to write. It is empty in the other roles' turns.
    """

    @F.arrow_udf("formatted string, loss_start int, loss_end int")
    def run(roles: pa.Array, texts: pa.Array) -> pa.Array:
        formatted, starts, ends = [], [], []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            role, text = role or "", text or ""
            formatted.append(render(role, text))
            end = len(formatted[-1]) - len("</s>")
            starts.append(formatted[-1].index("[/INST]") + len("[/INST]") if role == LEARNED_ROLE else end)
            ends.append(end)
        kinds = pa.string(), pa.int32(), pa.int32()
        columns = [pa.array(c, k) for c, k in zip((formatted, starts, ends), kinds)]
        return pa.StructArray.from_arrays(columns, ["formatted", "loss_start", "loss_end"])

    return turns.select("conv_id", "turn", run("role", "text").alias("f")).select("conv_id", "turn", "f.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the masked text as parsed again.

    Streams over the sorted turns: memory holds one batch, however long a conversation.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, turns in groupby(rows(batches), key=lambda r: r[0]):
            n = loss_chars = size = 0
            all_turns, loss = hashlib.sha256(), hashlib.sha256()
            for _, text, start, end in turns:
                for role, said in parse(text):
                    all_turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                learned = unescape(text[start:end])
                loss.update(learned.encode())
                loss_chars, size = loss_chars + len(learned), size + len(text)
            out.append((conv_id, n, all_turns.hexdigest(), loss_chars, loss.hexdigest(), size))
            if len(out) == 1000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    conv_id = formatted.schema["conv_id"]
    schema = pa.schema(
        [("conv_id", pa.int64() if isinstance(conv_id.dataType, T.LongType) else pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    returns = f"conv_id {conv_id.dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, returns)
