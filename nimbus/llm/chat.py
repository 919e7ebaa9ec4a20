"""Chat formatting: conversations as marked-up text with a loss mask.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  A batch of turns is
assembled by columns: segment lengths give offsets, and each column's bytes
are copied with one scatter into the buffer of the resulting Arrow array.

``<|`` never remains inside a text: between ``<`` and ``|`` one backslash is
added, also where there are some already, so unescaping takes one away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = "conv_id bigint, turn bigint, formatted string, loss_from int, loss_to int"
SUMMARY = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
GROUP_BYTES = 1 << 20


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    return regex.sub(r"<\\(\\*)\|", r"<\1|", text)


def _scatter(out: np.ndarray, at: np.ndarray, column: pa.Array) -> np.ndarray:
    """Copy each string of ``column`` to its offset in ``out``; returns the offsets behind them."""
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lengths, first = np.diff(bounds), 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
        part = data[bounds[first] : bounds[last]]
        if last == first + 1:
            out[at[first] : at[first] + len(part)] = part
        else:
            out[np.repeat(at[first:last] - bounds[first:last], lengths[first:last]) + np.arange(bounds[first], bounds[last])] = part
        first = last
    return at + lengths


def assembled(columns: list[pa.Array | str], n: int) -> pa.Array:
    """One string per row, made of the row's value in each column; a plain string is the same for all rows."""
    columns = [pa.array([c] * n, pa.large_string()) if isinstance(c, str) else c.cast(pa.large_string()) for c in columns]
    lengths = sum((np.diff(np.frombuffer(c.buffers()[1], np.int64)[c.offset : c.offset + n + 1]) for c in columns), np.zeros(n, np.int64))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(bounds[-1], np.uint8)
    at = bounds[:-1]
    for c in columns:
        at = _scatter(out, at, c)
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(bounds), pa.py_buffer(out)])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        role = pc.replace_substring(pc.replace_substring(pc.fill_null(batch.column("role"), ""), "\\", "\\\\"), "\n", "\\n")
        role, text = escaped(role), escaped(pc.fill_null(batch.column("text"), ""))
        formatted = assembled([START, role, "\n", text, END], n).cast(pa.string())
        begin = pc.add(pc.utf8_length(role), len(START) + 1)
        taught = pc.if_else(pc.equal(role, "assistant"), pc.utf8_length(text), 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), formatted, begin.cast(pa.int32()), pc.add(begin, taught).cast(pa.int32())],
            names=["conv_id", "turn", "formatted", "loss_from", "loss_to"],
        )


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Every row of ``conversations`` (conv_id, turn, role, text) as marked-up text.

    Returns conv_id, turn, formatted, and the code points ``loss_from`` to
    ``loss_to`` of ``formatted`` that count towards the loss: the text of an
    assistant turn, nothing of others.  A conversation is the concatenation of
    its turns in order.  Null roles and texts are empty; other columns are
    ignored.  No row leaves its task, so a conversation of any length will do.
    """
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(_format, TURN)


def _read(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    head, text = formatted.removeprefix(START).removesuffix(END).split("\n", 1)
    role = regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(head))
    return role, unescaped(text)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in SUMMARY.split(", ")]
    now = None

    def row() -> list:
        return [now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]]

    for batch in batches:
        done = []
        for conv, _, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now[0] != conv:
                if now is not None:
                    done.append(row())
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = _read(formatted)
            taught = unescaped(formatted[start:end])
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            now[3] += len(taught)
            now[4].update(taught.encode())
            now[5] += len(formatted)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], _ARROW)
    if now is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row(), strict=True))], _ARROW)


_ARROW = pa.schema([(c.split(" ")[0], pa.string() if "string" in c else pa.int64()) for c in SUMMARY.split(", ")])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back: counts and digests of each conversation.

    Turns are read in order of turn, then of their formatted text.  They stream
    through running digests, so a conversation never has to fit in memory.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_summarise, SUMMARY)
