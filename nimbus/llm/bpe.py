"""Byte-level BPE over whole texts: encoding to token ids and exact decoding.

Most words are short, so a word's merge state is two small lists: the
boundaries of its parts and the rank of each neighbouring pair.  The lowest
rank is found by a scan, its boundary deleted, and the two ranks beside it
renewed.  Only words over ``LONG`` bytes use a heap instead, with equal results.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions, then runs of letters, digits or other signs with up to one space before, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
LONG = 200
SLICE = 256
CACHED_WORDS = 250_000
_NONE = 1 << 60


def _printable() -> dict[str, int]:
    """The character that stands for each byte in a tokenizer file: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Vocabulary and merges of a byte-level BPE tokenizer file, with a bounded cache of words."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        byte_of = _printable()
        raw = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {raw(token): i for token, i in model["model"]["vocab"].items() if all(c in byte_of for c in token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        # Every merge makes a token of its own, so the merged bytes name the pair; the low bits hold the left part's length.
        self.rank_of = {a + b: rank << 8 | len(a) for rank, (a, b) in enumerate((raw(a), raw(b)) for a, b in pairs)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.cache: dict[str, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"cache": {}}

    def merged(self, word: bytes) -> list[bytes]:
        """The parts of ``word`` when no merge is left; of equal ranks the leftmost goes first."""
        if len(word) > LONG:
            return self._merged_by_heap(word)
        rank_of = self.rank_of.get
        bounds = list(range(len(word) + 1))
        ranks = [rank_of(word[i : i + 2], _NONE) for i in range(len(word) - 1)]
        ranks.append(_NONE)
        while (low := min(ranks)) != _NONE:
            i = ranks.index(low)
            del bounds[i + 1], ranks[i]
            for j in (i, i - 1):
                if 0 <= j < len(bounds) - 2:
                    rank = rank_of(word[bounds[j] : bounds[j + 2]], _NONE)
                    ranks[j] = rank if rank & 255 == bounds[j + 1] - bounds[j] else _NONE
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merged_by_heap(self, word: bytes) -> list[bytes]:
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                left, right = parts[i], parts[after[i]]
                rank = self.rank_of.get(left + right, _NONE)
                if rank & 255 == len(left):
                    heapq.heappush(heap, (rank, i, left, right))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> array:
        out = array("i")
        pieces = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for piece in pieces:
            if piece in self.special:
                out.append(self.special[piece])
                continue
            for word in _WORD.findall(piece):
                found = self.cache.get(word)
                if found is None:
                    found = array("i", [self.ids[p] for p in self.merged(word.encode())]).tobytes()
                    if len(word) <= LONG:
                        if len(self.cache) >= CACHED_WORDS:
                            self.cache.clear()
                        self.cache[word] = found
                out.frombytes(found)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_WORD = regex.compile(WORDS)


def load(spark: SparkSession, path: str | None = None):
    """Read a tokenizer file once and share it with all tasks (a few MB, whatever the input).

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(Tokenizer(f.read()))


def _extended(rows: DataFrame, *steps) -> DataFrame:
    """``rows`` with a column for each step (source, name, type, convert), replacing any of that name.

    Results leave the task after every ``SLICE`` rows, so it never holds those of a whole batch.
    """
    others = rows.drop(*[name for _, name, _, _ in steps])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                for source, name, _, convert in steps:
                    columns[name] = convert(columns[source])
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    added = [T.StructField(name, kind) for _, name, kind, _ in steps]
    return others.mapInArrow(run, T.StructType([*others.schema.fields, *added]))


def _encoding(tokenizer):
    def encode(texts: pa.Array) -> pa.Array:
        values, ends = array("i"), [0]
        for text in texts:
            values.extend(tokenizer.value.encode(text.as_py() or ""))
            ends.append(len(values))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32) if values else [], pa.int32()))

    return "text", "token_ids", T.ArrayType(T.IntegerType()), encode


def _decoding(tokenizer):
    def decode(ids: pa.Array) -> pa.Array:
        # Only one text's ids at a time become Python numbers, which take nine times the room.
        bounds, values = ids.offsets.to_pylist(), ids.values.to_numpy(zero_copy_only=False)
        return pa.array([tokenizer.value.decode(values[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())

    return "token_ids", "decoded", T.StringType(), decode


def encoded(docs: DataFrame, tokenizer) -> DataFrame:
    """``docs`` with the column ``token_ids`` (array<int>) for the whole text; empty for null.

    A column of that name is replaced; all rows and other columns stay.
    """
    return _extended(docs, _encoding(tokenizer))


def decoded(tokens: DataFrame, tokenizer) -> DataFrame:
    """``tokens`` with the column ``decoded``: the text of ``token_ids``; empty for null."""
    return _extended(tokens, _decoding(tokenizer))


def recoded(docs: DataFrame, tokenizer) -> DataFrame:
    """``docs`` with ``token_ids`` as by ``encoded`` and, from these, ``decoded``, in one pass."""
    return _extended(docs, _encoding(tokenizer), _decoding(tokenizer))


def round_trip(docs: DataFrame, tokenizer) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``docs`` (doc_id, text)."""
    return recoded(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
