"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of each language.
The closer the language, the longer the phrases, so the language that needs the
fewest wins.  Suffix automata of the samples find the phrases in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.words import text_groups

#: Bytes of text learned for a language, and for all of them together.
SAMPLE, SAMPLES = 40_000, 800_000
#: Characters taken from one document of the sample, and how many more documents are drawn than needed.
EXCERPT, SPARE = 500, 4
#: Every so many bytes a new phrase begins, so that texts of any length are parsed in parallel.
PIECE = 256
UNKNOWN = "und"


def automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``, symbols under ``width``; state 0 is the start, and 0 means none."""
    nexts, link, length, last = [[0] * width], [-1], [0], 0
    for c in text:
        new, p = len(nexts), last
        nexts.append([0] * width)
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and not nexts[p][c]:
            nexts[p][c] = new
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if length[q] > length[p] + 1:
                short = len(nexts)
                nexts.append(nexts[q][:])
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = short
                while p >= 0 and nexts[p][c] == q:
                    nexts[p][c] = short
                    p = link[p]
                q = short
            link[new] = q
        last = new
    return np.array(nexts, np.int32)


def _squeezed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of lower-case texts with every run of ASCII non-letters as one space, and the new bounds."""
    data = np.where((data < 97) | ((data > 122) & (data < 128)), 32, data).astype(np.uint8)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


@dataclass
class Parser:
    """The automata of all languages in one table of transitions.

    A step that begins a phrase leads to where the phrase stands after its first
    byte, written as the complement, so it is negative.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    steps: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    def bits(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each group of texts, the code length of every text (rows) by every language (columns)."""
        for _, data, bounds in text_groups(texts):
            data, bounds = _squeezed(data, bounds)
            pieces = -(-np.diff(bounds) // PIECE)
            owner = np.repeat(np.arange(len(pieces)), pieces)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            at = bounds[owner] + nth * PIECE
            left = np.minimum(bounds[owner + 1] - at, PIECE)
            padded = np.concatenate([self.symbols[data], np.full(PIECE, self.width - 1, np.int32)])
            state = np.tile(self.starts, (len(owner), 1))
            phrases = np.zeros((len(owner), len(self.starts)), np.int32)
            for k in range(int(left.max(initial=0))):
                symbol = np.where(k < left, padded[at + k], self.width - 1)
                found = self.steps[state * self.width + symbol[:, None]]
                phrases += found < 0
                state = found ^ (found >> 31)
            total = np.zeros((len(pieces), len(self.starts)))
            np.add.at(total, owner, phrases)
            yield total * self.weights


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of ``samples``, (language, text) pairs; it is built once in a process."""
    texts = []
    for _, text in samples:
        data = np.frombuffer(text.lower().encode(), np.uint8)
        texts.append(_squeezed(data, np.array([0, len(data)]))[0])
    known = np.unique(np.concatenate(texts))
    width = len(known) + 2  # one more for other bytes, and one for the end of a piece
    symbols = np.full(256, len(known), np.int32)
    symbols[known] = np.arange(len(known))
    tables, starts, states = [], [], 0
    for text in texts:
        found = automaton(symbols[text].tolist(), width)
        first = np.where(found[0] > 0, found[0] + states, states)
        table = np.where(found > 0, found + states, ~first)
        table[0] = ~first
        table[:, -1] = np.arange(len(found)) + states
        tables.append(table)
        starts.append(states)
        states += len(found)
    weights = np.array([np.log2(len(t) + 1) for t in texts])
    return Parser([name for name, _ in samples], symbols, width, np.concatenate(tables).astype(np.int32).ravel(), np.array(starts, np.int32), weights)


def _remainder(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3))


def samples(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """A sample text of every language of ``docs`` (doc_id, text, lang), in order of language.

    It holds excerpts of at most ``SAMPLE`` bytes in all, from different texts
    drawn by their hash; languages share ``SAMPLES`` bytes.  Documents whose
    checksum leaves 1 when divided by 3 are held out.
    """
    texts = docs.where((_remainder(F.col("doc_id")) != 1) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.select(F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("print"), "text")
    counts = {r.lang: r.n for r in texts.groupBy("lang").agg(F.approx_count_distinct("print").alias("n")).collect()}
    if not counts:
        return ()
    size = min(SAMPLE, SAMPLES // len(counts))
    drawn = SPARE * -(-size // EXCERPT)
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, drawn / max(n, 1)))])
    chosen = texts.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    start = F.pmod("print", F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpts = chosen.select("lang", "print", F.substring("text", start, F.lit(EXCERPT)).alias("excerpt")).dropDuplicates(["lang", "print"])
    found: dict[str, list[str]] = {}
    for row in sorted(excerpts.collect()):
        found.setdefault(row.lang, []).append(row.excerpt)
    return tuple((name, " ".join(parts).encode()[:size].decode(errors="ignore")) for name, parts in sorted(found.items()))


def languages(docs: DataFrame) -> DataFrame:
    """The language of every row of ``docs`` (doc_id, text, lang), learned from the languages given.

    Returns doc_id, held_out (never learned from), lang_pred and score: by how
    much the language beats the next one, from 0 to 1.  Null texts and texts
    without a letter are ``und`` with score 0, as are all if no language is
    given.  Of tied languages the first by name wins.  A row without doc_id is
    not learned from either.  Repeated rows get the same answer, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(samples(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = parser(known.value) if known.value else None
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            for bits in model.bits(pc.utf8_lower(batch.column("text"))) if model else ():
                best = bits.argmin(axis=1)
                names += [model.languages[i] for i in best]
                low = np.sort(bits, axis=1)
                scores += (1 - low[:, 0] / np.maximum(low[:, 1], 1) if bits.shape[1] > 1 else np.ones(len(bits))).tolist()
            rest = len(batch) - len(names)
            columns = [pa.array(names + [UNKNOWN] * rest, pa.string()), pa.array(scores + [0.0] * rest, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("letters"), *columns], names=["doc_id", "letters", "lang", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = docs.select("doc_id", text.alias("text"), letters).mapInArrow(run, f"doc_id {kind}, letters boolean, lang string, score double")
    held_out = F.coalesce(_remainder(F.col("doc_id")) == 1, F.lit(False))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
