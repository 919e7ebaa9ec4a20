"""Groups of spelling variants: words that a single edit turns into one another.

Words that share the first or the last half of their letters are placed side by
side, and blocks of them are compared as matrices of code points.  With an edit
in one half, the other half is the same in both words, so no pair is missed and
few others are compared.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.graph import followed
from nimbus.llm.tables import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
MIN_LETTERS, MIN_COUNT = 5, 3
#: One in this many words loses a letter before it is counted.
NOISE = 97
PIECE = 1 << 20
FLUSH = 200_000
#: Rows of a block, and the most code points that comparing two blocks may touch.
BLOCK, CELLS = 128, 1 << 22
#: Words under one key beyond which they are dealt out over several tasks.
CROWD = 4096
NEAR = "word string, near string, near_n bigint"


def _runs(text: str) -> Iterator[list[str]]:
    """All runs of letters of ``text``, some at a time; none is cut."""
    at = 0
    while at < len(text):
        cut = NO_LETTER.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        yield LETTERS.findall(text, at, end)
        at = end


def noisy(word: str, seed: int) -> str:
    """``word``, or for one in ``NOISE`` by checksum, the word without one letter."""
    drawn = zlib.crc32(word.encode(), seed)
    if drawn % NOISE:
        return word
    at = drawn % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (doc_id, text): word, n.

    Only A-Z become lower case.  Words of ``MIN_LETTERS`` letters that occur
    ``MIN_COUNT`` times count.  Tasks count their own rows first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for name, text in zip(batch.column("name"), pc.ascii_lower(batch.column("text")), strict=True):
                seed = zlib.crc32(f"{name.as_py()}:".encode())
                for runs in _runs(text.as_py() or ""):
                    for word, n in Counter(runs).items():
                        if len(word) >= MIN_LETTERS:
                            found[noisy(word, seed)] += n
                    if len(found) > FLUSH:
                        yield flushed()
        yield flushed()

    parts = docs.select(F.col("doc_id").cast("string").alias("name"), F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n bigint")
    return parts.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


@dataclass
class Block:
    """Some words with their counts, the key each stands under, and their letters from both ends."""

    words: np.ndarray
    n: np.ndarray
    key: np.ndarray
    part: np.ndarray
    longer: np.ndarray
    last: np.ndarray
    size: np.ndarray
    ahead: np.ndarray
    back: np.ndarray


def _block(rows: pa.RecordBatch) -> Block:
    words = np.array(rows.column("word").to_pylist(), dtype=str)
    codes = words.view(np.uint32).reshape(len(words), -1).astype(np.uint8)  # no letter is beyond U+00FF
    size = np.char.str_len(words)
    at = size[:, None] - 1 - np.arange(codes.shape[1])
    back = np.where(at >= 0, np.take_along_axis(codes, np.maximum(at, 0), axis=1), 0).astype(np.uint8)
    return Block(words, *[rows.column(c).to_numpy(zero_copy_only=False) for c in ("n", "key", "part", "longer", "last")], size, codes, back)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The rows in their order, in blocks that are smaller where words are very long."""
    for batch in batches:
        at = 0
        while at < len(batch):
            rows = min(BLOCK, len(batch) - at)
            width = batch.column("longer")[at + rows - 1].as_py()
            rows = min(rows, max(1, int((CELLS / width) ** 0.5)))
            yield _block(batch.slice(at, rows))
            at += rows


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many code points each row of ``a`` and each row of ``b`` share before the first difference."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    return (a[:, None, :] != b[None, :, :]).argmax(axis=2)


def _single_edits(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``a`` and ``b`` under one key that differ by one letter added, removed or replaced.

    A pair that shares both halves is left to the key of the first half.
    """
    same = (a.key[:, None] == b.key) & ((a.part[:, None] != b.part) | (a.part[:, None] < 0))
    same &= np.maximum(a.size[:, None], b.size) == a.longer[:, None]
    if a is b:
        same = np.triu(same, 1)
    if not same.any():
        return np.zeros(0, int), np.zeros(0, int)
    ahead = _common(a.ahead, b.ahead)
    near = same & (ahead + _common(a.back, b.back) >= a.longer[:, None] - 1)
    near &= ~a.last[:, None] | (ahead < a.longer[:, None] // 2)
    return np.nonzero(near)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every near pair of words that stand under one key, in both directions.

    Rows come in order of key, so a block meets only those before it that end
    in the key it begins with.
    """
    waiting: list[Block] = []
    found: list[tuple] = []

    def flushed() -> pa.RecordBatch:
        columns = [np.concatenate(c) if c else [] for c in (list(zip(*found, strict=True)) or [[], [], []])]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["word", "near", "near_n"])

    for block in _blocks(batches):
        waiting = [w for w in waiting if w.key[-1] == block.key[0]]
        for other in (*waiting, block):
            i, j = _single_edits(other, block)
            if len(i):
                found.append((other.words[i], block.words[j], block.n[j]))
                found.append((block.words[j], other.words[i], other.n[i]))
        waiting.append(block)
        if len(found) > 2 * BLOCK:
            yield flushed()
    yield flushed()


def _placed(words: DataFrame) -> DataFrame:
    """Each word under the keys of its first and last half, for partners as long as it or one letter longer or shorter.

    Words under a crowded key are dealt into parts; every two parts meet under a
    key of their own, so no task gets them all.
    """
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1))
    halves = words.select("word", "n", longer.alias("longer")).withColumn("last", F.explode(F.array(F.lit(False), F.lit(True))))
    size = F.floor(F.col("longer") / 2).cast("int")
    half = F.when(F.col("last"), F.expr("right(word, cast(floor(longer / 2) as int))")).otherwise(F.substring("word", F.lit(1), size))
    keyed = halves.withColumn("key", F.xxhash64("longer", "last", half))
    crowds = keyed.groupBy("key").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts")).where("parts > 1")
    dealt = keyed.join(stored(crowds, "crowded-keys"), "key", "left")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    met = dealt.withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    pair = F.when(F.col("parts").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    part = F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int"))
    return met.select("word", "n", pair.alias("key"), part.alias("part"), "longer", "last")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) a single edit apart, in both directions: word, near, near_n."""
    return _placed(words).repartition("key").sortWithinPartitions("longer", "key").mapInArrow(_compared, NEAR)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling that each word of ``docs`` (doc_id, text) is a variant of.

    Returns word, form (its most frequent near word, if at least twice as
    frequent; the smallest when tied; else null), root (the end of the chain of
    forms), n (occurrences), n_near (near words) and form_n.  Null and empty
    texts have no words, repeated rows count again, a null doc_id counts as
    such, and other columns are ignored.
    """
    words = stored(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    wins = -F.col("best.less") >= 2 * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(wins, F.col("best.form")).alias("form"), F.when(wins, -F.col("best.less")).alias("form_n")
    )
    judged = stored(judged, "forms")
    # A form is at least twice as frequent as its word, so chains are short.
    roots = followed(judged.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("to"))).toDF("word", "root")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
