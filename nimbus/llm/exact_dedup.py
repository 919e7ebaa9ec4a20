"""Exact duplicates through an exchange of compressed fingerprints.

Only short fingerprints of the texts travel at first: each task sorts those of
its rows and sends them to the owners of the fingerprint ranges, Golomb-Rice
coded.  An owner finds the fingerprints that came more than once; these become
a bitmap of bounded size that goes back to all tasks.  Only the texts that hit
a set bit are shuffled, and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import slot_masks, stored, with_mask

PRINT_BITS = 48
OWNER_ROWS = 1_000_000
MIN_OWNERS = 64
_MESSAGE = "owner int, n int, k int, quotients binary, remainders binary"


def golomb_encode(values: np.ndarray, k: int) -> tuple[bytes, bytes]:
    """Sorted uint64 values as gaps: quotients by 2**k in unary, remainders in k bits."""
    gaps = np.diff(values, prepend=np.uint64(0))
    quotients = np.zeros(int((gaps >> np.uint64(k)).sum()) + len(gaps), np.uint8)
    quotients[np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1] = 1
    bits = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(quotients).tobytes(), np.packbits(bits.astype(np.uint8)).tobytes()


def golomb_decode(n: int, k: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The sorted values that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8))[: n * k].reshape(n, k).astype(np.uint64)
    low = (bits << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((high << np.uint64(k)) | low, dtype=np.uint64)


def _messages(owners: int):
    width = -(-(1 << PRINT_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [b.column(0).to_numpy(zero_copy_only=False).astype(np.uint64) for b in batches]
        values, counts = np.unique(np.concatenate(prints) if prints else np.zeros(0, np.uint64), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))  # twice is enough to show a repeat
        to, at = np.unique(values // np.uint64(width), return_index=True)
        rows = []
        for owner, first, last in zip(to, at, [*at[1:], len(values)][: len(at)], strict=True):
            own = values[first:last] - owner * np.uint64(width)
            k = max(1, int(np.log2(width / len(own))))
            rows.append((int(owner), len(own), k, *golomb_encode(own, k)))
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names=["owner", "n", "k", "quotients", "remainders"])

    def own(messages: pa.Table) -> pa.Table:
        owner = messages.column("owner")[0].as_py()
        lists = [golomb_decode(*(m[c] for c in ("n", "k", "quotients", "remainders"))) for m in messages.to_pylist()]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        return pa.table({"print": pa.array((values[counts > 1] + np.uint64(owner * width)).astype(np.int64))})

    return send, own


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _print(digest: str) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit((1 << PRINT_BITS) - 1))


def repeated_prints(digests: DataFrame) -> DataFrame:
    """The fingerprints that more than one row of ``digests`` (digest) has."""
    owners = max(MIN_OWNERS, digests.count() // OWNER_ROWS)
    send, own = _messages(owners)
    messages = digests.select(_print("digest").alias("print")).mapInArrow(send, _MESSAGE)
    return messages.groupBy("owner").applyInArrow(own, "print bigint")


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Digests of all rows, all rows marked as suspect or not, and the groups of equal texts."""
    digests = stored(docs.select("doc_id", _digest(F.col("text")).alias("digest")), "digests")
    repeated = stored(repeated_prints(digests), "repeated-prints")
    masks, slots = slot_masks(repeated.withColumn("m", F.lit(1)), "print", "m", repeated.count())
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"), _digest(F.col("text")).alias("digest"))
    rows = with_mask(rows, _print("digest"), masks, slots, "suspect")
    texts = rows.where("suspect != 0").groupBy("digest", F.coalesce("text", F.lit("")).alias("text")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    one = F.when(F.count("*") == 1, F.max("keep_id")).otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("bigint"))
    groups = texts.groupBy(F.col("digest").alias("_digest")).agg(one.alias("keep_id"), F.sum("n").alias("group_size")).where("group_size > 1")
    return digests, rows, stored(groups, "equal-texts")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text).

    Returns doc_id, keep_id (the largest doc_id with that text), group_size,
    kept and text_sha256, one row per input row.  Null counts as the empty
    text.  Rows that repeat the kept doc_id and text are all marked as kept; a
    null doc_id is kept only in a group without any other.
    """
    digests, _, groups = _groups(docs.select("doc_id", "text"))
    joined = digests.join(groups, F.col("digest") == F.col("_digest"), "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_deduplicated(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text: that with the largest doc_id, with its columns.

    Of rows that repeat both doc_id and text, any one stays.
    """
    _, rows, groups = _groups(docs)
    keepers = rows.where("suspect != 0").join(groups, F.col("digest") == F.col("_digest"), "left")
    single = keepers.where("group_size IS NULL").select("_row")
    repeated = keepers.where("group_size IS NOT NULL AND doc_id <=> keep_id").dropDuplicates(["digest"]).select("_row")
    return rows.where("suspect = 0").select("_row").union(single).union(repeated).select("_row.*")
