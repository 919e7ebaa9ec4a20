"""Reading inputs, keeping intermediate tables, and bounded membership filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus import workspace

SLOTS_PER_CHUNK = 1024
MAX_SLOTS = 1 << 23
ROW_GROUP = 1 << 24
BATCH_BYTES = 1 << 22


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Let tasks of this session pass rows to Python in batches of a few MB, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and the sizes of the written files guide the joins that follow.  Row groups
    are small, since a task holds a whole one while it writes or reads texts.
    """
    spark = df.sparkSession
    path = workspace.run_dir(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slot_masks(keys: DataFrame, key: str, mask: str, expected: int) -> tuple[DataFrame, int]:
    """A filter table over ``keys``: which mask bits may hold for a 64-bit key.

    Keys fall into slots by their value; a slot holds the bitwise OR of the
    int masks of its keys.  There are about 16 slots for each expected key
    and at most ``MAX_SLOTS`` (32 MB), so the table can be broadcast whatever
    the input.  A look-up never misses a key; the more keys share slots, the
    more others pass, so an exact test has to follow.  Returns the table and its
    number of slots, both for ``with_mask``.
    """
    slots = SLOTS_PER_CHUNK
    while slots < min(MAX_SLOTS, 16 * max(1, expected)):
        slots *= 2
    slot = F.pmod(F.col(key), F.lit(slots))
    per_slot = keys.groupBy(slot.alias("slot")).agg(F.bit_or(F.col(mask).cast("int")).alias("bits"))
    chunks = per_slot.groupBy((F.col("slot") / SLOTS_PER_CHUNK).cast("int").alias("_chunk")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.pmod("slot", F.lit(SLOTS_PER_CHUNK)).cast("int"), "bits"))).alias("_of")
    )
    masks = F.transform(F.sequence(F.lit(0), F.lit(SLOTS_PER_CHUNK - 1)), lambda i: F.coalesce(F.element_at("_of", i), F.lit(0)))
    return chunks.select("_chunk", masks.alias("_masks")), slots


def with_mask(rows: DataFrame, key: Column, masks: DataFrame, slots: int, name: str) -> DataFrame:
    """``rows`` with the int column ``name``: the mask bits that may hold for ``key``."""
    slot = F.pmod(key, F.lit(slots))
    kept = rows.columns
    looked_up = rows.withColumn("_slot", slot).join(
        F.broadcast(masks), (F.col("_slot") / SLOTS_PER_CHUNK).cast("int") == F.col("_chunk"), "left"
    )
    found = F.coalesce(F.get(F.col("_masks"), F.pmod("_slot", F.lit(SLOTS_PER_CHUNK)).cast("int")), F.lit(0))
    return looked_up.select(*[rows[c] for c in kept], found.alias(name))


def without(docs: DataFrame, ids: DataFrame, expected: int) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids`` (one column).

    Only rows whose slot holds such an id are shuffled for the exact test; the
    texts of all others stay where they are.  A null doc_id is never removed.
    """
    ids = ids.toDF("_id")
    masks, slots = slot_masks(ids.select(F.xxhash64("_id").alias("k"), F.lit(1).alias("m")), "k", "m", expected)
    rows = with_mask(docs.select(F.col("doc_id").alias("_of"), F.struct(*docs.columns).alias("_row")), F.xxhash64("_of"), masks, slots, "_maybe")
    tested = rows.where("_maybe != 0").join(ids, F.col("_of") == F.col("_id"), "left_anti")
    return rows.where("_maybe = 0").unionByName(tested).select("_row.*")
