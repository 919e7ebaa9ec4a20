"""Mixing sources to target weights.

The words of each source, its documents end to end in a fixed pseudorandom
order, are packed into blocks of one length.  A source's target is a number
of block slots.  Every slot draws its output shard, so the shards' counts of a
source are multinomial, and maps its number to a block through a permutation
of the source's blocks that changes with each pass.  Slots and documents then
meet by block index.  Nothing depends on how rows are partitioned, so reruns
agree, and no source, however large, is ever in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
CHUNK_DOCS = 20_000
MIN_CHUNKS = 512
SLOT_RUN = 10_000
#: Sources with fewer blocks than this get shorter ones, so that their share can be met closely.
LEAST_BLOCKS = 256
TURNS, WALKS = 4, 40


def _block_words() -> Column:
    """How many words a block of the row's source holds."""
    return F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS))).cast("bigint")


def _permuted(value: Column, n: Column, *keys: Column) -> Column:
    """A pseudorandom permutation, chosen by ``keys``, of the whole numbers under ``n``.

    The halves of the number are shifted by each other in turn, which permutes
    the least square that holds ``n``; numbers beyond ``n`` go on until they are
    back under it.  So few lie beyond that ``WALKS`` steps are enough.
    """
    side = F.ceil(F.sqrt(n.cast("double"))).cast("bigint")

    def once(v: Column) -> Column:
        halves = [F.floor(v / side).cast("bigint"), F.pmod(v, side)]
        for i in range(TURNS):
            halves = [halves[1], F.pmod(halves[0] + F.pmod(F.xxhash64(*keys, F.lit(i), halves[1]), side), side)]
        return halves[0] * side + halves[1]

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(value), lambda now, _: F.when(now < n, now).otherwise(once(now)))
    return F.pmod(walk, n)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of all sources from ``sizes`` (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3 in turn and share the
    total size.  None gets more than three times its size; the excess goes to
    the others by weight.  The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    weighed = sizes.withColumn("sid", F.row_number().over(order)).withColumn("weight", F.get(weights, F.pmod(F.col("sid") - 1, F.lit(len(WEIGHTS)))))
    most = MOST_PASSES * F.col("source_size")
    by_room = Window.orderBy(most / F.col("weight"), "sid")
    everyone = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(before), F.lit(0))
    others = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighed.withColumn("level", left / others).withColumn("room", most / F.col("weight"))
    level = F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "sid", "level"))).over(everyone)["level"]
    return shared.withColumn("target", F.least(most.cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select("source", "sid", "source_size", "target")


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """The output slots: (sid, shard, block), each block at most three times."""
    blocks = F.ceil(F.col("source_size") / _block_words())
    passes = F.floor(F.col("target") / F.col("source_size") + 1e-9)
    rest = F.round((F.col("target") - passes * F.col("source_size")) * blocks / F.col("source_size"))
    plan = sources.where("source_size > 0").select("sid", blocks.alias("blocks"), F.least(passes * blocks + rest, MOST_PASSES * blocks).cast("bigint").alias("slots"))
    plan = plan.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS))
    runs = plan.where("slots > 0").withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(SLOT_RUN).cast("bigint"))))
    last = F.least(F.col("first") + SLOT_RUN, F.col("slots")) - 1
    slots = runs.repartition("sid", "first").withColumn("slot", F.explode(F.sequence("first", last)))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    block = _permuted(F.pmod("slot", "blocks"), F.col("blocks"), F.lit(seed), F.col("sid"), turn)
    return slots.select("sid", F.pmod(F.xxhash64(F.lit(seed), "sid", "slot"), "shards").alias("shard"), block.alias("block"))


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed(docs: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan the mix of ``docs`` (doc_id, text, source).

    Returns two tables.  The first has a row for each input row: ``row``,
    doc_id, print (a hash of the text), source, sid, size, source_size, target.
    The second has the pieces that the mix takes: row, shard, first (word
    number from 0) and words.
    """
    sized = stored(docs.select("doc_id", "source", _words(F.col("text")).alias("size"), F.xxhash64("text").alias("print")), "sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    chunks = max(MIN_CHUNKS, sized.count() // CHUNK_DOCS)
    of = sources.withColumnRenamed("source", "_source")
    placed = sized.join(of, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn("chunk", F.pmod("place", F.lit(chunks)))
    own = Window.partitionBy("sid", "chunk").orderBy("place", "doc_id", "size", "print")
    numbered = placed.withColumn("n", F.row_number().over(own)).withColumn("within", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rows = stored(numbered.withColumn("row", F.struct("sid", "chunk", "n")), "rows")
    chunk_sizes = rows.groupBy("sid", "chunk").agg(F.sum("size").alias("of_chunk"))
    upto = Window.partitionBy("sid").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    starts = chunk_sizes.select("sid", "chunk", (F.sum("of_chunk").over(upto) - F.col("of_chunk")).alias("start"))
    offset = F.col("start") + F.col("within")
    spans = rows.where("size > 0").join(starts, ["sid", "chunk"]).select("row", "sid", "size", offset.alias("at"), _block_words().alias("of_block"))
    blocks = F.sequence(F.floor(F.col("at") / F.col("of_block")), F.floor((F.col("at") + F.col("size") - 1) / F.col("of_block")))
    parts = spans.withColumn("block", F.explode(blocks))
    first = F.greatest(F.col("block") * F.col("of_block") - F.col("at"), F.lit(0))
    last = F.least((F.col("block") + 1) * F.col("of_block") - F.col("at"), F.col("size"))
    pieces = parts.select("row", "sid", "block", first.alias("first"), (last - first).alias("words"))
    return rows, pieces.hint("merge").join(_slots(sources, seed), ["sid", "block"]).select("row", "shard", "first", "words")


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Returns doc_id, size (words of the text), source_size, target (of the row's
    source) and taken (repeats counted, at most three times the size), one row
    per input row.  Null texts have no words; a null source is a source of its
    own; other columns are ignored.
    """
    rows, pieces = mixed(docs)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.hint("merge").join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: what the mix takes of each document.

    A document comes once for each pass over it, up to three times, with the
    words that the pass takes and the white space behind them; ``n_chars``, if
    there is such a column, follows the text.  Rows that repeat doc_id and text
    are taken alike.
    """
    rows, pieces = mixed(docs)
    times = pieces.groupBy("row", "first", "words").agg(F.count("*").cast("int").alias("times"))
    passes = times.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times")))).groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"))
    plan = rows.select("row", "doc_id", "print").join(passes, "row").groupBy(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "pass").agg(F.first("parts").alias("_parts"))
    found = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_of"), F.xxhash64("text").alias("_hash"))
    found = found.join(plan, F.col("_of").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_print")))
    words = F.regexp_extract_all("_row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    text = F.get(F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(w, (p["first"] + 1).cast("int"), p["words"].cast("int")))), "")), F.lit(0))
    cut = found.select("_row", F.explode(F.array(text)).alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text")}
    return cut.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("_row")[c].alias(c) for c in docs.columns])
