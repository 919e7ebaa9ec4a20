"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, union-find."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.graph import connected_components
from nimbus.llm.tables import slot_masks, small_batches, stored, with_mask, without
from nimbus.llm.words import mix, shingles, text_groups, word_hashes

WORDS = 5
SIMILAR = 75
#: Texts at the limit of 0.75 share none of 32 bands of 4 values in 5 of a million cases.
BANDS, ROWS = 32, 4
SMALL = 10
#: Classes of a family that ask and that answer in one task.
ASKING, MEMBERS = 512, 4096
#: Of a signature's 128 lowest bits, two texts at the limit differ in 16 on average, and in more than this in one of ten million cases.
MOST_BITS = 38
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def superminhash(elements: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """The SuperMinHash signatures of ``sets`` sets, a row of ``size`` values each.

    ``owner`` names the set of each element.  An element draws, from its own
    random stream, a permutation of the slots; at rank j it offers its slot the
    value j plus a fraction, and the least offer stands.  Ranks are taken in
    turn for all elements at once; a set is done when each slot holds a value
    of a rank already passed, since later ones can only be larger.
    """
    best = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    order, state = None, elements
    for j in range(size):
        state = mix(state + _STEP)
        pick = j + (((state & _LOW) * np.uint64(size - j)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(pick))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, j]
        np.minimum.at(best, owner * size + slot, (np.uint64(j) << np.uint64(32)) | (state >> np.uint64(32)))
        todo = best.reshape(sets, size).max(axis=1) >= np.uint64((j + 1) << 32)
        rest = todo[owner]
        if not rest.any():
            break
        owner, state = owner[rest], state[rest]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (len(owner), 1))
            order[np.arange(len(owner)), pick[rest]] = 0
        else:
            order = order[rest]
    return best.reshape(sets, size)


def _sets(texts: pa.Array):
    """For each group of texts: the index of the first, and the shingle set of each."""
    for first, data, bounds in text_groups(texts):
        words, at = word_hashes(data, bounds, lower=True)
        yield first, [shingles(words[at[i] : at[i + 1]], WORDS) for i in range(len(bounds) - 1)]


def _key(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


SIGNATURE = "n bigint, key binary, bands array<bigint>, bits array<bigint>"
SHINGLE_SET = "key binary, shingles array<bigint>"
PIECE = 1 << 16


def _signed(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set; elements go in pieces, whose signatures merge by their minima."""
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    best = superminhash(elements[:PIECE], owner[:PIECE], len(sets), BANDS * ROWS)
    for at in range(PIECE, len(elements), PIECE):
        np.minimum(best, superminhash(elements[at : at + PIECE], owner[at : at + PIECE], len(sets), BANDS * ROWS), out=best)
    return best


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values.view(np.int64).ravel()))


def _signature(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size and digest of each shingle set, its band keys, and the lowest bit of each signature value."""
    signed = _signed(sets)
    folded = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(sets), 1), np.uint64)
    for row in range(ROWS):
        folded = mix(folded * _STEP + signed.reshape(len(sets), BANDS, ROWS)[:, :, row])
    bits = np.packbits((signed & np.uint64(1)).astype(np.uint8), axis=1)
    sizes, keys = pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.binary())
    return [sizes, keys, _lists(folded, [BANDS] * len(sets)), _lists(bits, [BANDS * ROWS // 64] * len(sets))]


def _shingle_set(sets: list[np.ndarray]) -> list[pa.Array]:
    """Digest and members of each shingle set."""
    return [pa.array([_key(s) for s in sets], pa.binary()), _lists(np.concatenate(sets), [len(s) for s in sets])]


def _of_texts(docs: DataFrame, describe, columns: str) -> DataFrame:
    """doc_id of every row of ``docs`` (doc_id, text) with what ``describe`` says of its shingle set.

    Results leave the task after each small group of texts, so it never holds
    the shingles of a whole batch.
    """
    names = ["doc_id", *[c.split(" ")[0] for c in columns.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _sets(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sets)), *describe(sets)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, {columns}")


def _likely(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) without those whose signatures are far too different."""
    sides = [classes.select(F.col("node").alias(x), F.col("bits").alias(f"bits_{x}")) for x in ("a", "b")]
    differ = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(BANDS * ROWS // 64)), F.lit(0))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(differ <= MOST_BITS).select(*pairs.columns)


def _sets_of(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """The full shingle sets of the classes in ``nodes`` (node): node, shingles.

    They are computed anew from the texts of one document per class.
    """
    wanted = stored(nodes.distinct().join(classes.select("node", "key", "rep"), "node"), "wanted")
    masks, slots = slot_masks(wanted.select(F.xxhash64("rep").alias("k"), F.lit(1).alias("m")), "k", "m", wanted.count())
    rows = with_mask(docs.select("doc_id", "text"), F.xxhash64("doc_id"), masks, slots, "maybe").where("maybe != 0")
    sets = _of_texts(rows, _shingle_set, SHINGLE_SET)
    return sets.join(wanted, (sets.key == wanted.key) & sets.doc_id.eqNullSafe(wanted.rep)).select("node", "shingles")


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    sets = _sets_of(docs, classes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    first = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = first.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    counted = both.select("a", "b", common.alias("n"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return stored(counted.where(100 * F.col("n") >= SIMILAR * (F.col("total") - F.col("n"))).select("a", "b"), "links")


def _met(placed: DataFrame) -> DataFrame:
    """Pairs (a < b) of nodes under one key: all in a small group, else each with the key's hub.

    ``placed`` holds key, node, and the key's hub and number of nodes.
    """
    star = placed.where(f"size > {SMALL} AND hub != node").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
    groups = placed.where(f"size <= {SMALL}").groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("of"))
    later = F.explode(F.expr("flatten(transform(of, (a, i) -> transform(slice(of, i + 2, size(of)), b -> struct(a, b))))"))
    return star.union(groups.select(later.alias("p")).select("p.a", "p.b"))


def _sizes(members: DataFrame, hub: Column) -> DataFrame:
    return members.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("size")).where("size > 1")


def _joined(of: DataFrame, links: DataFrame) -> DataFrame:
    """``of`` (node, component) after more ``links`` (a, b) between nodes."""
    for side in ("a", "b"):
        links = links.join(of.select(F.col("node").alias(side), F.col("component").alias("c")), side, "left").withColumn(side, F.coalesce("c", side)).drop("c")
    merged = stored(connected_components(links.select("a", "b")), "merged")
    single = merged.select("node", F.col("node").alias("component")).join(of.select("node"), "node", "left_anti")
    known = of.select("node", "component").union(single)
    return stored(known.join(merged.toDF("component", "c"), "component", "left").select("node", F.coalesce("c", "component").alias("component")), "settled")


class Asking:
    """Shingle sets that look for similar ones in other components."""

    def __init__(self, node: np.ndarray, component: np.ndarray, sets: list[np.ndarray]):
        self.node, self.component = node, component
        self.size = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], np.repeat(np.arange(len(sets)), self.size)[order]

    def linked(self, found: np.ndarray, component: int) -> np.ndarray:
        """Which sets are similar enough to ``found`` and not in its component."""
        first, last = np.searchsorted(self.values, found, "left"), np.searchsorted(self.values, found, "right")
        many = last - first
        at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(self.owner[at], minlength=len(self.size))
        return np.flatnonzero((100 * common >= SIMILAR * (self.size + len(found) - common)) & (self.component != component))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between components, for rows in order of ``cell`` in which those that ask come first.

    Of all links between a class and a component, one per batch is enough.
    """
    cell, parts, asking = None, [], None
    for batch in batches:
        node, component, cells, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "component", "cell", "asks"))
        shingles, links = batch.column("shingles"), {}
        for r in range(len(batch)):
            if cells[r] != cell:
                cell, parts, asking = cells[r], [], None
            found = shingles[r].values.to_numpy()
            if asks[r]:
                parts.append((node[r], component[r], found))
            elif parts:
                if asking is None:
                    nodes, components, sets = zip(*parts, strict=True)
                    asking = Asking(np.array(nodes), np.array(components), list(sets))
                for i in asking.linked(found, component[r]):
                    links[asking.node[i], component[r]] = node[r]
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array(list(links.values()), pa.int64())], names=["a", "b"])


def _settled(docs: DataFrame, classes: DataFrame, placed: DataFrame, of: DataFrame) -> DataFrame:
    """``of`` (node, component) with all components joined that have a link within a crowded bucket.

    Classes whose crowded buckets overlap form a family.  Within it, those
    outside its largest component are compared with everyone, on full shingle
    sets.  Tasks each get some of those that ask and some of the members, and
    return links only, so neither memory nor rows grow with the pairs.
    """
    rows = placed.where(f"size > {SMALL}").select("key", "hub", "node").join(of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = stored(rows, "crowded")
    open_ = rows.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("key")
    rows = stored(rows.join(open_, "key"), "open-buckets")
    if rows.isEmpty():
        return of
    family = connected_components(rows.where("hub != node").select("hub", "node")).toDF("node", "family")
    members = stored(rows.select("node", "component").distinct().join(family, "node"), "members")
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("top"), F.sum("n").alias("all"), F.max("n").alias("most"))
    grid = [F.ceil(n / most).cast("int").alias(name) for n, most, name in ((F.col("all") - F.col("most"), ASKING, "parts"), (F.col("all"), MEMBERS, "slices"))]
    members = members.join(stored(sizes.where("all > most").select("family", "top", *grid), "families"), "family")
    members = stored(members.join(_sets_of(docs, classes, members.select("node")), "node"), "member-sets")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = members.where("component != top").withColumn("part", own("parts")).withColumn("slice", every("slices"))
    asked = members.withColumn("slice", own("slices")).withColumn("part", every("parts"))
    cells = [x.select("node", "component", "shingles", F.xxhash64("family", "part", "slice").alias("cell"), F.lit(asks).alias("asks")) for x, asks in ((asking, True), (asked, False))]
    dealt = cells[0].union(cells[1]).repartition("cell").sortWithinPartitions("cell", F.desc("asks"))
    return _joined(of, stored(dealt.mapInArrow(_compared, "a bigint, b bigint"), "crowd-links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of similar texts of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept, one row per input row.  Texts are compared as sets of
    five-word shingles with A-Z in lower case; at a similarity of 0.75 or more
    they are linked.  Null, empty and blank texts have no shingles and no
    links.  Rows that repeat a kept doc_id are all marked as kept; a null
    doc_id belongs to its text's group.

    Texts with equal sets are one class from the start, so copies add no
    pairs.  In a large bucket every class first meets the smallest only; where
    that leaves several components, all members are compared.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = stored(_of_texts(docs, _signature, SIGNATURE), "signatures")
    same = signed.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    classes = stored(same.withColumn("node", F.monotonically_increasing_id()), "classes")
    bands = classes.select("node", F.posexplode("bands").alias("i", "key"))
    placed = stored(bands.join(stored(_sizes(bands, F.min("node")), "buckets"), "key"), "placed")
    shared = _met(placed).groupBy("a", "b").agg(F.count("*").alias("shared"))
    pairs = stored(_likely(classes, stored(shared, "met")), "candidates")
    closest = stored(pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b"), "closest")
    links = _confirmed(docs, classes, closest)
    of = connected_components(links)
    sides = [of.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in ("a", "b")]
    rest = pairs.select("a", "b").join(closest, ["a", "b"], "left_anti")
    apart = rest.join(sides[0], "a", "left").join(sides[1], "b", "left").where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    apart = stored(apart.select("a", "b"), "apart")
    links = links.union(_confirmed(docs, classes, apart))
    of = stored(connected_components(links), "linked")
    of = _settled(docs, classes, placed, of)
    placed = classes.join(of, "node", "left").select("key", "rep", F.coalesce("component", "node").alias("component"))
    least = stored(placed.groupBy("component").agg(F.min("rep").alias("component_id")), "components")
    groups = stored(placed.join(least, "component").select("key", "component_id"), "groups")
    found = signed.select("doc_id", "n", "key").join(groups, "key", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_deduplicated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with their columns."""
    dropped = stored(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "near-copies")
    return without(docs, dropped, dropped.count())
