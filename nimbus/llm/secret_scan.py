"""Secrets in whole texts, found through an inverted index of trigrams.

Each rule is a regular expression.  The strings that every match must contain
become a Boolean query over trigrams.  Postings of just those trigrams are
intersected, and a rule's expression runs only on the documents that are left.
Rules without such strings are applied to all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.spans import SPAN, joined, spans
from nimbus.llm.tables import slot_masks, stored, with_mask


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
)
BASE = 3
MOST_STRINGS = 16
#: Bits of the mask of a candidate; rules beyond them share bits, and each is verified.
BITS = 31


def required(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match of ``pattern`` contains one of each set.

    Alternatives, options and small character classes are written out; any
    other part ends the strings before it.
    """
    sets: list[set[str]] = []

    def close(now: set[str]) -> set[str]:
        if min(map(len, now)) >= 3:
            sets.append({s.lower() for s in now})
        return {""}

    def exact(nodes) -> set[str] | None:
        """All strings that ``nodes`` match, or None if they are too many."""
        found = {""}
        for node, value in nodes:
            name = str(node)
            if name == "LITERAL":
                options = {chr(value)}
            elif name == "SUBPATTERN":
                options = exact(value[3])
            elif name == "BRANCH":
                parts = [exact(b) for b in value[1]]
                options = None if None in parts else set().union(*parts)
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                options = {chr(v) for _, v in value}
            elif name == "MAX_REPEAT" and value[1] == 1:
                options = (inner := exact(value[2])) and inner | ({""} if value[0] == 0 else set())
            else:
                options = None
            if not options or len(found) * len(options) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in options}
        return found

    now = {""}
    for node in re._parser.parse(pattern):
        options = exact([node])
        if options is None or len(now) * len(options) > MOST_STRINGS:
            now = close(now)
        if options is not None:
            now = {a + b for a in now for b in options}
    close(now)
    return sets


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def postings(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """The inverted index of ``wanted`` trigrams over ``docs``: rows (trigram, key), the key a hash of doc_id."""
    held = F.get(F.transform(F.array(F.lower("text")), lambda low: F.filter(F.array(*[F.lit(t) for t in wanted]), lambda t: F.contains(low, t))), F.lit(0))
    return docs.select(F.xxhash64("doc_id").alias("key"), F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[int, list[set[str]]], wanted: list[str]) -> DataFrame:
    """Keys whose postings satisfy at least one query, with a bit for each such rule."""
    words = range(-(-len(wanted) // 60))

    def bits(w: int) -> Column:
        own = F.create_map(*[x for i, t in enumerate(wanted) if i // 60 == w for x in (F.lit(t), F.lit(1 << (i % 60)).cast("bigint"))])
        return F.bit_or(F.coalesce(own[F.col("trigram")], F.lit(0))).alias(f"w{w}")

    def holds(text: str) -> Column:
        at = [wanted.index(t) for t in trigrams(text)]
        masks = {w: sum(1 << (i % 60) for i in at if i // 60 == w) for w in words}
        out = F.lit(True)
        for w, mask in masks.items():
            out = out & (F.col(f"w{w}").bitwiseAND(F.lit(mask)) == mask)
        return out

    rules = F.lit(0)
    for i, sets in queries.items():
        fits = F.lit(True)
        for one in sets:
            some = F.lit(False)
            for text in sorted(one):
                some = some | holds(text)
            fits = fits & some
        rules = rules.bitwiseOR(F.when(fits, 1 << i % BITS).otherwise(0))
    return index.groupBy("key").agg(*map(bits, words)).select("key", rules.cast("int").alias("rules")).where("rules != 0")


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in the whole text of every row of ``docs`` (doc_id, text).

    Returns doc_id and ``found``, an array of (start, end, rank, kind) in code
    points, rank being the rule's number.  Null and empty texts have none.  The
    index may name more documents than needed (repeated or null doc_ids share
    a key), never fewer, and each candidate is verified by its rules.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {i: sets for i, r in enumerate(rules) if (sets := required(r.pattern))}
    wanted = sorted({t for sets in queries.values() for one in sets for text in one for t in trigrams(text)})
    named = stored(candidates(postings(docs, wanted), queries, wanted), "secret-candidates")
    masks, slots = slot_masks(named, "key", "rules", named.count())
    rows = with_mask(docs, F.xxhash64("doc_id"), masks, slots, "rules")
    none = F.array().cast(SPAN)
    found = []
    for i, r in enumerate(rules):
        worth = F.col("rules").bitwiseAND(F.lit(1 << i % BITS)) != 0 if i in queries else F.col("text").rlike(r.pattern)
        found.append(F.when(worth, spans(F.col("text"), r.pattern, r.kind, i, r.group, r.least)).otherwise(none))
    return rows.select("doc_id", F.explode(F.array(F.concat(*found))).alias("found"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of secrets for every row of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans
    of these three kinds) and spans (all spans, as text).
    """
    base = F.filter("found", lambda s: s["rank"] < BASE)
    ranks = F.transform("found", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{RULES[i].kind}") for i in range(BASE)]
    return secret_spans(docs).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
