"""Quality rules whose limits follow the data of each language and source.

Every document is measured over its whole text.  Its ratios go into quantile
sketches with logarithmic bins, one for each (lang, source, ratio); sketches
merge by adding counts, so they combine on the map side, whatever share of
the rows one source has, and always give the same quantiles.  A document is
rejected when a ratio lies far outside the spread of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.llm.tables import stored
from nimbus.llm.words import _SPACE, text_groups, windows, word_hashes

WINDOW = 5
SLICE = 256
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
COUNTS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

#: Each ratio with the least limit that its group's spread can lead to.
RATIOS = {
    "symbols": ("n_symbols / word_chars", 0.02),
    "marks": ("n_marks / n_words", 0.2),
    "upper": ("n_upper / word_chars", 0.3),
    "dup_lines": ("n_dup_lines / n_lines", 0.3),
    "repeats": ("n_repeat_words / n_words", 0.2),
}
GAMMA = 1.05
LEAST = 1e-4
#: With this many documents, a group's own limits count as much as those of its language.
HALF_GROUP = 25
SPREAD = 4.0
#: How much wider the upper half of clean documents may spread than the lower half.
SKEW = 2.0

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARK = np.isin(np.arange(256), list(b"!?"))
_CHAR = (np.arange(256) & 0xC0) != 0x80


def _repeated(words: np.ndarray) -> int:
    """How many words lie in windows that occur more than once."""
    found = windows(words, WINDOW)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    twice = np.zeros(len(found), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    if not twice.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int32)
    edges[: len(found)] += twice
    edges[WINDOW : WINDOW + len(found)] -= twice
    return int((np.cumsum(edges) > 0).sum())


def _measure(texts: pa.Array) -> pa.Array:
    out = np.zeros((len(COUNTS), len(texts)), np.int64)
    for first, data, bounds in text_groups(texts):
        words, at = word_hashes(data, bounds, lower=False)
        n = len(bounds) - 1
        to = slice(first, first + n)
        out[0, to] = np.diff(at)
        for row, flags in ((1, _CHAR & ~_SPACE), (2, _SYMBOL), (6, _UPPER), (7, _MARK)):
            sums = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])
            out[row, to] = np.diff(sums[bounds])
        raw = data.tobytes()
        for i in range(n):
            lines = [x for x in raw[bounds[i] : bounds[i + 1]].split(b"\n") if x and not x.isspace()]
            out[3, first + i] = len(lines) - len(set(lines))
            out[5, first + i] = len(lines)
            out[4, first + i] = _repeated(words[at[i] : at[i + 1]])
    return pa.StructArray.from_arrays([pa.array(x) for x in out], list(COUNTS))


def measured(text: Column) -> Column:
    """A struct of the counts of ``COUNTS`` over the whole text; all zero for null."""
    return F.arrow_udf(_measure, COUNTS_TYPE)(text)


def base_failed(m: str) -> Column:
    """The fixed rules: under 10 words, or over a fifth of the words in repeated windows."""
    return F.expr(f"{m}.n_words < 10 OR 100 * {m}.n_repeat_words > 20 * {m}.n_words")


def _ratio(m: str, name: str) -> Column:
    top, bottom = RATIOS[name][0].split(" / ")
    return F.when(F.col(f"{m}.{bottom}") > 0, F.col(f"{m}.{top}") / F.col(f"{m}.{bottom}")).otherwise(0.0)


def sketches(measures: DataFrame) -> DataFrame:
    """Mergeable quantile sketches: rows (lang, source, ratio, bin, n) from (lang, source, m).

    Bin 0 holds ratios up to ``LEAST``; each further bin is ``GAMMA`` times as wide.
    """
    ratios = F.explode(F.array(*[F.struct(F.lit(k).alias("ratio"), _ratio("m", k).alias("v")) for k in RATIOS]))
    bin_of = F.when(F.col("r.v") <= LEAST, 0).otherwise(F.ceil(F.log(F.col("r.v") / LEAST) / float(np.log(GAMMA)))).cast("int")
    return measures.select("lang", "source", ratios.alias("r")).groupBy("lang", "source", F.col("r.ratio").alias("ratio"), bin_of.alias("bin")).agg(
        F.count("*").alias("n")
    )


def limits(sketch: DataFrame) -> DataFrame:
    """One row per (lang, source) with the upper limit of each ratio.

    The limit is the median plus ``SPREAD`` times the distance from the median
    to the upper quartile, and never under the ratio's least limit.  That
    distance counts up to ``SKEW`` times the one to the lower quartile, which
    bad documents cannot widen while they are fewer than half.  The limits of a
    group and those of its whole language are averaged; the more documents the
    group has, the more its own count.
    """

    def fences(keys: list[str]) -> DataFrame:
        merged = sketch.groupBy(*keys, "ratio", "bin").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys, "ratio")
        ranked = merged.withColumn("upto", F.sum("n").over(group.orderBy("bin"))).withColumn("total", F.sum("n").over(group))
        value = F.when(F.col("bin") == 0, 0.0).otherwise(LEAST * F.pow(F.lit(GAMMA), F.col("bin")))
        quantile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), value))
        spread = ranked.groupBy(*keys, "ratio").agg(quantile(0.25).alias("low"), quantile(0.5).alias("mid"), quantile(0.75).alias("high"), F.first("total").alias("total"))
        least = F.create_map(*[F.lit(x) for k, v in RATIOS.items() for x in (k, v[1])])[F.col("ratio")]
        above = F.least(F.col("high") - F.col("mid"), SKEW * (F.col("mid") - F.col("low")))
        fence = F.greatest(least, F.col("mid") + SPREAD * above)
        return spread.groupBy(*keys).agg(F.max("total").alias("total"), *[F.max(F.when(F.col("ratio") == k, fence)).alias(k) for k in RATIOS])

    own, wide = fences(["lang", "source"]), fences(["lang"])
    share = own.total / (own.total + HALF_GROUP)
    pick = [(share * own[k] + (1 - share) * wide[k]).alias(k) for k in RATIOS]
    return own.join(wide, own.lang.eqNullSafe(wide.lang)).select(own.lang.alias("_lang"), own.source.alias("_source"), F.struct(*pick).alias("_limits"))


def judged(measures: DataFrame, table: DataFrame) -> DataFrame:
    """``measures`` joined with the limits of its group, plus ``base_failed`` and ``kept``."""
    joined = measures.join(table, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for k in RATIOS:
        within = within & (_ratio("m", k) <= F.coalesce(F.col(f"_limits.{k}"), F.lit(RATIOS[k][1])))
    return joined.withColumn("base_failed", base_failed("m")).withColumn("kept", ~F.col("base_failed") & within)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept, one row per input row.  A null text
    has no words and is rejected; null languages and sources form groups of
    their own; repeated rows are judged alike; other columns are ignored.
    """
    measures = stored(docs.select("doc_id", "lang", "source", measured(F.col("text")).alias("m")), "quality")
    return judged(measures, limits(sketches(measures))).select(
        "doc_id", *[F.col(f"m.{c}").alias(c) for c in COUNTS[:5]], "base_failed", "kept"
    )


def _counted_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``_row``, with lang, source and its counts ``m``.

    Rows stream through the tasks in small slices; none wait in memory for their counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.column("_row").slice(at, SLICE)
                yield pa.RecordBatch.from_arrays([rows, _measure(pc.struct_field(rows, "text"))], names=["_row", "m"])

    row = F.struct(*[docs[c].cast("string").alias(c) if c == "text" else docs[c] for c in docs.columns]).alias("_row")
    rows = docs.select(row)
    counted = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("m", T.StructType.fromDDL(", ".join(f"{c} bigint" for c in COUNTS)))]))
    return counted.select("_row", "_row.lang", "_row.source", "m")


def quality_filtered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with their columns.

    Texts are read twice and never shuffled: once for the sketches, once to
    apply the limits, whose table has a row per language and source.
    """
    sketch = stored(sketches(docs.select("lang", "source", measured(F.col("text")).alias("m"))), "sketches")
    return judged(_counted_rows(docs), limits(sketch)).where("kept").select("_row.*")
