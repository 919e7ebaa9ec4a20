"""Turn raw documents into training tokens, stage by stage.

Every stage takes all rows that the one before it kept and returns a table;
its output is written as Parquet and read again, so a failed run loses no more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import bpe, exact_dedup, mixing, near_dedup, quality
from nimbus.llm.tables import read, small_batches, stored


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    small_batches(spark)
    return quality.quality_filtered(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.exact_deduplicated(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    small_batches(spark)
    return near_dedup.near_deduplicated(docs)


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents, repeated or cut so that each source comes near its target."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    small_batches(spark)
    tokenizer = bpe.load(spark)
    coded = bpe.recoded(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    whole = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "token_ids", whole.alias("restored"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; returns the table of the last."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
