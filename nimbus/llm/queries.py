"""The corpus jobs over tables stored as ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from nimbus.llm import bpe, exact_dedup, language, mixing, near_dedup, pii, quality, secret_scan, spelling, toxicity, url_filter, whitening
from nimbus.llm.tables import read

PSEUDONYM_KEY = "spark.nimbus.pseudonymKey"


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(read(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by its url and the links that pages declare."""
    return url_filter.url_verdicts(read(spark, base_dir, "pages"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of similar texts of every document."""
    return near_dedup.near_duplicates(read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_report(read(spark, base_dir, "documents"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip(read(spark, base_dir, "documents"), bpe.load(spark))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read(spark, base_dir, "documents"))


def pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, under the key that the session names.

    Without one, a new key is drawn and forgotten: pseudonyms are then linked
    within this result only, and nobody can undo them.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or token_hex(32)
    return pii.pseudonymised(read(spark, base_dir, "documents"), key)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels."""
    return toxicity.toxicity_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding in uncorrelated components of equal variance."""
    return whitening.whitening_report(read(spark, base_dir, "embeddings"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The more frequent spelling of every word that looks like a variant."""
    return spelling.spelling_variants(read(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that name theirs."""
    return language.languages(read(spark, base_dir, "documents"))
