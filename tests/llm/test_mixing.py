"""Source mixing on made-up texts: small sources, very many blocks, and the permutation of blocks."""

from pyspark.sql import functions as F

from nimbus.llm import mixing


def test_small_sources_meet_their_targets(spark):
    rows = [(i, "w " * 1000, "big") for i in range(20)] + [(100, "x " * 101, "a"), (101, "y " * 77, "b"), (102, "", "c"), (103, "z", None)]
    found = mixing.mix_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    for source in ({r.doc_id} for r in found if r.doc_id >= 100):
        (row,) = (r for r in found if r.doc_id in source)
        assert abs(row.taken - row.target) <= 1
    assert abs(sum(r.taken for r in found if r.doc_id < 100) - next(r.target for r in found if r.doc_id == 0)) < 128


def test_blocks_are_permuted_at_any_size(spark):
    sizes = spark.createDataFrame([(n,) for n in (1, 2, 3, 17, 100, 401, 5000)], "n bigint")
    numbers = sizes.withColumn("v", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    found = numbers.groupBy("n").agg(F.count_distinct(mixing._permuted(F.col("v"), F.col("n"), F.lit(7))).alias("different")).collect()
    assert all(r.n == r.different for r in found)
    far = spark.createDataFrame([(10**12 + i, 10**13) for i in range(1000)], "v bigint, n bigint")
    drawn = {r[0] for r in far.select(mixing._permuted(F.col("v"), F.col("n"), F.lit(7))).collect()}
    assert len(drawn) == 1000 and all(0 <= v < 10**13 for v in drawn)
