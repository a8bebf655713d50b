"""Vote ids are gap-free and independent of partitioning and input order."""

from pyspark.sql import functions as F

from tallyframe.operators.ids import sequential_ids


def test_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 37).cast("string").alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    )
    one = sequential_ids(base.coalesce(1), ["a", "b"]).collect()
    many = sequential_ids(base.repartition(17).orderBy(F.rand(3)), ["a", "b"]).collect()
    assert sorted(r.n for r in one) == list(range(5000))
    assert {(r.a, r.b, r.n) for r in one} == {(r.a, r.b, r.n) for r in many}
    ordered = sorted(one, key=lambda r: (r.a, r.b))
    assert [r.n for r in ordered] == list(range(5000))
