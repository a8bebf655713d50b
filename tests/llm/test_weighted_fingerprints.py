"""Fingerprints against exact generalised Jaccard similarities."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyframe.llm.weighted_fingerprints import DIGITS, SAMPLES, fingerprints, likeness


def jaccard(a, b):
    a, b = (Counter(t.lower().split()) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_weighted_similarity_without_bias(spark):
    rng = random.Random(2)
    # Words of their own, so that pairs draw independently.
    text = lambda i: " ".join(f"w{rng.randrange(60)}of{i}" if rng.random() < 0.6 else f"the{i}" for _ in range(rng.randint(5, 120)))
    pairs = [(i, text(i), text(i)) for i in range(400)]
    rows = spark.createDataFrame([(i, k, t) for i, *both in pairs for k, t in enumerate(both)], "id long, k int, text string")
    sides = fingerprints(rows, "id", "k").groupBy("id").agg(*[F.max(F.when(F.col("k") == k, F.col("fingerprint"))).alias(f"f{k}") for k in (0, 1)])
    got = {r.id: r.near for r in sides.select("id", likeness("f0", "f1").alias("near")).collect()}
    errors = [got[i] - jaccard(a, b) for i, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert sum(e * e for e in errors) / len(errors) < 1.3 * 0.25 / SAMPLES


def test_odd_texts(spark):
    rows = [(1, "One two  two"), (2, "two\tONE\ntwo "), (3, None), (4, ""), (5, " \n"), (6, "x " * 50_000), (1, "One two  two"), (1, "other"), (None, "other")]
    got = fingerprints(spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, fingerprint string"), "doc_id").collect()
    by_id = {}
    for r in got:
        assert len(r.fingerprint) == DIGITS * SAMPLES
        by_id.setdefault(r.doc_id, set()).add(r.fingerprint)
    # Rows repeated in full count once; texts that share an id stay apart.
    assert len(got) == 8 and by_id[1] == by_id[2] | by_id[None] and by_id[3] == by_id[4] == by_id[5] != by_id[6]
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string"), "doc_id").collect() == []
