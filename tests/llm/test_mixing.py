"""Source targets, repeats and the training order."""

import sys
from collections import defaultdict
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, rows

from tallyframe.llm import mixing


def plain_targets(sizes):
    """Share the total by weight, hold sources at three times their size, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    held, total = set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in held]
        left = total - sum(3 * sizes[s] for s in held)
        target = {s: 3 * sizes[s] if s in held else left * weight[s] / sum(weight[x] for x in free) for s in order}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        held |= over


def mixed(spark, data):
    docs = spark.createDataFrame(data, "doc_id long, source string, text string")
    return mixing.mix(docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size")))


@pytest.mark.parametrize("data", [[(r[0], r[2], r[1]) for r in rows()], [(i, "big" if i > 30 else f"s{i % 4}", "w " * (1 + i % 9)) for i in range(900)]])
def test_targets(spark, data):
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text in data:
        sizes[source] += len((text or "").split())
    expected = plain_targets(sizes)
    found = mixed(spark, data).collect()
    assert len(found) == len(data)
    longest = max(len((t or "").split()) for *_, t in data)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
        assert r["taken"] <= 3 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= longest for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixed(spark, data[::-1]).collect()))


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a", 5, "own", "own", "own")], "doc_id long, source string, size long, key string, target string, position string")
    (found,) = mixing.mix(docs).collect()
    assert (found["key"], found["target"], found["position"]) == ("own", 5.0, "own")
    order = mixing.training_order(docs.withColumn("text", mixing.F.lit("a b")))
    assert order.columns == ["doc_id", "source", "size", "key", "target", "text", "position"] and order.first()["size"] == 5


def test_schedule_inverts_its_integral(spark):
    share = spark.range(1, 100).selectExpr("id / 100 as share")
    for ramp in (-1.0, -0.5, 0.0, 0.5, 1.0):
        for s, t in share.select("share", mixing._time(share["share"], mixing.F.lit(ramp))).collect():
            assert t + ramp * (t * t - t) == pytest.approx(s)


def test_training_order(spark):
    order = mixing.training_order(spark.createDataFrame(rows(), SCHEMA))
    assert order.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "position"]
    positions = [r["position"] for r in order.collect()]
    assert positions == sorted(positions) and positions
    assert mixing.training_order(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_are_placed_in_the_training_order(spark, tmp_path):
    data = [*rows(), *rows()[:3]]
    spark.createDataFrame(data, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(data)
    assert all(len(r["steps"]) == len(r["positions"]) and r["taken"] == r["size"] * len(r["steps"]) for r in found)
    placed = sorted((step, position) for r in found for step, position in zip(r["steps"], r["positions"]))
    assert [step for step, _ in placed] == list(range(len(placed))) and placed
    assert [position for _, position in placed] == sorted(position for _, position in placed)
