"""Mix sources to target weights along a time-varying curriculum.

Sources share the corpus size by weight.  A source gives at most three times its size; what
is beyond is shared among the others.  Over the training time from 0 to 1 a source's rate of
tokens follows a linear schedule.  Laying a source's documents end to end, in an order given
by hashes and as many times over as its target needs, puts every copy at a number of tokens;
inverting the integral of the schedule turns that into a training position.

Running totals come from two levels, hash slices of a source and documents within one, so a
source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyframe.llm.text import working_names
from tallyframe.operators.ids import sequential_ids
from tallyframe.sources.workspace import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Slope of their schedules from -1 (all early) to 1 (all late), repeating.
RAMPS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
SLICES = 4096
ADDED = ("source_size", "target", "taken", "positions")


def word_count(text: Column) -> Column:
    """Number of words; the pieces beside leading and trailing white space are empty."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(key, source_size, target, ramp) of (key, source_size) rows, one per source.

    The level at which every free source gets weight * level words rises until no further
    source is held at its maximum; only two sums per step reach the driver.
    """
    cycle = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))
    ranked = sequential_ids(sizes, ["key"], "rank").withColumns({"weight": cycle(WEIGHTS), "ramp": cycle(RAMPS), "most": MAX_REPEATS * F.col("source_size")})
    ranked = materialize(ranked)
    total, weights = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total or 0) / (weights or 1), None
    while level != before:
        held = F.col("weight") * level > F.col("most")
        fixed, free = ranked.agg(F.sum(F.when(held, F.col("most"))), F.sum(F.when(~held, F.col("weight")))).first()
        before, level = level, (total - (fixed or 0)) / free if free else level
    return ranked.select("key", "source_size", F.least(F.col("weight") * level, F.col("most").cast("double")).alias("target"), "ramp")


def mix(docs: DataFrame) -> DataFrame:
    """(source, size, doc_id, ...) rows with source_size, target, taken and ``positions`` added.

    ``positions`` holds the training position of each copy taken, at most three; ``taken``
    is size times copies.  A source's copies come to its target, up to half a document.
    Null is a source of its own, last in order; documents without words are never taken.
    Repeated rows count as so many documents.  Columns of ``docs`` with the name of an added
    one are replaced.
    """
    docs = docs.drop(*ADDED)
    names = working_names(docs, "doc_id", "source", "size")
    order = F.xxhash64("doc_id")
    rows = docs.toDF(*names).withColumns({"key": F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")), "order": order, "slice": F.pmod(order, F.lit(SLICES))})
    slices = materialize(rows.groupBy("key", "slice").agg(F.sum("size").alias("slice_size")))
    targets = source_targets(slices.groupBy("key").agg(F.sum("slice_size").alias("source_size")))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).join(targets, "key").drop("slice_size")
    within = Window.partitionBy("key", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(starts, ["key", "slice"]).withColumn("middle", F.col("start") + F.sum("size").over(within) - F.col("size") / 2)
    tokens = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: k * F.col("source_size") + F.col("middle")), lambda x: (x < F.col("target")) & (F.col("size") > 0))
    placed = placed.withColumn("positions", F.transform(tokens, lambda x: _time(x / F.col("target"), F.col("ramp"))))
    return placed.withColumn("taken", F.size("positions") * F.col("size")).select(*names, *ADDED).toDF(*docs.columns, *ADDED)


def _time(share: Column, ramp: Column) -> Column:
    """When a source has given this share of its tokens, at the rate 1 + ramp * (2t - 1)."""
    return 2 * share / (1 - ramp + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * share))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy taken, with ``position`` instead of ``positions``, range-sorted by it."""
    others = [c for c in mixed.columns if c != "positions"]
    return mixed.select(*others, F.explode("positions").alias("position")).repartitionByRange("position").sortWithinPartitions("position")


def with_steps(mixed: DataFrame) -> DataFrame:
    """Documents of ``mix`` with ``steps``: the places, from 0, of their copies in the training order.

    ``taken`` is counted from the copies that stand in that order.
    """
    mixed = materialize(mixed).withColumn("row", F.monotonically_increasing_id())
    copies = in_training_order(mixed.select("row", "doc_id", "source", "positions"))
    numbered = sequential_ids(copies, ["position", "source", "doc_id"], "step", range_partitioned_prefix=["position"])
    steps = numbered.groupBy("row").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    placed = mixed.join(steps, "row", "left").withColumn("steps", F.coalesce("steps", F.array().cast("array<bigint>")))
    return placed.withColumn("taken", F.size("steps") * F.col("size")).drop("row")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, when in training, and at which steps of the training order."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_steps(mix(docs)).select("doc_id", "size", "source_size", "target", "taken", "positions", "steps")


def training_order(docs: DataFrame) -> DataFrame:
    """The copies of ``docs`` that the mix takes, with ``position``, range-sorted by it.

    A column of ``docs`` named ``position`` is replaced.
    """
    docs = docs.drop("position")
    names = working_names(docs, "doc_id", "text", "source")
    mixed = mix(docs.toDF(*names).withColumn("size", word_count(F.col("text"))))
    return in_training_order(mixed.select(*names, "positions")).toDF(*docs.columns, "position")
