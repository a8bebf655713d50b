"""Data checks over built tables: repeated keys, missing required values, orphans.

Each check is its own aggregation (run it as an action before writing; a check
column inside a write plan would be pruned).  All of them aggregate partially
before shuffling, so a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tallyframe.schema import ENTITIES, FOREIGN_KEYS, VOTE_RECORD, Entity
from tallyframe.sources.workspace import tasks_for

PROBLEM_SCHEMA = "table string, key string, problem string, rows bigint"
#: Vote ids that one task compares; they compress too well for partitions to be sized by bytes.
VALUES_PER_TASK = 1_000_000
ORPHAN_SCHEMA = "fk string, value string, rows bigint"


class CheckFailed(ValueError):
    """A strict check found rows it does not allow."""


def fail_on_rows(df: DataFrame, what: str, show: int = 5) -> None:
    """Raise when ``df`` has any row; the message shows the first few."""
    sample = df.take(show)
    if sample:
        raise CheckFailed(f"{what}: {len(sample)}{'+' if len(sample) == show else ''} rows, e.g. {sample}")


def numbered_in_order(df: DataFrame, key: str) -> bool:
    """Whether the numbers at the end of ``key`` prove that it never repeats, without a shuffle of the rows.

    They do if they rise by one from row to row in every partition and the partitions' ranges
    do not overlap.  One row per partition is looked at.  False only means that rows must be
    compared.
    """
    number = F.regexp_extract(key, r"([0-9]+)$", 1).try_cast("bigint")
    rows = df.select(F.spark_partition_id().alias("part"), number.alias("number"), F.regexp_replace(key, r"[0-9]+$", "").alias("prefix"), (F.monotonically_increasing_id() - number).alias("step"))
    spans = rows.groupBy("part").agg(F.min("number").alias("least"), F.max("number").alias("most"), F.min("prefix").alias("prefix"), F.max("prefix").alias("last"), F.min("step").alias("step"), F.max("step").alias("steps"), F.count_if(F.col("number").isNull()).alias("unread"))
    found = sorted(spans.collect(), key=lambda r: (r["least"] is None, r["least"]))
    even = all(not r["unread"] and r["step"] == r["steps"] and r["prefix"] == r["last"] == found[0]["prefix"] for r in found)
    return even and all(a["most"] < b["least"] for a, b in zip(found, found[1:]))


def check_entity_keys(df: DataFrame, entity: Entity, numbered: bool = False) -> DataFrame:
    """Repeated key values (problem 'duplicate') and nulls in required columns ('null:<col>').

    ``numbered=True`` says that the rows probably stand in the order of their numbered keys;
    where that holds, the keys are not grouped.
    """
    parts = []
    if entity.key and not (numbered and numbered_in_order(df, entity.key)):
        parts.append(
            df.filter(F.col(entity.key).isNotNull())
            .groupBy(F.col(entity.key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(entity.name).alias("table"), "key", F.lit("duplicate").alias("problem"), "rows")
        )
    required = entity.required
    if required:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(f"null:{c}").alias("problem"), F.col(c).alias("rows")) for c in required])
            ).alias("p")
        ).select(
            F.lit(entity.name).alias("table"),
            F.lit(None).cast("string").alias("key"),
            F.col("p.problem").alias("problem"),
            F.col("p.rows").cast("bigint").alias("rows"),
        )
        parts.append(stacked.filter(F.col("rows") > 0))
    return reduce(DataFrame.unionByName, parts)


def check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key and required-column problems of every keyed entity table present in ``tables``."""
    parts = [check_entity_keys(tables[e.name], e, e is VOTE_RECORD) for e in ENTITIES if e.key and e.name in tables]
    return reduce(DataFrame.unionByName, parts)


def check_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key values without a parent row: (fk, value, rows).

    Vote ids are joined.  The values of all other keys meet their parents in one grouping: a
    join for each key would give every task the memory of all these joins together.
    """
    ids, sides = [], []
    for child, col, parent, key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        fk = F.lit(f"{child}.{col}").alias("fk")
        values = tables[child].filter(F.col(col).isNotNull()).select(fk, F.col(col).alias("value"))
        parents = tables[parent].filter(F.col(key).isNotNull()).select(fk, F.col(key).alias("value"))
        if parent == VOTE_RECORD.name:
            # Nearly every row has its own value: grouping first would hold them all and save nothing.
            tasks = tasks_for(parents, VALUES_PER_TASK)
            orphans = values.repartition(tasks, "value").join(parents.select("value").repartition(tasks, "value"), "value", "left_anti")
            ids.append(orphans.groupBy("fk", "value").agg(F.count(F.lit(1)).alias("rows")))
        else:
            sides += [values.withColumn("refers", F.lit(1)), parents.withColumn("refers", F.lit(0))]
    parts = ids
    if sides:
        met = reduce(DataFrame.unionByName, sides).groupBy("fk", "value").agg(F.sum("refers").alias("rows"), F.min("refers").alias("orphan"))
        parts = [*ids, met.filter("orphan = 1").select("fk", "value", "rows")]
    return reduce(DataFrame.unionByName, parts)
