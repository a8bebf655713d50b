"""Running vote totals per election and organization while report cells stream in.

Cells of one table may come in different batches, repeats included, and a table can
only be normalized from all of its cells.  The stream's state therefore holds the
distinct cells of each ``(inst_url, table_no)``, which stay few because a table comes
from one page.  A batch emits the tables it changed; their votes per organization are
written as the batch's partition, with a version for every changed table.  So a batch
costs the tables it touches, however much was seen before, and a replayed batch
rewrites the same rows.  Totals add up the newest version of every table.

For large inputs keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyframe.operators import cells as C
from tallyframe.plans.analytics import votes_by_org_election
from tallyframe.profile import Profile
from tallyframe.streaming.common import BATCH_COL, read_batches, run_to_end, write_batch

VOTES_SCHEMA = "inst_url string, table_no int, org__nid string, votes bigint, records bigint"


def changed_tables(stream: DataFrame) -> DataFrame:
    """Each table that a batch brings cells of, with all its distinct cells so far."""
    cell = F.struct(*[c for c in C.CELL_COLUMNS if c not in C.TABLE_KEY])
    return stream.groupBy(*C.TABLE_KEY).agg(F.collect_set(cell).alias("cells"))


def table_votes(tables: DataFrame, profile: Profile) -> DataFrame:
    """Votes and records per (table, organization), and one row without organization per
    table, so that a table without votes still has a version."""
    cells = tables.select(*C.TABLE_KEY, F.inline("cells"))
    votes = C.vote_cells(C.normalize_cells(cells, profile), profile).groupBy(*C.TABLE_KEY, "org__nid")
    none = F.lit(0).cast("bigint")
    versions = tables.select(*C.TABLE_KEY, F.lit(None).cast("string").alias("org__nid"), none.alias("votes"), none.alias("records"))
    return votes.agg(F.sum("value").alias("votes"), F.count(F.lit(1)).alias("records")).unionByName(versions)


def start_vote_totals(stream: DataFrame, profile: Profile, out_dir: str, checkpoint: str, available_now: bool = True):
    """Run the stream into ``out_dir``; returns the finished (or running) query."""

    def sink(batch: DataFrame, batch_id: int):
        kept = batch.persist()
        write_batch(table_votes(kept, profile), out_dir, batch_id)
        kept.unpersist()

    writer = changed_tables(stream).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_end(writer, available_now)


def read_vote_totals(spark: SparkSession, out_dir: str, report_elections: DataFrame) -> DataFrame:
    """Votes, records and precincts of each organization in each election so far."""
    versions = read_batches(spark, out_dir, VOTES_SCHEMA)
    newest = F.max(BATCH_COL).over(Window.partitionBy(*C.TABLE_KEY))
    current = versions.withColumn("_newest", newest).filter((F.col(BATCH_COL) == F.col("_newest")) & F.col("org__nid").isNotNull())
    per_precinct = current.groupBy(F.col("inst_url").alias("pid"), F.col("org__nid").alias("org")).agg(
        F.sum("votes").alias("votes"), F.sum("records").alias("records")
    )
    return votes_by_org_election(per_precinct, report_elections)
