"""Latest successful fetch per URL, maintained while the crawl store streams in.

The stream keeps no state: each batch writes the latest fetch of each URL among its own
rows, HTML included, and reading takes the greatest (fetched_at, fetch_id) over all
batches, so a late row wins exactly when it is the newest.  ``merge_latest_fetches``
brings the output table up to date: it merges the last table with the batches after it,
and readers take the newest finished table and what came later.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.operators.crawl import PAGE_COLUMNS, latest_by_url, latest_fetches
from tallyframe.streaming.common import BATCH_COL, finished_batches, read_batches, run_to_end, write_batch

LATEST_SCHEMA = "fetch_id bigint, url string, handler string, fetched_at timestamp_ntz, status int, html string"


def start_latest_fetches(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Run the stream into ``out_dir``; returns the finished (or running) query."""

    def sink(batch: DataFrame, batch_id: int):
        write_batch(latest_fetches(batch), posixpath.join(out_dir, "batches"), batch_id)

    return run_to_end(stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def _last_table(spark: SparkSession, out_dir: str) -> tuple[int, str]:
    """The last batch that a finished table covers (-1 without a table), and the tables' folder."""
    tables = posixpath.join(out_dir, "tables")
    return max(finished_batches(spark, tables), default=-1), tables


def merge_latest_fetches(spark: SparkSession, out_dir: str) -> None:
    """Write the latest fetch of every URL as a new table, if batches came since the last one."""
    covered, tables = _last_table(spark, out_dir)
    newest = max(finished_batches(spark, posixpath.join(out_dir, "batches")), default=-1)
    if newest > covered:
        write_batch(read_latest_fetches(spark, out_dir, newest), tables, newest)


def read_latest_fetches(spark: SparkSession, out_dir: str, up_to: int | None = None) -> DataFrame:
    """For each URL its latest successful fetch so far (or up to one batch)."""
    covered, tables = _last_table(spark, out_dir)
    later = read_batches(spark, posixpath.join(out_dir, "batches"), LATEST_SCHEMA).filter(F.col(BATCH_COL) > covered)
    if up_to is not None:
        later = later.filter(F.col(BATCH_COL) <= up_to)
    if covered < 0:
        return latest_by_url(later)
    table = spark.read.parquet(posixpath.join(tables, f"{BATCH_COL}={covered}"))
    return latest_by_url(table.select(*PAGE_COLUMNS).unionByName(later.select(*PAGE_COLUMNS)))
