"""Station rows of settlement pages, extracted as fetches arrive.

Parsing is stateless per fetch, so each micro-batch is parsed once and written
to two sinks: well-formed station rows and the quarantine of rejected pages.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.crawl import listing_outcomes, listing_quarantine, listing_records
from tallyframe.profile import CrawlProfile
from tallyframe.streaming.common import read_batches, run_to_end, write_batch

RECORDS_SCHEMA = "fetch_id bigint, url string, row_pos int, link string, loc string, info string"
QUARANTINE_SCHEMA = "fetch_id bigint, url string, reason string"


def start_listing_records(
    stream: DataFrame, out_dir: str, checkpoint: str, crawl: CrawlProfile = CrawlProfile(), available_now: bool = True
):
    records_dir = posixpath.join(out_dir, "records")
    quarantine_dir = posixpath.join(out_dir, "quarantine")

    def sink(batch: DataFrame, batch_id: int):
        outcomes = listing_outcomes(batch, crawl).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(listing_records(outcomes), records_dir, batch_id)
        write_batch(listing_quarantine(outcomes), quarantine_dir, batch_id)
        outcomes.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_end(writer, available_now)


def read_listing_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, posixpath.join(out_dir, "records"), RECORDS_SCHEMA).drop("batch")


def read_listing_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, posixpath.join(out_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch")
