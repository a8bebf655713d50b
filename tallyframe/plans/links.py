"""Links found in stored pages, kept in tables that grow with the crawl.

A fetch is parsed once.  ``parsed`` lists the fetches done, with a digest of the row that was
parsed, and ``found`` their links.  What was parsed before is told by fetch and digest, so a
changed row is parsed again, and rows that left the crawl store no longer count.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tallyframe.operators import crawl as K
from tallyframe.plans.collect import CrawlWalk
from tallyframe.profile import CrawlProfile
from tallyframe.sources.tables import append_table, is_stored, read_stored, replace_table

PARSED_SCHEMA = "fetch_id bigint, digest bigint, reason string"
FOUND_SCHEMA = "fetch_id bigint, digest bigint, url string, stage string"
#: Kinds of pages whose links lead on.
KINDS = ("list", "letter", "loc")


class LinkStore:
    """The link tables below ``folder`` for one crawl store."""

    def __init__(self, pages: DataFrame, folder: str, crawl: CrawlProfile = CrawlProfile()):
        self.pages, self.crawl = pages, crawl
        self.spark = pages.sparkSession
        self.parsed_dir, self.found_dir = (posixpath.join(folder, name) for name in ("parsed", "found"))
        digest = F.xxhash64("url", "handler", "html")
        self.present = K.successful(pages).filter(F.col("handler").isin(*KINDS)).withColumn("digest", digest)

    def _current(self, folder: str, schema: str) -> DataFrame:
        """Stored rows of fetches as they stand in the crawl store now."""
        if not is_stored(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return read_stored(self.spark, folder).join(self.present.select("fetch_id", "digest"), ["fetch_id", "digest"], "left_semi")

    def add_new_fetches(self) -> int:
        """Parse the fetches that were not parsed as they are now; returns how many.

        Links are stored before their fetches are listed as parsed: after a stop in between they
        are found again, and repeated links count once.
        """
        known = self._current(self.parsed_dir, PARSED_SCHEMA)
        new = self.present.join(known, ["fetch_id", "digest"], "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        count = new.count()
        if count:
            walk = CrawlWalk(new.select(*self.pages.columns), self.crawl, shared=True)
            letters = K.expand_letter_urls(walk.link_ids_all, self.crawl, keep=("fetch_id",))
            links = (
                letters.select("fetch_id", "url", F.lit("letter").alias("stage"))
                .unionByName(walk.settlement_links_all.select("fetch_id", F.col("link").alias("url"), F.lit("loc").alias("stage")))
                .unionByName(walk.report_urls_all.select("fetch_id", "url", F.lit("report").alias("stage")))
            )
            ids = new.select("fetch_id", "digest")
            self._add(links.join(ids, "fetch_id").select("fetch_id", "digest", "url", "stage").distinct(), self.found_dir)
            reasons = K.listing_quarantine(walk.listing_outcomes_all).select("fetch_id", "reason")
            self._add(ids.join(reasons, "fetch_id", "left").select("fetch_id", "digest", "reason"), self.parsed_dir)
            walk.release()
        new.unpersist()
        return count

    def _add(self, rows: DataFrame, folder: str) -> None:
        (append_table if is_stored(self.spark, folder) else replace_table)(rows, folder)

    def links(self) -> DataFrame:
        """(fetch_id, url, stage) of every link in the successful fetches of the crawl store."""
        return self._current(self.found_dir, FOUND_SCHEMA).select("fetch_id", "url", "stage").distinct()

    def quarantine(self) -> DataFrame:
        """(fetch_id, url, reason) of settlement pages without a readable station table."""
        rejected = self._current(self.parsed_dir, PARSED_SCHEMA).filter("reason is not null").select("fetch_id", "reason").distinct()
        return self.pages.select("fetch_id", "url").join(rejected, "fetch_id")

    def pending(self) -> DataFrame:
        """(url, stage) of discovered pages without a successful fetch."""
        seed = self.spark.createDataFrame([(self.crawl.seed, "list")], "url string, stage string")
        return K.pending_urls(self.links().select("url", "stage").unionByName(seed), self.pages)
