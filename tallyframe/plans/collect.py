"""The crawl walk over stored fetches: election list -> letter index -> settlement
pages -> station reports, plus the resume list, reachability and the end-to-end
path from stored report pages to vote records."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tallyframe.operators import crawl as K
from tallyframe.operators.graph import reachability
from tallyframe.profile import CrawlProfile

STAGES = ("list", "letter", "loc", "report")


class CrawlWalk:
    """Stages of the walk over one crawl store.

    The ``*_all`` frames read every successful fetch of a page kind; the walk
    frames only follow pages whose URL the previous stage discovered.
    """

    def __init__(self, pages: DataFrame, crawl: CrawlProfile = CrawlProfile(), shared: bool = False):
        """``shared=True`` keeps the parsed pages of each kind in memory and on disk,
        for jobs that read them more than once (the walk and the pending list)."""
        self.pages = pages
        self.crawl = crawl
        self.shared = shared
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.shared:
            return df
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    @cached_property
    def successful(self) -> DataFrame:
        return K.successful(self.pages)

    @cached_property
    def latest(self) -> DataFrame:
        return K.latest_fetches(self.pages)

    def seed(self) -> DataFrame:
        spark = self.pages.sparkSession
        return spark.createDataFrame([(self.crawl.seed, "list")], "url string, stage string")

    # stage outputs over every fetch of the page kind ---------------------------
    @cached_property
    def link_ids_all(self) -> DataFrame:
        return self._keep(K.extract_link_ids(self.pages, self.crawl))

    @cached_property
    def letter_urls_all(self) -> DataFrame:
        return K.expand_letter_urls(self.link_ids_all, self.crawl)

    @cached_property
    def settlement_links_all(self) -> DataFrame:
        return self._keep(K.extract_settlement_links(self.pages, self.crawl))

    @cached_property
    def listing_outcomes_all(self) -> DataFrame:
        return self._keep(K.listing_outcomes(self.pages, self.crawl))

    @cached_property
    def listing_records_all(self) -> DataFrame:
        return K.listing_records(self.listing_outcomes_all)

    @cached_property
    def url_params_all(self) -> DataFrame:
        return K.extract_url_params(self.listing_records_all)

    @cached_property
    def report_urls_all(self) -> DataFrame:
        return K.route_report_urls(self.url_params_all, self.crawl)

    def station_links(self) -> DataFrame:
        """Each report URL with the station row that links to it and the time of its fetch."""
        texts = ("loc", "info")
        params = K.extract_url_params(self.listing_records_all, keep=texts)
        links = K.route_report_urls(params, self.crawl, keep=("ea", "maz", "taz", "sorsz", *texts))
        return links.join(self.pages.select("fetch_id", "fetched_at"), "fetch_id")

    def discovered_all(self) -> DataFrame:
        return (
            self.seed()
            .unionByName(self.letter_urls_all.select("url", F.lit("letter").alias("stage")))
            .unionByName(self.settlement_links_all.select(F.col("link").alias("url"), F.lit("loc").alias("stage")))
            .unionByName(self.report_urls_all.select("url", F.lit("report").alias("stage")))
        )

    def pending(self) -> DataFrame:
        return K.pending_urls(self.discovered_all(), self.pages)

    # the walk ------------------------------------------------------------------
    @staticmethod
    def _followed(parsed: DataFrame, urls: DataFrame, col: str = "url") -> DataFrame:
        """Parsed output of the fetches whose URL the previous stage discovered.

        Each page kind is parsed once (the ``*_all`` frames); the walk only
        filters the parsed rows by URL.
        """
        return parsed.join(urls.select(F.col(col).alias("url")).distinct(), "url", "left_semi")

    @cached_property
    def walk_listing_outcomes(self) -> DataFrame:
        ids = self._followed(self.link_ids_all, self.seed())
        links = self._followed(self.settlement_links_all, K.expand_letter_urls(ids, self.crawl))
        return self._followed(self.listing_outcomes_all, links, "link")

    @cached_property
    def walk_report_urls(self) -> DataFrame:
        records = K.listing_records(self.walk_listing_outcomes)
        return K.route_report_urls(K.extract_url_params(records), self.crawl)

    def report_pages(self) -> DataFrame:
        """Latest successful fetch of every report URL the walk discovered."""
        return K.select_report_pages(self.walk_report_urls, self.pages)

    def walk_quarantine(self) -> DataFrame:
        return K.listing_quarantine(self.walk_listing_outcomes)

    def require_well_formed(self) -> None:
        """Strict walk: fail when a followed settlement page has an unexpected layout."""
        from tallyframe.operators.checks import fail_on_rows

        fail_on_rows(self.walk_quarantine(), "settlement pages with an unexpected station table")

    # graph view ------------------------------------------------------------------
    def link_edges(self) -> DataFrame:
        """(src, dst): links of every successful fetch, by page kind."""
        ids = self.link_ids_all.select(F.col("url").alias("src"), "ea")
        letter = K.expand_letter_urls(ids, self.crawl, keep=("src",)).select("src", F.col("url").alias("dst"))
        settlement = self.settlement_links_all.select(F.col("url").alias("src"), F.col("link").alias("dst"))
        report = self.report_urls_all.select(F.col("page_url").alias("src"), F.col("url").alias("dst"))
        return letter.unionByName(settlement).unionByName(report)

    def reachability(self) -> DataFrame:
        reached = reachability(self.link_edges(), self.seed())
        fetched = K.done_urls(self.pages).withColumn("fetched", F.lit(True))
        return reached.join(fetched, "url", "left").select(
            "url", F.col("depth").cast("int").alias("depth"), F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched")
        )

    def report_cells(self) -> DataFrame:
        """Every table of the latest fetch of each report page, melted to cells."""
        return K.tables_to_cells(K.latest_of_handler(self.pages, "report"))
