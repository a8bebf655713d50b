"""The collector restated over a crawl store of fetched pages.

Each stage of the walk -- election list, letter index, settlement page, report
page -- is a transform over stored fetches; nothing here touches the network.
Page parsing happens once per fetch in ``mapInArrow``; link filtering,
numbering, parameter parsing and URL building are JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyframe.functions.text import UNICODE_WS_CLASS
from tallyframe.profile import CrawlProfile
from tallyframe.sources.pages import page_hrefs, page_listing_rows, page_table_cells

LATEST_ORDER = ("fetched_at", "fetch_id")
PAGE_COLUMNS = ("fetch_id", "url", "handler", "fetched_at", "status", "html")
TRUNCATION_TAIL = rf"(?i)</html>{UNICODE_WS_CLASS}*\z"


def successful(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body; truncated bodies count."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def of_handler(pages: DataFrame, handler: str) -> DataFrame:
    return successful(pages).filter(F.col("handler") == F.lit(handler))


def is_complete_page(c: str = "html"):
    return F.col(c).rlike(TRUNCATION_TAIL)


def latest_by_url(rows: DataFrame, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """The row of greatest (fetched_at, fetch_id, *tiebreak) of each URL, page columns only.

    ``max`` over a struct keeps one candidate per URL in each map task (partial
    aggregation), so a URL fetched very often costs one row per task.
    """
    order = (*LATEST_ORDER, *tiebreak)
    rest = [c for c in PAGE_COLUMNS if c not in ("url", *order)]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_best")
    return rows.groupBy("url").agg(best).select(
        *[F.col("url") if c == "url" else F.col(f"_best.{c}").alias(c) for c in PAGE_COLUMNS]
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Latest successful fetch of each URL: greatest fetched_at, ties to the greater fetch_id."""
    return latest_by_url(successful(pages))


def matching_links(pages: DataFrame, keep) -> DataFrame:
    """(fetch_id, url, pos, href) for anchors whose href passes ``keep`` (Column -> Column);
    pos counts the kept anchors of each fetch from 0."""
    hrefs = page_hrefs(pages)
    return hrefs.select("fetch_id", "url", F.posexplode(F.filter("hrefs", keep)).alias("pos", "href"))


def extract_link_ids(pages: DataFrame, crawl: CrawlProfile = CrawlProfile()) -> DataFrame:
    """Election ids from list pages: the first EA=<digits> of each counted anchor."""
    param = crawl.election_param
    links = matching_links(of_handler(pages, "list"), lambda h: h.rlike(f"{param}[0-9]"))
    return links.select(
        "fetch_id", "url", "pos", F.regexp_extract("href", f"{param}([0-9]+)", 1).try_cast("bigint").alias("ea")
    )


def expand_letter_urls(ids: DataFrame, crawl: CrawlProfile = CrawlProfile(), keep=()) -> DataFrame:
    """Every distinct election id crossed with the letters, as settlement-index URLs.

    ``keep`` names extra columns of ``ids`` kept in the distinct set (such as the
    page URL the id came from).
    """
    letters = F.array(*[F.lit(ch) for ch in crawl.letters])
    return (
        ids.select(*keep, "ea")
        .filter(F.col("ea").isNotNull())
        .distinct()
        .select(*keep, "ea", F.explode(letters).alias("letter"))
        .withColumn(
            "url",
            F.concat(
                F.lit(crawl.base + crawl.letter_template_head),
                F.col("ea").cast("string"),
                F.lit(crawl.letter_template_tail),
                F.col("letter"),
            ),
        )
    )


def extract_settlement_links(pages: DataFrame, crawl: CrawlProfile = CrawlProfile()) -> DataFrame:
    """Settlement links from letter pages: hrefs containing TAZ=, prefixed with the site base."""
    links = matching_links(of_handler(pages, "letter"), lambda h: h.contains(crawl.settlement_param))
    return links.select("fetch_id", "url", "pos", F.concat(F.lit(crawl.base), F.col("href")).alias("link"))


def listing_outcomes(pages: DataFrame, crawl: CrawlProfile = CrawlProfile()) -> DataFrame:
    """Parsed settlement pages: station rows, or one row per rejected page with its reason."""
    return page_listing_rows(of_handler(pages, "loc"), crawl.station_table_index)


def listing_records(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNull()).select("fetch_id", "url", "row_pos", "link", "loc", "info")


def listing_quarantine(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNotNull()).select("fetch_id", "url", "reason")


STATION_PARAMS = r"EA=([0-9]+)&MAZ=([0-9]+)&TAZ=([0-9]+)&SORSZ=([0-9]+)"


def extract_url_params(records: DataFrame, keep=()) -> DataFrame:
    """Election id of the page URL and the station parameters of each link.

    ``keep`` names further columns of ``records`` to carry along."""
    found = F.regexp_extract("link", STATION_PARAMS, 0)
    params = F.when(found != "", found)
    nums = {
        name: F.when(found != "", F.regexp_extract("link", STATION_PARAMS, i).try_cast("bigint"))
        for i, name in enumerate(("ea", "maz", "taz", "sorsz"), start=1)
    }
    page_ea = F.regexp_extract("url", r"EA=([0-9]+)&", 1)
    return records.select(
        "fetch_id",
        "url",
        "row_pos",
        F.when(page_ea != "", page_ea.try_cast("bigint")).alias("page_ea"),
        params.alias("params"),
        *[c.alias(n) for n, c in nums.items()],
        *keep,
    )


def route_report_urls(params: DataFrame, crawl: CrawlProfile = CrawlProfile(), keep=()) -> DataFrame:
    """Two report URLs (one per ballot variant) per station row, page chosen by election id.

    ``keep`` names further columns of ``params`` to carry along."""
    page = F.when(F.col("page_ea") < crawl.report_page_threshold, F.lit(crawl.report_page_old)).otherwise(
        F.lit(crawl.report_page_new)
    )
    variants = F.array(*[F.lit(w) for w in crawl.ballot_variants])
    return (
        params.filter(F.col("params").isNotNull())
        .select("fetch_id", F.col("url").alias("page_url"), "row_pos", page.alias("_page"), "params", F.explode(variants).alias("w"), *keep)
        .select(
            "fetch_id",
            "page_url",
            "row_pos",
            F.col("w").cast("int").alias("w"),
            F.concat(F.lit(crawl.base), F.col("_page"), F.lit("?"), F.col("params"), F.lit("&W="), F.col("w").cast("string")).alias("url"),
            *keep,
        )
    )


def select_report_pages(report_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Latest successful fetch of every linked report URL, HTML unchanged.

    Fetches of unlinked pages are dropped before the latest one is picked, so their
    HTML is never shuffled for it.
    """
    linked = report_urls.select("url").distinct()
    return latest_fetches(pages.join(linked, "url", "left_semi")).select("url", "fetch_id", "fetched_at", "html")


def latest_of_handler(pages: DataFrame, handler: str) -> DataFrame:
    """Latest fetches that are of one page kind.

    A URL may be fetched as different kinds, so all its fetches compete; those of other
    kinds do so without their HTML.
    """
    wanted = F.col("handler") == F.lit(handler)
    light = successful(pages).withColumn("html", F.when(wanted, F.col("html")))
    return latest_by_url(light).filter(wanted)


def tables_to_cells(report_pages: DataFrame) -> DataFrame:
    """Every table cell of every complete report page in the report-cell layout."""
    complete = report_pages.filter(is_complete_page())
    return page_table_cells(complete).select(
        F.col("url").alias("inst_url"), "table_no", "row_no", "variable", "value"
    )


def done_urls(pages: DataFrame) -> DataFrame:
    return successful(pages).select("url").distinct()


def pending_urls(discovered: DataFrame, pages: DataFrame) -> DataFrame:
    """Discovered (url, stage) pairs without a successful fetch of exactly that URL."""
    return discovered.select("url", "stage").distinct().join(done_urls(pages), "url", "left_anti")
