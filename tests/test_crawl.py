"""Crawl jobs checked against plain-Python walks over the same stored pages."""

import os
import re
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import jobs
from tallyframe.plans.collect import CrawlWalk
from tallyframe.profile import CrawlProfile
from tallyframe.sources.tables import read_table
from tests.conftest import sorted_rows

CRAWL = CrawlProfile()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def pages(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "crawled_pages").collect()]


def _ok(p):
    return p["status"] == 200 and p["html"] is not None


def _hrefs(html):
    """Independent regex reading of anchors: drop comments and scripts, decode &amp;."""
    body = re.sub(r"(?is)<!--.*?-->", "", html)
    body = re.sub(r"(?is)<script\b.*?</script>", "", body)
    found = re.findall(r"""(?is)<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", body)
    return [(a or b or c).replace("&amp;", "&") for a, b, c in found]


def test_link_ids_match_regex_reading(spark, folder, pages):
    want = []
    for p in pages:
        if _ok(p) and p["handler"] == "list":
            counted = [h for h in _hrefs(p["html"]) if re.search(r"EA=[0-9]", h)]
            want += [(p["fetch_id"], i, int(re.search(r"EA=([0-9]+)", h).group(1))) for i, h in enumerate(counted)]
    assert sorted_rows(jobs.extract_link_ids(spark, folder).collect()) == sorted_rows(want)


def test_settlement_links_match_regex_reading(spark, folder, pages):
    want = []
    for p in pages:
        if _ok(p) and p["handler"] == "letter":
            kept = [h for h in _hrefs(p["html"]) if "TAZ=" in h]
            want += [(p["fetch_id"], i, CRAWL.base + h) for i, h in enumerate(kept)]
    assert sorted_rows(jobs.extract_settlement_links(spark, folder).collect()) == sorted_rows(want)


def test_letter_urls_are_26_per_id(spark, folder):
    urls = jobs.expand_letter_urls(spark, folder)
    per = urls.groupBy("ea").count().select("count").distinct().collect()
    assert [r[0] for r in per] == [26]
    one = urls.filter(F.col("letter") == "a").first()
    assert one.url == f"{CRAWL.base}telkiv.jsp?EA={one.ea}&TIP=0&URLTIP=1&URL=szavkorval&URLPAR=URL%3D2%26URLPAR%3D2&CH=a"


def test_routing_threshold(spark):
    params = spark.createDataFrame(
        [(1, "u", 0, 32, "EA=32&MAZ=01&TAZ=001&SORSZ=001"), (2, "u", 0, 33, "EA=33&MAZ=01&TAZ=001&SORSZ=001")],
        "fetch_id long, url string, row_pos int, page_ea long, params string",
    )
    from tallyframe.operators.crawl import route_report_urls

    got = sorted(r.url for r in route_report_urls(params).collect())
    assert got == sorted(
        f"{CRAWL.base}{page}?EA={ea}&MAZ=01&TAZ=001&SORSZ=001&W={w}"
        for ea, page in ((32, "szavjkv.jsp"), (33, "szavjkv2014.jsp"))
        for w in (1, 2)
    )


def _edges(spark, folder):
    walk = CrawlWalk(read_table(spark, folder, "crawled_pages"))
    graph = defaultdict(set)
    for r in walk.link_edges().collect():
        graph[r.src].add(r.dst)
    return graph


def test_reachability_matches_python_bfs(spark, folder, pages):
    graph = _edges(spark, folder)
    depth = {CRAWL.seed: 0}
    queue = deque([CRAWL.seed])
    while queue:
        u = queue.popleft()
        for v in graph.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    done = {p["url"] for p in pages if _ok(p)}
    want = [(u, d, u in done) for u, d in depth.items()]
    assert sorted_rows(jobs.crawl_reachability(spark, folder).collect()) == sorted_rows(want)


def test_pending_shrinks_as_fetches_arrive(spark, folder):
    pages = read_table(spark, folder, "crawled_pages")
    cut = pages.agg(F.percentile_approx("fetch_id", 0.5)).first()[0]
    early = CrawlWalk(pages.filter(F.col("fetch_id") <= cut)).pending()
    full = CrawlWalk(pages).pending()
    full_rows, early_rows = set(full.collect()), set(early.collect())
    assert early_rows != full_rows
    done = {r.url for r in pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).collect()}
    assert not any(r.url in done for r in full_rows)


def test_collect_report_pages_are_latest_linked_fetches(spark, folder, pages):
    got = {r.url: (r.fetch_id, r.html) for r in jobs.collect_report_pages(spark, folder).collect()}
    latest = {}
    for p in pages:
        if _ok(p) and (p["url"] not in latest or (p["fetched_at"], p["fetch_id"]) > (latest[p["url"]]["fetched_at"], latest[p["url"]]["fetch_id"])):
            latest[p["url"]] = p
    for url, (fid, html) in got.items():
        assert latest[url]["fetch_id"] == fid and latest[url]["html"] == html
    linked = {r.url for r in jobs.route_report_urls(spark, folder).collect()}
    assert got and set(got) <= linked


def test_pages_to_vote_records_end_to_end(spark, folder):
    records = jobs.pages_to_vote_records(spark, folder)
    n = records.count()
    assert n > 0
    assert sorted(r.vid for r in records.collect()) == [f"vi-{i:010d}" for i in range(n)]
    cells = jobs.tables_to_cells(spark, folder)
    report_urls = {r.precinct__pid for r in records.select("precinct__pid").distinct().collect()}
    assert report_urls <= {r.inst_url for r in cells.select("inst_url").distinct().collect()}


def test_pages_to_vote_records_match_sql_over_melted_cells(spark, folder, tmp_path):
    import duckdb

    from tallyframe.plans.reference_sql import BUILD_VOTE_RECORDS_SQL

    melted = str(tmp_path / "melted")
    jobs.tables_to_cells(spark, folder).write.parquet(melted)
    con = duckdb.connect()
    con.read_parquet(f"{melted}/*.parquet").create_view("report_cells")
    for t in ("alias_rules", "profile_terms"):
        con.read_parquet(f"{folder}/{t}.parquet").create_view(t)
    want = con.sql(BUILD_VOTE_RECORDS_SQL).fetchall()
    assert sorted_rows(jobs.pages_to_vote_records(spark, folder).collect()) == sorted_rows(want)


def test_url_params_match_regex(spark, folder):
    records = {(r.fetch_id, r.row_pos): (r.url, r.link) for r in jobs.extract_listing_records(spark, folder).collect()}
    for r in jobs.extract_url_params(spark, folder).collect():
        url, link = records[(r.fetch_id, r.row_pos)]
        page = re.search(r"EA=([0-9]+)&", url)
        assert r.page_ea == (int(page.group(1)) if page else None)
        m = re.search(r"EA=([0-9]+)&MAZ=([0-9]+)&TAZ=([0-9]+)&SORSZ=([0-9]+)", link)
        assert r.params == (m.group(0) if m else None)
        assert (r.ea, r.maz, r.taz, r.sorsz) == (tuple(int(x) for x in m.groups()) if m else (None,) * 4)


def test_select_report_pages_and_pending_by_brute_force(spark, folder, pages):
    latest = {}
    for p in pages:
        if _ok(p):
            key = (p["fetched_at"], p["fetch_id"])
            if p["url"] not in latest or key > (latest[p["url"]]["fetched_at"], latest[p["url"]]["fetch_id"]):
                latest[p["url"]] = p
    linked = {r.url for r in jobs.route_report_urls(spark, folder).collect()}
    want = [(u, latest[u]["fetch_id"], latest[u]["fetched_at"], latest[u]["html"]) for u in linked if u in latest]
    assert sorted_rows(jobs.select_report_pages(spark, folder).collect()) == sorted_rows(want)

    discovered = {(CRAWL.seed, "list")}
    discovered |= {(r.url, "letter") for r in jobs.expand_letter_urls(spark, folder).collect()}
    discovered |= {(r.link, "loc") for r in jobs.extract_settlement_links(spark, folder).collect()}
    discovered |= {(u, "report") for u in linked}
    want_pending = sorted((u, s) for u, s in discovered if u not in latest)
    assert sorted(tuple(r) for r in jobs.pending_urls(spark, folder).collect()) == want_pending


def _melt_by_regex(page):
    """Independent melt: regex tokens of table/tr/td/th, text between tags, implied end tags."""
    import html as std_html

    body = re.sub(r"(?is)<!--.*?-->", "", page)
    body = re.sub(r"(?is)<(script|style)\b.*?</\1\s*>", "", body)
    tables, stack = [], []
    pos = 0
    for m in re.finditer(r"(?is)<(/?)([a-z][a-z0-9]*)\b[^>]*>", body):
        text = std_html.unescape(body[pos:m.start()])
        pos = m.end()
        for t in stack:
            if t["cell"] is not None:
                t["cell"].append(text)
        closing, tag = m.group(1) == "/", m.group(2).lower()
        if tag == "table" and not closing:
            t = {"rows": [], "row": None, "cell": None}
            tables.append(t["rows"])
            stack.append(t)
        elif tag == "table" and stack:
            stack.pop()
        elif stack and tag == "tr":
            top = stack[-1]
            top["cell"] = None
            top["row"] = None
            if not closing:
                top["row"] = []
                top["rows"].append(top["row"])
        elif stack and tag in ("td", "th"):
            top = stack[-1]
            top["cell"] = None
            if not closing:
                if top["row"] is None:
                    top["row"] = []
                    top["rows"].append(top["row"])
                top["cell"] = []
                top["row"].append(top["cell"])
    return [
        (t, r, str(c), "".join(parts).strip())
        for t, rows in enumerate(tables)
        for r, row in enumerate(rows)
        for c, parts in enumerate(row)
    ]


def test_tables_to_cells_matches_regex_melt(spark, folder, pages):
    latest = {}
    for p in pages:
        if _ok(p) and p["handler"] == "report":
            key = (p["fetched_at"], p["fetch_id"])
            if p["url"] not in latest or key > (latest[p["url"]]["fetched_at"], latest[p["url"]]["fetch_id"]):
                latest[p["url"]] = p
    want = []
    for url, p in latest.items():
        if p["html"].rstrip().lower().endswith("</html>"):
            want += [(url, *cell) for cell in _melt_by_regex(p["html"])]
    assert sorted_rows(jobs.tables_to_cells(spark, folder).collect()) == sorted_rows(want)


def _listing_by_regex(page, table_index=2):
    """Independent station-row reading: regex tokens, td/th kept apart, first href per cell."""
    import html as std_html

    if not page.rstrip().lower().endswith("</html>"):
        return "truncated", []
    body = re.sub(r"(?is)<!--.*?-->", "", page)
    body = re.sub(r"(?is)<(script|style)\b.*?</\1\s*>", "", body)
    tables, stack, pos = [], [], 0
    for m in re.finditer(r"(?is)<(/?)([a-z][a-z0-9]*)\b([^>]*)>", body):
        text = std_html.unescape(body[pos:m.start()])
        pos = m.end()
        for t in stack:
            if t["cell"] is not None:
                t["cell"]["text"].append(text)
        closing, tag = m.group(1) == "/", m.group(2).lower()
        if tag == "a" and not closing:
            href = re.search(r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", m.group(3))
            if href:
                for t in stack:
                    if t["cell"] is not None and t["cell"]["href"] is None:
                        t["cell"]["href"] = std_html.unescape(href.group(1) or href.group(2) or href.group(3))
        elif tag == "table" and not closing:
            stack.append({"rows": [], "row": None, "cell": None})
            tables.append(stack[-1]["rows"])
        elif tag == "table" and stack:
            stack.pop()
        elif stack and tag == "tr":
            top = stack[-1]
            top["cell"], top["row"] = None, None
            if not closing:
                top["row"] = []
                top["rows"].append(top["row"])
        elif stack and tag in ("td", "th"):
            top = stack[-1]
            top["cell"] = None
            if not closing:
                if top["row"] is None:
                    top["row"] = []
                    top["rows"].append(top["row"])
                top["cell"] = {"tag": tag, "text": [], "href": None}
                top["row"].append(top["cell"])
    if len(tables) <= table_index:
        return "no_table", []
    rows = [[c for c in row if c["tag"] == "td"] for row in tables[table_index][1:]]
    if any(len(r) != 3 for r in rows):
        return "cells", []
    if any(r[0]["href"] is None for r in rows):
        return "no_link", []
    return None, [(r[0]["href"], "".join(r[1]["text"]).strip(), "".join(r[2]["text"]).strip()) for r in rows]


def test_listing_records_and_quarantine_match_regex_reading(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    pages = [
        r.asDict()
        for r in read_table(spark, big, "crawled_pages")
        .filter((F.col("handler") == "loc") & (F.col("status") == 200) & F.col("html").isNotNull())
        .collect()
    ]
    want_rows, want_bad = [], []
    for p in pages:
        reason, rows = _listing_by_regex(p["html"])
        if reason:
            want_bad.append((p["fetch_id"], p["url"], reason))
        want_rows += [(p["fetch_id"], p["url"], i, *row) for i, row in enumerate(rows)]
    assert want_bad, "expected rejected pages at this scale"
    assert sorted_rows(jobs.extract_listing_records(spark, big).collect()) == sorted_rows(want_rows)
    assert sorted_rows(jobs.quarantine_listing_pages(spark, big).collect()) == sorted_rows(want_bad)
