"""Streams fed in several batches, stopped and restarted, end where the batch jobs end."""

import os

from pyspark.sql import functions as F

from tallyframe.operators import crawl as K
from tallyframe.plans import analytics as A
from tallyframe.plans.entities import ElectionModel
from tallyframe.profile import profile_from_tables
from tallyframe.sources.tables import CELLS_SCHEMA, PAGES_SCHEMA, read_table
from tallyframe.streaming.common import stream_source
from tallyframe.streaming.fetches import merge_latest_fetches, read_latest_fetches, start_latest_fetches
from tallyframe.streaming.listing import read_listing_quarantine, read_listing_records, start_listing_records
from tallyframe.streaming.totals import read_vote_totals, start_vote_totals
from tests.conftest import sorted_rows
from tests.test_golden import PROFILE


def _write_parts(df, folder, parts):
    """Write each DataFrame of ``parts`` (filters of ``df``) as its own file, in order."""
    for i, cond in enumerate(parts):
        df.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _arrive(src, dst, names):
    for name in names:
        os.rename(os.path.join(src, name), os.path.join(dst, name))


def test_latest_fetches_stream_with_restart(spark, data_root, tmp_path):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "crawled_pages")
    staged, incoming = str(tmp_path / "staged"), str(tmp_path / "incoming")
    os.makedirs(incoming)
    bounds = list(pages.select(F.percentile_approx("fetch_id", [0.25, 0.5, 0.75], 1000)).first()[0])
    edges = [None, *bounds, None]
    conds = []
    for lo, hi in zip(edges, edges[1:]):
        c = F.lit(True)
        if lo is not None:
            c = c & (F.col("fetch_id") > lo)
        if hi is not None:
            c = c & (F.col("fetch_id") <= hi)
        conds.append(c)
    _write_parts(pages, staged, conds)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(staged, incoming, ["part0", "part1"])
    start_latest_fetches(stream_source(spark, incoming + "/*", PAGES_SCHEMA, 1), out, ck)
    merge_latest_fetches(spark, out)
    _arrive(staged, incoming, ["part2", "part3"])
    start_latest_fetches(stream_source(spark, incoming + "/*", PAGES_SCHEMA, 1), out, ck)
    want = sorted_rows(K.latest_fetches(pages).collect())
    assert sorted_rows(read_latest_fetches(spark, out).collect()) == want
    merge_latest_fetches(spark, out)
    assert sorted(os.listdir(os.path.join(out, "tables"))) == ["batch=1", "batch=3"]
    assert sorted_rows(read_latest_fetches(spark, out).collect()) == want


def test_listing_stream_with_restart_equals_batch(spark, data_root, tmp_path):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "crawled_pages")
    staged, incoming = str(tmp_path / "staged"), str(tmp_path / "incoming")
    os.makedirs(incoming)
    _write_parts(pages, staged, [F.col("fetch_id") % 2 == 0, F.col("fetch_id") % 2 == 1])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(staged, incoming, ["part0"])
    start_listing_records(stream_source(spark, incoming + "/*", PAGES_SCHEMA, 1), out, ck)
    _arrive(staged, incoming, ["part1"])
    start_listing_records(stream_source(spark, incoming + "/*", PAGES_SCHEMA, 1), out, ck)
    outcomes = K.listing_outcomes(pages)
    assert sorted_rows(read_listing_records(spark, out).collect()) == sorted_rows(K.listing_records(outcomes).collect())
    assert read_listing_quarantine(spark, out).count() == K.listing_quarantine(outcomes).count()


def test_vote_totals_stream_with_split_reports_and_late_copies(spark, data_root, tmp_path):
    folder_in = os.path.join(data_root, "sf0.001")
    cells = read_table(spark, folder_in, "report_cells")
    meta = read_table(spark, folder_in, "report_meta")
    profile = profile_from_tables(spark, folder_in)
    staged, incoming = str(tmp_path / "staged"), str(tmp_path / "incoming")
    os.makedirs(incoming)
    h = F.abs(F.hash("inst_url", "table_no", "row_no", "variable")) % 3
    _write_parts(cells, staged, [h == 0, h == 1, h == 2, F.col("row_no") == 1])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(staged, incoming, ["part0", "part1"])
    start_vote_totals(stream_source(spark, incoming + "/*", CELLS_SCHEMA, 1), profile, out, ck)
    _arrive(staged, incoming, ["part2", "part3"])
    start_vote_totals(stream_source(spark, incoming + "/*", CELLS_SCHEMA, 1), profile, out, ck)
    model = ElectionModel(cells, meta, profile)
    want = A.votes_by_org_election(A.votes_by_precinct_org(model.vote_cells), model.report_elections)
    assert sorted_rows(read_vote_totals(spark, out, model.report_elections).collect()) == sorted_rows(want.collect())


def test_a_batch_writes_only_the_tables_it_changes(spark, tmp_path):
    # Made-up reports for the test: one more arrives in each batch, and the first is completed last.
    def vote_table(url, rows):
        header = [(url, 1, 0, "0", "Lista neve"), (url, 1, 0, "1", "Szavazat")]
        return header + [cell for r in rows for cell in ((url, 1, r, "0", "Kör"), (url, 1, r, "1", "5"))]

    incoming, out = str(tmp_path / "incoming"), str(tmp_path / "out")
    batches = [vote_table(f"r{i}", [1, 2]) for i in range(5)] + [vote_table("r0", [3])]
    for i, cells in enumerate(batches):
        spark.createDataFrame(cells, CELLS_SCHEMA).coalesce(1).write.parquet(os.path.join(incoming, f"part{i}"))
        start_vote_totals(stream_source(spark, incoming + "/*", CELLS_SCHEMA, 1), PROFILE, out, str(tmp_path / "ck"))
    written = [spark.read.parquet(os.path.join(out, f"batch={i}")).filter("org__nid IS NOT NULL").collect() for i in range(6)]
    assert [[(r.inst_url, r.votes, r.records) for r in rows] for rows in written] == [
        *[[(f"r{i}", 10, 2)] for i in range(5)],
        [("r0", 15, 3)],
    ]
