"""Stored results follow their input: tables are changed under the same path between two runs."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyframe.operators.checks import numbered_in_order
from tallyframe.plans import jobs
from tallyframe.plans.extend import dataset_parts
from tallyframe.plans.links import LinkStore
from tallyframe.sources.tables import append_table, read_stored, replace_table
from tallyframe.sources.workspace import job_dir

TABLES = ("report_cells", "report_meta", "crawled_pages", "alias_rules", "profile_terms")


def copied(source, folder):
    os.makedirs(folder)
    for name in TABLES:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def rewrite(folder, name, change):
    path = os.path.join(folder, f"{name}.parquet")
    table = change(pq.read_table(path))
    os.unlink(path)
    pq.write_table(table, path)


def rows(df):
    return sorted(map(str, df.collect()))


def start_of(table):
    return table.slice(0, table.num_rows // 8)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_latest_fetches, "crawled_pages"),
        (jobs.stream_listing_records, "crawled_pages"),
        (jobs.stream_vote_totals, "report_cells"),
        (jobs.crawl_link_store, "crawled_pages"),
        (jobs.pending_urls, "crawled_pages"),
    ],
)
def test_a_replaced_table_gives_the_rows_of_a_first_run(spark, data_root, tmp_path, job, table):
    source = os.path.join(data_root, "sf0.001")
    folder = copied(source, tmp_path / "grown")
    rewrite(folder, table, start_of)
    before = rows(job(spark, folder))
    shutil.copyfile(os.path.join(source, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    after = rows(job(spark, folder))
    assert after == rows(job(spark, copied(source, tmp_path / "fresh"))) and after != before


def test_an_extended_dataset_follows_new_and_removed_polling_days(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    folder = copied(source, tmp_path / "grown")
    days = sorted(set(pq.read_table(os.path.join(source, "report_meta.parquet"))["held_date"].to_pylist()))
    until = lambda day: lambda t: t.filter(pc.less_equal(t["held_date"], pa.scalar(day, t.schema.field("held_date").type)))
    rewrite(folder, "report_meta", until(days[-2]))
    jobs.extend_election_dataset(spark, folder).count()
    shutil.copyfile(os.path.join(source, "report_meta.parquet"), os.path.join(folder, "report_meta.parquet"))
    grown = rows(jobs.extend_election_dataset(spark, folder))
    assert grown == rows(jobs.extend_election_dataset(spark, copied(source, tmp_path / "fresh")))
    assert len({r.split("'")[1] for r in grown}) == len(grown)
    parts = dataset_parts(spark, job_dir(spark, "extended_dataset", folder))
    assert len(parts) == 2
    # An unchanged input leaves every part as it was written.
    assert rows(jobs.extend_election_dataset(spark, folder)) == grown
    assert dataset_parts(spark, job_dir(spark, "extended_dataset", folder)) == parts
    rewrite(folder, "report_meta", until(days[-3]))
    shrunk = rows(jobs.extend_election_dataset(spark, folder))
    again = copied(source, tmp_path / "again")
    rewrite(again, "report_meta", until(days[-3]))
    assert shrunk == rows(jobs.extend_election_dataset(spark, again))


# Pages made up for the test.
SEED_PAGE = '<html><a href="x.jsp?EA=7&amp;TIP=1">2010</a></html>'
LETTER_PAGE = '<html><a href="y.jsp?EA=7&amp;MAZ=1&amp;TAZ=2">Town</a></html>'


def test_a_resumed_crawl_parses_only_new_and_changed_fetches(spark, tmp_path):
    schema = "fetch_id bigint, url string, handler string, fetched_at timestamp_ntz, status int, html string"
    pages = lambda *r: spark.createDataFrame([(i, u, k, None, s, h) for i, u, k, s, h in r], schema)
    first = [(1, "list", "list", 200, SEED_PAGE), (2, "a", "letter", 200, LETTER_PAGE), (3, "b", "letter", 200, "<html></html>"), (4, "c", "loc", 200, "<html></html>"), (5, "d", "letter", 503, "busy"), (6, "e", "letter", None, None)]
    folder = str(tmp_path / "links")
    store = LinkStore(pages(*first), folder)
    assert store.add_new_fetches() == 4
    found = rows(store.links())
    assert len(found) == 27 and store.quarantine().count() == 1
    assert LinkStore(pages(*first), folder).add_new_fetches() == 0
    changed = [*first[2:], (2, "a", "letter", 200, LETTER_PAGE.replace("TAZ=2", "TAZ=3")), (7, "f", "letter", 200, LETTER_PAGE)]
    store = LinkStore(pages(*changed), folder)
    assert store.add_new_fetches() == 2
    assert sorted((r.fetch_id, r.url[-5:]) for r in store.links().collect()) == [(2, "TAZ=3"), (7, "TAZ=2")]


def test_a_write_that_stops_midway_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    broken = spark.range(10).selectExpr("CASE WHEN id = 7 THEN raise_error('stopped for the test') ELSE id END AS id")
    with pytest.raises(Exception, match="stopped for the test"):
        replace_table(broken, path)
    assert read_stored(spark, path).count() == 3
    # A table may be replaced by rows read from it.
    assert replace_table(read_stored(spark, path).filter("id > 0"), path).count() == 2
    append_table(spark.range(5, 6), path)
    assert sorted(r.id for r in read_stored(spark, path).collect()) == [1, 2, 5]
    with pytest.raises(FileNotFoundError):
        read_stored(spark, str(tmp_path / "none"))


def test_numbered_keys_are_proved_distinct_only_if_they_are(spark):
    ids = lambda numbers, parts: spark.sparkContext.parallelize([(f"vi-{n:03}",) for n in numbers], parts).toDF("vid string")
    assert numbered_in_order(ids(range(100), 7), "vid")
    assert numbered_in_order(ids([], 2), "vid")
    for numbers in ([0, 1, 1, 2], [0, 1, 2, 0], [0, 2, 3, 1], [3, 4, 0, 1, 2, 3]):
        assert not numbered_in_order(ids(numbers, 2), "vid")
    assert not numbered_in_order(spark.createDataFrame([("vi-1",), (None,), ("x-1",)], "vid string"), "vid")
