"""Jobs that write: one folder per job and input, replaced or continued by the next run."""

import os

from tallyframe.operators.reshape import pivot_mean
from tallyframe.plans import jobs
from tallyframe.sources.tables import read_stored
from tallyframe.sources.workspace import job_dir, output_root


def files_below(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet"))


def test_a_report_without_any_measure_keeps_its_row(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 3.0), ("b", "other", 5.0)], "k string, c string, v double")
    assert sorted(map(tuple, pivot_mean(rows, "k", "c", "v", ["x", "y"]).collect())) == [("a", 2.0, None), ("b", None, None)]


def test_later_runs_replace_the_pending_list_in_two_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(map(str, jobs.pending_urls(spark, folder).collect()))
    assert sorted(map(str, jobs.pending_urls(spark, folder).collect())) == first
    made = len(os.listdir(output_root(spark).removeprefix("file:")))
    count = len(files_below(job_dir(spark, "pending_urls", folder)))
    assert sorted(map(str, jobs.pending_urls(spark, folder).collect())) == first
    assert len(os.listdir(output_root(spark).removeprefix("file:"))) == made
    assert len(files_below(job_dir(spark, "pending_urls", folder))) == count


def test_second_stream_run_reads_nothing_again(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(map(str, jobs.stream_listing_records(spark, folder).collect()))
    written = files_below(job_dir(spark, "stream_listing_records", folder))
    assert sorted(map(str, jobs.stream_listing_records(spark, folder).collect())) == first and first
    assert files_below(job_dir(spark, "stream_listing_records", folder)) == written


def test_normalizing_quarantines_what_it_leaves_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    kept = jobs.normalize_cells(spark, folder).count()
    bad = read_stored(spark, os.path.join(job_dir(spark, "normalize_cells", folder), "quarantine")).count()
    assert bad > 0 and kept + bad == jobs.lift_labels(spark, folder).count()
