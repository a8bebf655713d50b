"""Spark wrappers that run the page reader over a DataFrame of stored pages.

Pages are read in Arrow batches with ``mapInArrow``; output is flat rows or
string arrays, so everything after parsing stays in JVM expressions.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyframe.sources import html as page_html

# Executors receive the reader by value, so they need no installed copy of the package.
cloudpickle.register_pickle_by_value(page_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pages parsed per output batch: bounds worker memory when pages are large or
# hold many cells, whatever the size of the incoming Arrow batch.
PAGES_PER_SLICE = 256

HREFS_SCHEMA = "fetch_id bigint, url string, hrefs array<string>"
CELLS_SCHEMA = "fetch_id bigint, url string, table_no int, row_no int, variable string, value string"
LISTING_SCHEMA = "fetch_id bigint, url string, reason string, row_pos int, link string, loc string, info string"


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_SLICE):
            yield batch.slice(start, PAGES_PER_SLICE).to_pydict()


def _hrefs(batches):
    schema = pa.schema([("fetch_id", pa.int64()), ("url", pa.string()), ("hrefs", pa.list_(pa.string()))])
    for d in _slices(batches):
        out = {"fetch_id": d["fetch_id"], "url": d["url"], "hrefs": [page_html.page_hrefs(h) for h in d["html"]]}
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _cells(batches):
    schema = pa.schema(
        [
            ("fetch_id", pa.int64()),
            ("url", pa.string()),
            ("table_no", pa.int32()),
            ("row_no", pa.int32()),
            ("variable", pa.string()),
            ("value", pa.string()),
        ]
    )
    for d in _slices(batches):
        out = {k: [] for k in schema.names}
        for fid, url, html in zip(d["fetch_id"], d["url"], d["html"]):
            for t_no, r_no, c_no, text in page_html.page_cells(html):
                out["fetch_id"].append(fid)
                out["url"].append(url)
                out["table_no"].append(t_no)
                out["row_no"].append(r_no)
                out["variable"].append(str(c_no))
                out["value"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _listing(table_index):
    def run(batches):
        schema = pa.schema(
            [
                ("fetch_id", pa.int64()),
                ("url", pa.string()),
                ("reason", pa.string()),
                ("row_pos", pa.int32()),
                ("link", pa.string()),
                ("loc", pa.string()),
                ("info", pa.string()),
            ]
        )
        for d in _slices(batches):
            out = {k: [] for k in schema.names}
            for fid, url, html in zip(d["fetch_id"], d["url"], d["html"]):
                reason, rows = page_html.listing_rows(html, table_index)
                if reason is not None:
                    rows = [(None, None, None)]
                for pos, (link, loc, info) in enumerate(rows):
                    out["fetch_id"].append(fid)
                    out["url"].append(url)
                    out["reason"].append(reason)
                    out["row_pos"].append(None if reason is not None else pos)
                    out["link"].append(link)
                    out["loc"].append(loc)
                    out["info"].append(info)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def page_hrefs(pages: DataFrame) -> DataFrame:
    """(fetch_id, url, hrefs): decoded hrefs of every anchor, in document order."""
    return pages.select("fetch_id", "url", "html").mapInArrow(_hrefs, HREFS_SCHEMA)


def page_table_cells(pages: DataFrame) -> DataFrame:
    """One row per td/th of every table of every page; ``variable`` is the column position."""
    return pages.select("fetch_id", "url", "html").mapInArrow(_cells, CELLS_SCHEMA)


def page_listing_rows(pages: DataFrame, table_index: int = 2) -> DataFrame:
    """Station rows of settlement pages; a rejected page gives one row with its reason."""
    return pages.select("fetch_id", "url", "html").mapInArrow(_listing(table_index), LISTING_SCHEMA)
