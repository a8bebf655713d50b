"""Per-page HTML reading with the standard library parser.

Only this module runs Python on executors.  It turns one stored page into its
anchors (hrefs in document order, outside comments and scripts) and its tables
(every ``table`` in document order, nested ones included; each with its own
rows and cells).  Tag and attribute names are case-insensitive and character
references are decoded.  Missing end tags of ``tr``/``td``/``th`` are implied
by the next row or cell, as browsers do.
"""

from __future__ import annotations

from html.parser import HTMLParser

_SKIP_TEXT = ("script", "style")


class Cell:
    __slots__ = ("tag", "parts", "href")

    def __init__(self, tag: str):
        self.tag = tag
        self.parts: list[str] = []
        self.href: str | None = None

    @property
    def text(self) -> str:
        return "".join(self.parts).strip()


class _Table:
    __slots__ = ("rows", "row", "cell")

    def __init__(self):
        self.rows: list[list[Cell]] = []
        self.row: list[Cell] | None = None
        self.cell: Cell | None = None


class PageReader(HTMLParser):
    """Collects anchors and tables of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []
        self.tables: list[list[list[Cell]]] = []
        self._open: list[_Table] = []
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in _SKIP_TEXT:
            self._skip += 1
            return
        if tag == "a":
            href = next((v for k, v in attrs if k == "href"), False)
            if href is not False:
                href = href or ""
                self.hrefs.append(href)
                for t in self._open:
                    if t.cell is not None and t.cell.href is None:
                        t.cell.href = href
            return
        if tag == "table":
            t = _Table()
            self.tables.append(t.rows)
            self._open.append(t)
            return
        if not self._open:
            return
        top = self._open[-1]
        if tag == "tr":
            top.cell = None
            top.row = []
            top.rows.append(top.row)
        elif tag in ("td", "th"):
            if top.row is None:
                top.row = []
                top.rows.append(top.row)
            top.cell = Cell(tag)
            top.row.append(top.cell)

    def handle_endtag(self, tag):
        if tag in _SKIP_TEXT:
            self._skip = max(0, self._skip - 1)
            return
        if not self._open:
            return
        top = self._open[-1]
        if tag == "table":
            self._open.pop()
        elif tag == "tr":
            top.cell = None
            top.row = None
        elif tag in ("td", "th"):
            top.cell = None

    def handle_data(self, data):
        if self._skip:
            return
        for t in self._open:
            if t.cell is not None:
                t.cell.parts.append(data)


def read_page(html: str) -> PageReader:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader


def is_truncated(html: str) -> bool:
    """A page cut short does not end with ``</html>`` (any case, trailing white space ignored)."""
    return not html.rstrip().lower().endswith("</html>")


def page_hrefs(html: str) -> list[str]:
    return read_page(html).hrefs


def page_cells(html: str):
    """(table_no, row_no, col_no, text) for every td/th of every table of the page."""
    for t_no, rows in enumerate(read_page(html).tables):
        for r_no, row in enumerate(rows):
            for c_no, cell in enumerate(row):
                yield t_no, r_no, c_no, cell.text


def listing_rows(html: str, table_index: int = 2):
    """Station rows of a settlement page, or the reason the page is rejected.

    Returns ``(reason, rows)``: reason is None and rows a list of
    ``(link, loc, info)`` for a well-formed page; otherwise reason is one of
    'truncated', 'no_table', 'cells', 'no_link' (first that applies) and rows is
    empty.
    """
    if is_truncated(html):
        return "truncated", []
    tables = read_page(html).tables
    if len(tables) <= table_index:
        return "no_table", []
    data_rows = [[c for c in row if c.tag == "td"] for row in tables[table_index][1:]]
    if any(len(tds) != 3 for tds in data_rows):
        return "cells", []
    if any(tds[0].href is None for tds in data_rows):
        return "no_link", []
    return None, [(tds[0].href, tds[1].text, tds[2].text) for tds in data_rows]
