"""The page reader: anchors, nested tables, implied end tags, comments, scripts and layouts."""

from tallyframe.sources.html import is_truncated, listing_rows, page_cells, page_hrefs

# Page fragments made up for the test.
PAGE = """<html><head><script>document.write('<a href="s.jsp?EA=9">x</a>');</script></head><body>
<!-- <a href="c.jsp?EA=8">old</a> -->
<A HREF="main.jsp?EA=4&amp;TIP=2">one</A><a name="x">no href</a>
<TABLE><TR><TD>a<table><tr><td>inner</td></tr></table></TD><td>b &amp; c</td></TR></TABLE>
<table><tr><th>Szavazókör</th><th>Cím</th><th>Megjegyzés</th></tr>
<tr><td><a href="szavkor.jsp?EA=31&amp;MAZ=01&amp;TAZ=001&amp;SORSZ=001&amp;W=0">001</a><td>  Fő út 27. <td></tr>
</table></body></html>
"""


def test_anchors_skip_comments_and_scripts():
    assert page_hrefs(PAGE) == [
        "main.jsp?EA=4&TIP=2",
        "szavkor.jsp?EA=31&MAZ=01&TAZ=001&SORSZ=001&W=0",
    ]


def test_tables_in_document_order_with_own_rows():
    cells = list(page_cells(PAGE))
    assert (0, 0, 0, "ainner") in cells
    assert (1, 0, 0, "inner") in cells
    assert (0, 0, 1, "b & c") in cells
    assert (2, 1, 1, "Fő út 27.") in cells
    assert (2, 1, 2, "") in cells


def test_listing_rows_and_rejections():
    reason, rows = listing_rows(PAGE)
    assert reason is None
    assert rows == [("szavkor.jsp?EA=31&MAZ=01&TAZ=001&SORSZ=001&W=0", "Fő út 27.", "")]
    two_cells = PAGE.replace("<td></tr>", "</tr>")
    assert listing_rows(two_cells)[0] == "cells"
    assert listing_rows(PAGE.replace("<a href=\"szavkor", "<b x=\"szavkor"))[0] == "no_link"
    assert listing_rows("<html><table></table></html>")[0] == "no_table"
    assert listing_rows(PAGE[:-20])[0] == "truncated"


def test_truncation_ignores_trailing_space_and_case():
    assert not is_truncated("<html></HTML>\n  ")
    assert is_truncated("<html><body>")
