"""Properties: order and partitioning do not matter, totals are conserved, HTML round-trips."""

import html as std_html

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tallyframe.operators import cells as C
from tallyframe.sources.html import page_cells
from tallyframe.sources.tables import CELLS_SCHEMA
from tests.conftest import sorted_rows
from tests.test_golden import CELLS, PROFILE

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs", "Cc")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(TEXT, min_size=1, max_size=4), min_size=1, max_size=5), st.booleans())
def test_rendered_table_melts_back_to_its_cells(rows, use_th):
    tag = "th" if use_th else "td"
    body = "".join("<tr>" + "".join(f"<{tag}>{std_html.escape(v)}</{tag}>" for v in row) + "</tr>" for row in rows)
    page = f"<html><body><table>{body}</table></body></html>"
    got = list(page_cells(page))
    want = [(0, r, c, v.strip()) for r, row in enumerate(rows) for c, v in enumerate(row)]
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=1000))
def test_normalization_ignores_partitioning_and_order(spark, parts, seed):
    cells = spark.createDataFrame(CELLS + CELLS[:5], CELLS_SCHEMA)
    shuffled = cells.repartition(parts).orderBy(F.rand(seed))
    assert sorted_rows(C.normalize_cells(shuffled, PROFILE).collect()) == sorted_rows(C.normalize_cells(cells.coalesce(1), PROFILE).collect())


def test_vote_totals_are_conserved(spark):
    cells = spark.createDataFrame(CELLS, CELLS_SCHEMA)
    votes = C.vote_cells(C.normalize_cells(cells, PROFILE), PROFILE)
    per_org = votes.groupBy("org__nid").agg(F.sum("value").alias("v")).agg(F.sum("v")).first()[0]
    assert per_org == votes.agg(F.sum("value")).first()[0] == 410 + 250 + 3 + 300 + 280
