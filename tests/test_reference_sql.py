"""Every job that has reference SQL returns exactly what DuckDB computes over the same tables."""

import os

import duckdb
import pytest

from tallyframe.plans import jobs
from tallyframe.plans.reference_sql import ORACLE_SQL
from tests.conftest import TABLES, sorted_rows

JOB_OF = {name: getattr(jobs, name) for name in ORACLE_SQL}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def small(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, small, name):
    folder, con = small
    df = JOB_OF[name](spark, folder)
    rel = con.sql(ORACLE_SQL[name])
    assert list(df.columns) == list(rel.columns)
    assert sorted_rows(df.collect()) == sorted_rows(rel.fetchall())


ODD_CHECKED = ("normalize_cells", "build_vote_records", "votes_by_org_election", "build_precincts", "explode_keywords")


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    con = _duck(folder)
    assert sorted_rows(JOB_OF[name](spark, folder).collect()) == sorted_rows(con.sql(ORACLE_SQL[name]).fetchall())
