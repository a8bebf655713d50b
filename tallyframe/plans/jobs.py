"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``report_cells``, ``report_meta``, ``crawled_pages``, ``alias_rules``,
``profile_terms`` as ``<name>.parquet``) and returns the result DataFrame.

Jobs that write (the load, quarantines, crawl outputs, round trips, streams)
write below one folder per job and input folder (``tallyframe.sources.workspace.job_dir``)
and return what they wrote, read back.  A second run replaces the tables of the first, and
a stream goes on from where it stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.functions.keys import election_key
from tallyframe.functions.text import clean_text
from tallyframe.operators import cells as C
from tallyframe.operators import crawl as K
from tallyframe.operators.graph import bipartite_components
from tallyframe.operators.reshape import complete_columns
from tallyframe.operators.reshape import explode_keywords as explode_keyword_tokens
from tallyframe.operators.reshape import one_hot_keywords as one_hot_keyword_flags
from tallyframe.operators.reshape import split_members as split_member_pieces
from tallyframe.plans import analytics as A
from tallyframe.plans import entities as E
from tallyframe.plans.collect import CrawlWalk
from tallyframe.plans.extend import FIRST_PART, keep_days, read_dataset_table, split_latest_day, store_part
from tallyframe.plans.links import LinkStore
from tallyframe.plans.load import load_dataset
from tallyframe.profile import CrawlProfile, Profile, profile_from_tables
from tallyframe.schema import GEOGRAPHICAL_UNIT, VOTE_RECORD
from tallyframe.sources import tables as S
from tallyframe.sources.workspace import job_dir
from tallyframe.streaming import common as SC
from tallyframe.streaming.fetches import merge_latest_fetches, read_latest_fetches, start_latest_fetches
from tallyframe.streaming.listing import read_listing_records, start_listing_records
from tallyframe.streaming.totals import read_vote_totals, start_vote_totals

# inputs ---------------------------------------------------------------------------
def _cells(spark, d) -> DataFrame:
    return S.read_table(spark, d, "report_cells")


def _meta(spark, d) -> DataFrame:
    return S.read_table(spark, d, "report_meta")


def _pages(spark, d) -> DataFrame:
    return S.read_table(spark, d, "crawled_pages")


def _profile(spark, d) -> Profile:
    return profile_from_tables(spark, d)


def _model(spark, d, drop_equal=False) -> E.ElectionModel:
    return E.ElectionModel(_cells(spark, d), _meta(spark, d), _profile(spark, d), drop_equal=drop_equal)


def _cell_model(spark, d, drop_equal=False) -> E.ElectionModel:
    """For results that need the report cells alone."""
    return E.ElectionModel(_cells(spark, d), None, _profile(spark, d), drop_equal=drop_equal)


def _walk(spark, d) -> CrawlWalk:
    return CrawlWalk(_pages(spark, d), CrawlProfile())


# scans ------------------------------------------------------------------------------
def scan_cells(spark: SparkSession, d: str) -> DataFrame:
    """Report cells read with their declared schema, ``inst_url`` exposed as ``meta_id``."""
    return S.scan_cells(spark, S.table_path(d, "report_cells"))


def scan_report_meta(spark: SparkSession, d: str) -> DataFrame:
    """Report metadata read with its declared schema, with the election key and ``start_date``."""
    return S.scan_report_meta(spark, S.table_path(d, "report_meta"))


# cells ------------------------------------------------------------------------------
def header_cells(spark: SparkSession, d: str) -> DataFrame:
    """Row-0 cells of placeholder columns: the header that names each column."""
    return C.header_cells(_cells(spark, d), _profile(spark, d))


def promote_headers(spark: SparkSession, d: str) -> DataFrame:
    """Cells with placeholder columns renamed by their header, header cells dropped."""
    return C.promote_headers(_cells(spark, d), _profile(spark, d))


def drop_equal_values(spark: SparkSession, d: str) -> DataFrame:
    """Header promotion that also drops every data cell equal to its column header."""
    return C.drop_equal_values(_cells(spark, d), _profile(spark, d))


def lift_label(spark: SparkSession, d: str) -> DataFrame:
    """Cells with the candidate-name label of their row copied on, label cells dropped."""
    profile = _profile(spark, d)
    return C.lift_label(C.promote_headers(_cells(spark, d), profile), profile.labels[2], "label")


def lift_labels(spark: SparkSession, d: str) -> DataFrame:
    """Measure cells with all six row labels as columns, values still text."""
    m = _cell_model(spark, d)
    return m.lifted.select(*C.CELL_COLUMNS, *m.profile.label_columns)


def parse_counts(spark: SparkSession, d: str) -> DataFrame:
    """Measure cells whose text reads as a whole number, as bigint."""
    return C.parse_counts(_cell_model(spark, d).lifted).select(*C.CELL_ORDER, "value")


def quarantine_bad_counts(spark: SparkSession, d: str) -> DataFrame:
    """Measure cells whose count cannot be read, with the reason; written as the quarantine table."""
    m = _cell_model(spark, d)
    out = job_dir(spark, "quarantine_bad_counts", d)
    return S.replace_table(m.quarantine, out)


def _normalized(spark, d, name, drop_equal=False) -> DataFrame:
    m = _cell_model(spark, d, drop_equal=drop_equal)
    S.replace_table(m.quarantine, posixpath.join(job_dir(spark, name, d), "quarantine"))
    return m.normalized


def normalize_cells(spark: SparkSession, d: str) -> DataFrame:
    """Measure cells with real names, lifted labels, integer values and a statistic flag.

    Cells whose count cannot be read are written to the job's quarantine table.
    """
    return _normalized(spark, d, "normalize_cells")


def normalize_cells_by_value(spark: SparkSession, d: str) -> DataFrame:
    """Normalization that drops every cell equal to a header or a lifted label of its row; unreadable counts go to quarantine."""
    return _normalized(spark, d, "normalize_cells_by_value", drop_equal=True)


def statistic_cells(spark: SparkSession, d: str) -> DataFrame:
    """Statistic cells with canonical names, section and whether the section is kept."""
    return _cell_model(spark, d).statistics


def canonical_variable(spark: SparkSession, d: str) -> DataFrame:
    """Each statistic name with its canonical spelling after the ordered variable rules."""
    m = _cell_model(spark, d)
    return C.canonical_variables(m.normalized, m.profile)


def canonical_org(spark: SparkSession, d: str) -> DataFrame:
    """Each triple of organization labels with its canonical organization key."""
    m = _cell_model(spark, d)
    return C.canonical_orgs(m.normalized, m.profile)


def check_exclusive_labels(spark: SparkSession, d: str) -> DataFrame:
    """Vote rows carrying all three organization labels (the check fails when any exist)."""
    return _cell_model(spark, d).label_violations


def check_cell_keys(spark: SparkSession, d: str) -> DataFrame:
    """Cells sharing a row and column name after header promotion."""
    return C.check_cell_keys(_cell_model(spark, d).promoted)


def sequential_vote_ids(spark: SparkSession, d: str) -> DataFrame:
    """Gap-free vote ids of the vote cells in (report, table, row, column) order."""
    return _cell_model(spark, d).numbered_votes.select(*C.CELL_ORDER, "vid")


# metadata ---------------------------------------------------------------------------
def clean_info_text(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned info text of each report."""
    reports = E.distinct_reports(_meta(spark, d)).filter(F.col("info").isNotNull())
    return reports.select("meta_id", clean_text("info").alias("clean"))


def explode_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned lower-case keyword tokens of each report's info text."""
    return explode_keyword_tokens(E.distinct_reports(_meta(spark, d)))


def one_hot_keywords(spark: SparkSession, d: str) -> DataFrame:
    """One flag per external-vote keyword telling whether a report's info holds it."""
    return one_hot_keyword_flags(E.distinct_reports(_meta(spark, d)), _profile(spark, d).keywords)


def external_vote_flags(spark: SparkSession, d: str) -> DataFrame:
    """Whether a report's info marks external, special or re-registered voting."""
    return E.external_vote_flags(_meta(spark, d), _profile(spark, d))


def election_key_query(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct (polling day, ballot type, round) with its election key."""
    meta = _meta(spark, d).select("held_date", "is_individual", "is_second_round").distinct()
    return meta.withColumn("eid", election_key("held_date", "is_individual", "is_second_round"))


def geo_key(spark: SparkSession, d: str) -> DataFrame:
    """County and settlement keys of each report."""
    return E.geo_keys(_meta(spark, d), _profile(spark, d))


# statistics -------------------------------------------------------------------------
def pivot_statistics(spark: SparkSession, d: str) -> DataFrame:
    """Mean of each register measure per report, over kept statistics."""
    m = _cell_model(spark, d)
    return E.pivot_statistics(m.statistics, m.profile)


def eligible_voters(spark: SparkSession, d: str) -> DataFrame:
    """Eligible voters per report: the largest per-measure mean."""
    return _cell_model(spark, d).eligible


# entities ---------------------------------------------------------------------------
def build_elections(spark: SparkSession, d: str) -> DataFrame:
    """The election table."""
    return E.build_elections(_meta(spark, d), _profile(spark, d))


def build_geo_units(spark: SparkSession, d: str) -> DataFrame:
    """The geographical-unit table: counties and settlements with hashed keys and levels."""
    return E.build_geo_units(_meta(spark, d), _profile(spark, d))


def build_geo_hierarchy(spark: SparkSession, d: str) -> DataFrame:
    """County-to-settlement edges."""
    return E.build_hierarchy(_meta(spark, d), _profile(spark, d))


def build_precincts(spark: SparkSession, d: str) -> DataFrame:
    """The precinct table: one row per report."""
    return _model(spark, d).precincts


def build_vote_records(spark: SparkSession, d: str) -> DataFrame:
    """The vote table with gap-free ids."""
    return _cell_model(spark, d).vote_records()


def build_vote_records_by_value(spark: SparkSession, d: str) -> DataFrame:
    """The vote table over by-value normalized cells."""
    return _cell_model(spark, d, drop_equal=True).vote_records()


def build_organizations(spark: SparkSession, d: str) -> DataFrame:
    """The nominating-organization table."""
    return _cell_model(spark, d).organizations()


def build_parties(spark: SparkSession, d: str) -> DataFrame:
    """The party table: members of the organization keys."""
    return _cell_model(spark, d).parties()


def build_affiliations(spark: SparkSession, d: str) -> DataFrame:
    """Party-to-organization bridge."""
    return _cell_model(spark, d).affiliations()


def build_runs(spark: SparkSession, d: str) -> DataFrame:
    """Vote-to-candidate bridge for candidate-ballot records."""
    return _cell_model(spark, d).runs()


def build_candidates(spark: SparkSession, d: str) -> DataFrame:
    """The candidate table: distinct candidate names of the runs."""
    return _cell_model(spark, d).candidates()


def split_members(spark: SparkSession, d: str) -> DataFrame:
    """Members of each organization key, split at every hyphen."""
    return split_member_pieces(_cell_model(spark, d).vote_cells.select("org__nid").distinct(), "org__nid")


# checks -----------------------------------------------------------------------------
def _shared_tables(spark, d):
    m = E.ElectionModel(_cells(spark, d), _meta(spark, d), _profile(spark, d), shared=True)
    return m.tables()


def check_keys(spark: SparkSession, d: str) -> DataFrame:
    """Repeated keys and nulls in required columns of the built tables."""
    from tallyframe.operators.checks import check_keys as keys

    return keys(_shared_tables(spark, d))


def check_references(spark: SparkSession, d: str) -> DataFrame:
    """Foreign-key values of the built tables without a parent row."""
    from tallyframe.operators.checks import check_references as refs

    return refs(_shared_tables(spark, d))


# the load and round trips -------------------------------------------------------------
def load_election_dataset(spark: SparkSession, d: str) -> DataFrame:
    """The whole load: ten checked tables each replacing its folder; row counts."""
    cells = S.read_declared(spark, S.table_path(d, "report_cells"), S.CELLS_SCHEMA)
    meta = S.read_declared(spark, S.table_path(d, "report_meta"), S.META_SCHEMA)
    return load_dataset(cells, meta, _profile(spark, d), job_dir(spark, "election_dataset", d))


def extend_election_dataset(spark: SparkSession, d: str) -> DataFrame:
    """Store the dataset without its latest polling day, then add that day; returns the vote table.

    Votes stored first keep their ids, and the added ones go on from there.
    """
    out, profile = job_dir(spark, "extended_dataset", d), _profile(spark, d)
    day, others, latest = split_latest_day(_cells(spark, d), _meta(spark, d))
    keep_days(spark, out, FIRST_PART, day)
    store_part(*others, profile, out)
    if day:
        store_part(*latest, profile, out, day)
    return read_dataset_table(spark, out, "vote_record")


def flat_results(spark: SparkSession, d: str) -> DataFrame:
    """Every vote record with its election, place, precinct, organization and candidate, as one written table."""
    out = job_dir(spark, "flat_results", d)
    return S.replace_table(_model(spark, d).flat_results(), out)


def replace_table_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Write an older vote table, replace it with the current one, and read the folder back."""
    out = job_dir(spark, "vote_record", d)
    older = spark.createDataFrame([("vi-older", -1, "OLDER", "older")], VOTE_RECORD.schema)
    S.replace_table(older, out)
    records = _cell_model(spark, d).vote_records()
    return S.replace_table(records, out)


def append_table_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Empty the geography table, append the county then the settlement level, read it back."""
    out = job_dir(spark, "geographical_unit", d)
    meta, profile = _meta(spark, d), _profile(spark, d)
    S.purge_table(spark, GEOGRAPHICAL_UNIT.schema, out)
    S.append_table(E.geo_level_units(meta, profile, E.REGION_LEVEL), out)
    S.append_table(E.geo_level_units(meta, profile, E.MAIN_LEVEL), out)
    return S.read_stored(spark, out)


# analytics -----------------------------------------------------------------------------
def votes_by_org_election(spark: SparkSession, d: str) -> DataFrame:
    """Total votes, records and precincts of each organization in each election."""
    m = _model(spark, d)
    return A.votes_by_org_election(A.votes_by_precinct_org(m.vote_cells, m.tasks), m.report_elections)


def org_vote_share_by_election(spark: SparkSession, d: str) -> DataFrame:
    """Share and rank of each organization in its election."""
    return A.org_vote_share_by_election(votes_by_org_election(spark, d))


def vote_share_by_precinct(spark: SparkSession, d: str) -> DataFrame:
    """Share of each organization in each precinct report."""
    m = _cell_model(spark, d)
    return A.vote_share_by_precinct(m.vote_cells, m.tasks)


def precinct_winners(spark: SparkSession, d: str) -> DataFrame:
    """Leading organizations of each precinct with their margin."""
    return A.precinct_winners(vote_share_by_precinct(spark, d))


def party_votes_via_affiliation(spark: SparkSession, d: str) -> DataFrame:
    """Votes credited to each party through its organizations, per election."""
    m = _model(spark, d)
    return A.party_votes_via_affiliation(A.votes_by_org_election(A.votes_by_precinct_org(m.vote_cells, m.tasks), m.report_elections))


def candidate_totals(spark: SparkSession, d: str) -> DataFrame:
    """Votes and precinct count of each candidate name per election."""
    m = _model(spark, d)
    return A.candidate_totals(m.vote_cells, m.report_elections, m.profile)


def votes_by_county(spark: SparkSession, d: str) -> DataFrame:
    """Votes of each organization per election and county."""
    m = _model(spark, d)
    return A.votes_by_county(m.vote_cells, m.meta, m.profile, m.tasks)


def turnout_by_precinct(spark: SparkSession, d: str) -> DataFrame:
    """Voters who appeared over eligible voters, per report."""
    m = _cell_model(spark, d)
    return A.turnout_by_precinct(m.statistics, m.profile)


def turnout_by_settlement(spark: SparkSession, d: str) -> DataFrame:
    """Turnout per election, county and settlement."""
    m = _model(spark, d)
    return A.turnout_by_settlement(A.turnout_by_precinct(m.statistics, m.profile), m.meta, m.profile)


def overvote_precincts(spark: SparkSession, d: str) -> DataFrame:
    """Reports whose votes exceed their eligible voters."""
    m = _cell_model(spark, d)
    return A.overvote_precincts(m.normalized, m.profile)


def ballot_balance(spark: SparkSession, d: str) -> DataFrame:
    """Vote totals of each report against its valid-ballot statistic."""
    m = _cell_model(spark, d)
    return A.ballot_balance(m.normalized, m.profile)


def precincts_without_votes(spark: SparkSession, d: str) -> DataFrame:
    """Precincts with no vote record, and whether they had cells at all."""
    m = _model(spark, d)
    return A.precincts_without_votes(m.precincts, m.vote_cells, m.cells)


def alias_rule_audit(spark: SparkSession, d: str) -> DataFrame:
    """Names and records that each rewrite rule changes, to show idle and greedy rules."""
    m = _cell_model(spark, d)
    return A.alias_rule_audit(m.normalized, S.read_table(spark, d, "alias_rules"), m.profile)


def statistic_identities(spark: SparkSession, d: str) -> DataFrame:
    """Valid plus invalid ballots of each report against the ballots in the urn."""
    m = _cell_model(spark, d)
    return A.statistic_identities(m.statistics, m.profile)


def results_by_geo_unit(spark: SparkSession, d: str) -> DataFrame:
    """Votes of each organization rolled up through the geographic hierarchy."""
    m = _model(spark, d)
    return A.results_by_geo_unit(m.vote_cells, m.report_places, m.geo_units(), m.hierarchy(), m.tasks)


def org_swing_by_settlement(spark: SparkSession, d: str) -> DataFrame:
    """Change of each organization's share per settlement since the previous comparable election."""
    m = _model(spark, d)
    return A.org_swing_by_settlement(m.vote_cells, m.report_places, m.profile, m.tasks)


def split_ticket_votes(spark: SparkSession, d: str) -> DataFrame:
    """Candidate votes against party-list votes of each organization per polling station."""
    m = _cell_model(spark, d)
    return A.split_ticket_votes(m.vote_cells, m.tasks)


def split_statistics_by_turnout(spark: SparkSession, d: str) -> DataFrame:
    """Statistics of the reports with and without turnout, and which of them are complete.

    Each group is written as a table with one column per statistic that all its reports have.
    """
    out = job_dir(spark, "split_statistics_by_turnout", d)
    m = _cell_model(spark, d)
    means = S.replace_table(A.statistics_by_turnout(m.statistics, m.profile), posixpath.join(out, "means"))
    groups = []
    for has_turnout, name in ((True, "with_turnout"), (False, "without_turnout")):
        wide, filled = complete_columns(means.filter(F.col("has_turnout") == has_turnout), "inst_url", "variable", "value")
        S.replace_table(wide, posixpath.join(out, name))
        groups.append(filled.select(F.lit(has_turnout).alias("has_turnout"), "variable", "reports", "filled", "complete"))
    return groups[0].unionByName(groups[1])


def coalition_blocs(spark: SparkSession, d: str) -> DataFrame:
    """Parties connected through shared organizations; bloc = smallest party of the component."""
    aff = _cell_model(spark, d).affiliations()
    labels = bipartite_components(aff, "party__pid", "org__nid")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("party__pid").alias("party"), F.col("label").alias("bloc"), "size")


def approx_distinct_candidates(spark: SparkSession, d: str) -> DataFrame:
    """Estimated number of distinct candidate names per election."""
    m = _model(spark, d)
    return A.approx_distinct_candidates(m.vote_cells, m.report_elections, m.profile)


def approx_vote_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Median and 90th percentile of record vote counts per election."""
    m = _model(spark, d)
    return A.vote_quantiles(m.vote_cells, m.report_elections, tasks=m.tasks)


# crawl ----------------------------------------------------------------------------------
def latest_fetches(spark: SparkSession, d: str) -> DataFrame:
    """Latest successful fetch of every URL in the crawl store."""
    return _walk(spark, d).latest


def extract_link_ids(spark: SparkSession, d: str) -> DataFrame:
    """Election ids of the anchors of election-list pages."""
    return _walk(spark, d).link_ids_all.select("fetch_id", "pos", "ea")


def expand_letter_urls(spark: SparkSession, d: str) -> DataFrame:
    """Settlement-index URLs: every election id crossed with the letters."""
    return _walk(spark, d).letter_urls_all


def extract_settlement_links(spark: SparkSession, d: str) -> DataFrame:
    """Settlement-page links of the letter index pages."""
    return _walk(spark, d).settlement_links_all.select("fetch_id", "pos", "link")


def extract_listing_records(spark: SparkSession, d: str) -> DataFrame:
    """Station rows of settlement pages: link, address, notes."""
    return _walk(spark, d).listing_records_all


def quarantine_listing_pages(spark: SparkSession, d: str) -> DataFrame:
    """Settlement pages with an unexpected station table, with the reason; written as the quarantine table."""
    out = job_dir(spark, "listing_quarantine", d)
    return S.replace_table(K.listing_quarantine(_walk(spark, d).listing_outcomes_all), out)


def extract_url_params(spark: SparkSession, d: str) -> DataFrame:
    """Election and station parameters of settlement-page URLs and station links."""
    return _walk(spark, d).url_params_all.drop("url")


def route_report_urls(spark: SparkSession, d: str) -> DataFrame:
    """The two report URLs of every station row."""
    return _walk(spark, d).report_urls_all.drop("page_url")


def select_report_pages(spark: SparkSession, d: str) -> DataFrame:
    """Latest stored HTML of every linked report page."""
    w = _walk(spark, d)
    return K.select_report_pages(w.report_urls_all, w.pages)


def tables_to_cells(spark: SparkSession, d: str) -> DataFrame:
    """Every table of every stored report page melted to report cells."""
    return _walk(spark, d).report_cells()


def _links(spark, d) -> LinkStore:
    """The stored links of the crawl, brought up to date."""
    store = LinkStore(_pages(spark, d), job_dir(spark, "crawl_links", d))
    store.add_new_fetches()
    return store


def crawl_link_store(spark: SparkSession, d: str) -> DataFrame:
    """Links found in stored pages, kept in a table that grows with the crawl; only new pages are parsed.

    The quarantine of settlement pages and the pending list are written beside it.
    """
    store, out = _links(spark, d), job_dir(spark, "crawl_links", d)
    S.replace_table(store.quarantine(), posixpath.join(out, "quarantine"))
    S.replace_table(store.pending(), posixpath.join(out, "pending_urls"))
    return store.links().select("fetch_id", "url", "stage")


def pending_urls(spark: SparkSession, d: str) -> DataFrame:
    """Discovered URLs still lacking a successful fetch, with their stage; written as the pending list.

    Links come from the stored ones, so a resumed crawl parses only pages it has not parsed before.
    """
    return S.replace_table(_links(spark, d).pending(), job_dir(spark, "pending_urls", d))


def collect_report_pages(spark: SparkSession, d: str) -> DataFrame:
    """Walk the stored crawl; write report pages, the settlement-page quarantine and the pending list."""
    w = CrawlWalk(_pages(spark, d), CrawlProfile(), shared=True)
    out = job_dir(spark, "collect", d)
    S.replace_table(w.walk_quarantine(), posixpath.join(out, "listing_quarantine"))
    S.replace_table(w.pending(), posixpath.join(out, "pending_urls"))
    pages = S.replace_table(w.report_pages(), posixpath.join(out, "report_pages"))
    w.release()
    return pages


def crawl_reachability(spark: SparkSession, d: str) -> DataFrame:
    """Every URL reachable from the election list, with link distance and fetch state."""
    return _walk(spark, d).reachability()


def _crawled_model(spark, d, walk: CrawlWalk, out: str) -> E.ElectionModel:
    """The model over the cells of the stored report pages; unreadable counts go to quarantine."""
    cells = S.replace_table(walk.report_cells(), posixpath.join(out, "cells"))
    model = E.ElectionModel(cells, None, _profile(spark, d), shared=True)
    S.replace_table(model.quarantine, posixpath.join(out, "quarantine"))
    return model


def pages_to_vote_records(spark: SparkSession, d: str) -> DataFrame:
    """Stored report pages -> melted cells -> normalized cells -> vote table."""
    out = job_dir(spark, "pages_to_vote_records", d)
    model = _crawled_model(spark, d, _walk(spark, d), out)
    return S.replace_table(model.vote_records(), posixpath.join(out, "vote_record"))


def crawled_station_results(spark: SparkSession, d: str) -> DataFrame:
    """Votes of each organization on every linked report page, with the station's address and notes."""
    out = job_dir(spark, "crawled_station_results", d)
    w = CrawlWalk(_pages(spark, d), CrawlProfile(), shared=True)
    S.replace_table(K.listing_quarantine(w.listing_outcomes_all), posixpath.join(out, "listing_quarantine"))
    model = _crawled_model(spark, d, w, out)
    results = S.replace_table(A.station_results(model.vote_cells, w.station_links()), posixpath.join(out, "results"))
    w.release()
    return results


# streams --------------------------------------------------------------------------------
def stream_latest_fetches(spark: SparkSession, d: str) -> DataFrame:
    """Latest successful fetch per URL maintained by a stream over the crawl store."""
    table = S.table_path(d, "crawled_pages")
    out = SC.source_run(spark, job_dir(spark, "stream_latest_fetches", d), table)
    source = SC.stream_source(spark, table, S.PAGES_SCHEMA)
    start_latest_fetches(source, posixpath.join(out, "fetches"), posixpath.join(out, "progress"))
    merge_latest_fetches(spark, posixpath.join(out, "fetches"))
    return read_latest_fetches(spark, posixpath.join(out, "fetches"))


def stream_listing_records(spark: SparkSession, d: str) -> DataFrame:
    """Station rows extracted by a stream over the crawl store."""
    table = S.table_path(d, "crawled_pages")
    out = SC.source_run(spark, job_dir(spark, "stream_listing_records", d), table)
    source = SC.stream_source(spark, table, S.PAGES_SCHEMA)
    start_listing_records(source, posixpath.join(out, "table"), posixpath.join(out, "checkpoint"))
    return read_listing_records(spark, posixpath.join(out, "table"))


def stream_vote_totals(spark: SparkSession, d: str) -> DataFrame:
    """Running vote totals per election and organization from a stream of report cells."""
    table = S.table_path(d, "report_cells")
    out = SC.source_run(spark, job_dir(spark, "stream_vote_totals", d), table)
    source = SC.stream_source(spark, table, S.CELLS_SCHEMA)
    profile = _profile(spark, d)
    start_vote_totals(source, profile, posixpath.join(out, "versions"), posixpath.join(out, "progress"))
    totals = read_vote_totals(spark, posixpath.join(out, "versions"), E.report_elections(_meta(spark, d), profile))
    return S.replace_table(totals, posixpath.join(out, "totals"))
