"""Builders of the ten entity tables from report cells and report metadata.

``ElectionModel`` wires the operators together lazily; each property is a
DataFrame plan, and nothing runs until an action or a write.  Vote ids are the
only step that materializes (see ``tallyframe.operators.ids``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from tallyframe.functions.keys import classify_level, compose_name, election_key, format_sequential_id, hashed_key
from tallyframe.functions.text import parse_count
from tallyframe.operators import cells as C
from tallyframe.operators.ids import sequential_ids
from tallyframe.operators.reshape import keyword_flag, max_of_measures, pivot_mean, split_members
from tallyframe.profile import Profile
from tallyframe.schema import (
    AFFILIATION,
    CANDIDATE,
    DISTRICT_HIERARCHY,
    ELECTION,
    ELECTION_PRECINCT,
    GEOGRAPHICAL_UNIT,
    NOMINATING_ORGANIZATION,
    PARTY,
    RUN,
    VOTE_RECORD,
    conform_to_entity,
)
from tallyframe.sources.workspace import materialize, tasks_for

REGION_LEVEL = "region"
MAIN_LEVEL = "main"


def distinct_reports(meta: DataFrame) -> DataFrame:
    """One row per report; rows sharing a ``meta_id`` are copies."""
    return meta.dropDuplicates(["meta_id"])


def with_election_key(meta: DataFrame, profile: Profile) -> DataFrame:
    return meta.withColumn("eid", election_key("held_date", "is_individual", "is_second_round", profile.key_prefix))


def report_elections(meta: DataFrame, profile: Profile) -> DataFrame:
    """(pid, election__eid) of every report: the precinct columns that analytics join on,
    without the eligible-voter statistics that a full precinct row needs."""
    return distinct_reports(meta).select(
        F.col("meta_id").alias("pid"),
        election_key("held_date", "is_individual", "is_second_round", profile.key_prefix).alias("election__eid"),
    )


def election_keys(meta: DataFrame, profile: Profile) -> DataFrame:
    """Each distinct (polling day, ballot type, round) with its election key."""
    return with_election_key(meta.select("held_date", "is_individual", "is_second_round").distinct(), profile)


def geo_keys(meta: DataFrame, profile: Profile) -> DataFrame:
    """County and settlement keys of each report."""
    return distinct_reports(meta).select(
        "meta_id",
        hashed_key("region_name", REGION_LEVEL, profile.key_prefix).alias("region_gid"),
        hashed_key("main_name", MAIN_LEVEL, profile.key_prefix).alias("main_gid"),
    )


def build_elections(meta: DataFrame, profile: Profile) -> DataFrame:
    """One row per distinct (eid, ballot type, polling day); shared eids are kept and reported by checks."""
    return conform_to_entity(
        with_election_key(meta.select("held_date", "is_individual", "is_second_round").distinct(), profile)
        .select("eid", "is_individual", F.col("held_date").alias("start_date"))
        .distinct(),
        ELECTION,
    )


def geo_level_units(meta: DataFrame, profile: Profile, level: str) -> DataFrame:
    """Distinct names of one level (``region`` or ``main``) with key and level name."""
    col, (plain, capital) = {
        REGION_LEVEL: ("region_name", ("county", "settlement")),
        MAIN_LEVEL: ("main_name", ("settlement", "district")),
    }[level]
    names = meta.select(F.col(col).alias("name")).distinct()
    return conform_to_entity(
        names.select(
            hashed_key("name", level, profile.key_prefix).alias("gid"),
            "name",
            classify_level("name", profile.capital, capital, plain).alias("level_info"),
        ),
        GEOGRAPHICAL_UNIT,
    )


def build_geo_units(meta: DataFrame, profile: Profile) -> DataFrame:
    """Every distinct county and settlement name with its hashed key and level."""
    return geo_level_units(meta, profile, REGION_LEVEL).unionByName(geo_level_units(meta, profile, MAIN_LEVEL))


def build_hierarchy(meta: DataFrame, profile: Profile) -> DataFrame:
    """County-to-settlement edges, one per distinct name pair."""
    pairs = meta.select("region_name", "main_name").distinct()
    return conform_to_entity(
        pairs.select(
            hashed_key("region_name", REGION_LEVEL, profile.key_prefix).alias("parent__gid"),
            hashed_key("main_name", MAIN_LEVEL, profile.key_prefix).alias("child__gid"),
        ),
        DISTRICT_HIERARCHY,
    )


def external_vote_flags(meta: DataFrame, profile: Profile) -> DataFrame:
    return distinct_reports(meta).select("meta_id", keyword_flag("info", profile.keywords).alias("external_votes"))


def pivot_statistics(statistics: DataFrame, profile: Profile) -> DataFrame:
    """Mean of each register measure per report, over kept statistics."""
    return pivot_mean(statistics.filter(F.col("kept")), "inst_url", "variable", "value", profile.measures)


def eligible_voters(statistics: DataFrame, profile: Profile) -> DataFrame:
    """Largest per-measure mean per report; reports without any measure have no row."""
    wide = pivot_statistics(statistics, profile)
    return max_of_measures(wide, "inst_url", [f"measure_{i + 1}" for i in range(len(profile.measures))], "eligible_voters")


def build_precincts(meta: DataFrame, eligible: DataFrame, profile: Profile) -> DataFrame:
    """One precinct per report with name, address, keys, external flag and eligible voters (0.0 = unknown)."""
    reports = distinct_reports(meta)
    joined = reports.join(eligible.withColumnRenamed("inst_url", "meta_id"), "meta_id", "left")
    return conform_to_entity(
        joined.select(
            F.col("meta_id").alias("pid"),
            compose_name("main_name", "loc_id").alias("name"),
            F.coalesce(F.col("loc"), F.lit("")).alias("geo_info"),
            F.coalesce(F.col("eligible_voters"), F.lit(0.0)).alias("eligible_voters"),
            keyword_flag("info", profile.keywords).alias("external_votes"),
            hashed_key("main_name", MAIN_LEVEL, profile.key_prefix).alias("geo_parent__gid"),
            election_key("held_date", "is_individual", "is_second_round", profile.key_prefix).alias("election__eid"),
        ),
        ELECTION_PRECINCT,
    )


def organization_members(org_keys: DataFrame) -> DataFrame:
    """(org__nid, pos, member) for each distinct organization key."""
    return split_members(org_keys.select("org__nid").distinct(), "org__nid")


def build_organizations(vote_cells: DataFrame) -> DataFrame:
    return conform_to_entity(vote_cells.select(F.col("org__nid").alias("nid")).distinct(), NOMINATING_ORGANIZATION)


def build_parties(vote_cells: DataFrame) -> DataFrame:
    return conform_to_entity(organization_members(vote_cells).select(F.col("member").alias("pid")).distinct(), PARTY)


def build_affiliations(vote_cells: DataFrame) -> DataFrame:
    return conform_to_entity(
        organization_members(vote_cells).select(F.col("member").alias("party__pid"), "org__nid").distinct(), AFFILIATION
    )


class ElectionModel:
    """Lazily built tables of one load: cells + metadata + profile -> the ten entities.

    ``drop_equal=True`` switches to by-value dropping: every cell equal to its
    column header or to a lifted label of its row is dropped, not only the
    header and label cells themselves.
    """

    def __init__(
        self,
        cells: DataFrame,
        meta: DataFrame | None,
        profile: Profile,
        drop_equal: bool = False,
        shared: bool = False,
        first_vote: int = 0,
    ):
        """``shared=True`` is for jobs that build many tables at once: the lifted
        cells are checkpointed in id order, once, and every table derives from them.
        ``meta`` may be None for results that need cells alone; vote ids start at
        ``first_vote``."""
        self.cells = cells
        self.meta = meta
        self.profile = profile
        self.drop_equal = drop_equal
        self.shared = shared
        self.first_vote = first_vote

    # cells -----------------------------------------------------------------
    @cached_property
    def tasks(self) -> int:
        """Number of tasks that sums per report are spread over: as many as the cells take."""
        return tasks_for(self.cells, C.CELLS_PER_TASK)

    @cached_property
    def promoted(self) -> DataFrame:
        return C.promote_headers(self.cells, self.profile, self.drop_equal)

    @cached_property
    def lifted(self) -> DataFrame:
        if self.shared:
            return materialize(self.lifted_by_range.sortWithinPartitions(*C.CELL_ORDER, parse_count("value")))
        return C.lift_labels(self.promoted, self.profile, self.drop_equal)

    @cached_property
    def lifted_by_range(self) -> DataFrame:
        return C.lifted_cells(self.cells, self.profile, self.drop_equal, by_range=True)

    @cached_property
    def normalized(self) -> DataFrame:
        return C.normalized_from_lifted(self.lifted, self.profile)

    @cached_property
    def quarantine(self) -> DataFrame:
        return C.quarantine_bad_counts(self.lifted)

    @cached_property
    def statistics(self) -> DataFrame:
        return C.statistic_cells(self.normalized, self.profile)

    @cached_property
    def label_violations(self) -> DataFrame:
        return C.check_exclusive_labels(self.normalized, self.profile)

    @cached_property
    def vote_cells(self) -> DataFrame:
        """Vote cells without ids: enough for every aggregate that does not need ``vid``."""
        return C.vote_cells(self.normalized, self.profile)

    @cached_property
    def numbered_votes(self) -> DataFrame:
        """Vote cells numbered gap-free in (inst_url, table_no, row_no, variable) order.

        The value breaks ties between two cells of one row with the same name.
        The cells are range-partitioned on the table key, which the numbering
        reuses instead of shuffling again.
        """
        lifted = self.lifted if self.shared else self.lifted_by_range
        votes = C.vote_cells(C.normalized_from_lifted(lifted, self.profile), self.profile)
        numbered = sequential_ids(
            votes,
            [*C.CELL_ORDER, "value"],
            id_col="_n",
            range_partitioned_prefix=list(C.TABLE_KEY),
            materialized=self.shared,
        )
        number = F.col("_n") + F.lit(self.first_vote)
        return numbered.withColumn("vid", format_sequential_id(number, self.profile.vote_id_prefix, self.profile.vote_id_digits))

    # entities ----------------------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        return eligible_voters(self.statistics, self.profile)

    def elections(self) -> DataFrame:
        return build_elections(self.meta, self.profile)

    def geo_units(self) -> DataFrame:
        return build_geo_units(self.meta, self.profile)

    def hierarchy(self) -> DataFrame:
        return build_hierarchy(self.meta, self.profile)

    @cached_property
    def precincts(self) -> DataFrame:
        return build_precincts(self.meta, self.eligible, self.profile)

    @cached_property
    def report_elections(self) -> DataFrame:
        return report_elections(self.meta, self.profile)

    @cached_property
    def report_places(self) -> DataFrame:
        """(pid, eid, gid) of every report: its election and settlement."""
        return with_election_key(distinct_reports(self.meta), self.profile).select(
            F.col("meta_id").alias("pid"),
            "eid",
            hashed_key("main_name", MAIN_LEVEL, self.profile.key_prefix).alias("gid"),
        )

    def flat_results(self) -> DataFrame:
        """Each vote record with its candidate and the election, place and precinct of its report.

        Report columns are null for reports without metadata.
        """
        reports = with_election_key(distinct_reports(self.meta), self.profile).select(
            F.col("meta_id").alias("pid"),
            "eid",
            "held_date",
            "region_name",
            "main_name",
            compose_name("main_name", "loc_id").alias("precinct"),
            keyword_flag("info", self.profile.keywords).alias("external_votes"),
        )
        votes = self.numbered_votes.select(
            "vid",
            F.col("inst_url").alias("pid"),
            F.col("org__nid").alias("org"),
            F.col(self.profile.candidate_column).alias("candidate"),
            F.col("value").alias("votes"),
        )
        return votes.join(reports, "pid", "left").select(
            "vid", "eid", "held_date", "region_name", "main_name", "pid", "precinct", "external_votes", "org", "candidate", "votes"
        )

    def vote_records(self) -> DataFrame:
        return conform_to_entity(
            self.numbered_votes.select("vid", F.col("value").alias("vote_count"), "org__nid", F.col("inst_url").alias("precinct__pid")),
            VOTE_RECORD,
        )

    def organizations(self) -> DataFrame:
        return build_organizations(self.vote_cells)

    @cached_property
    def org_keys(self) -> DataFrame:
        """Keys of the organization table: the votes are read once for it and the tables of its members."""
        return self.organizations().select(F.col("nid").alias("org__nid"))

    def parties(self) -> DataFrame:
        return build_parties(self.org_keys)

    def affiliations(self) -> DataFrame:
        return build_affiliations(self.org_keys)

    def runs(self) -> DataFrame:
        cand = self.profile.candidate_column
        return conform_to_entity(
            self.numbered_votes.filter(F.col(cand).isNotNull()).select(
                F.col("vid").alias("vote__vid"), F.col(cand).alias("candidate__cid")
            ),
            RUN,
        )

    def candidates(self) -> DataFrame:
        cand = self.profile.candidate_column
        return conform_to_entity(
            self.vote_cells.filter(F.col(cand).isNotNull()).select(F.col(cand).alias("cid")).distinct(), CANDIDATE
        )

    def tables(self) -> dict[str, DataFrame]:
        """All ten entity tables by name."""
        return {
            "election": self.elections(),
            "geographical_unit": self.geo_units(),
            "district_hierarchy": self.hierarchy(),
            "election_precinct": self.precincts,
            "vote_record": self.vote_records(),
            "nominating_organization": self.organizations(),
            "party": self.parties(),
            "affiliation": self.affiliations(),
            "run": self.runs(),
            "candidate": self.candidates(),
        }
