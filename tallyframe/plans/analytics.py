"""Questions the model exists to answer: votes by organization, election, county,
precinct and candidate, shares, winners, turnout and data-quality alarms.

Vote cells are the large input and a single report can hold a large share of
them, so every join to precinct or report rows happens *after* a partial
aggregation per (precinct, ...): the hot report then reaches the join as a few
rows, not as its cells.  None of these queries needs vote ids, so they skip the
ordering step.

Sums per precinct grow with the number of reports and compress well, so partitions merged by
their size in bytes would hold more and more of them.  Functions that join or compare such
sums take ``tasks``, the number of tasks to spread them over; None leaves it to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallyframe.functions.text import org_text
from tallyframe.operators.cells import has_all_org_labels, votes_beside_statistics
from tallyframe.operators.graph import ancestors
from tallyframe.operators.reshape import pivot_mean
from tallyframe.plans.entities import distinct_reports, with_election_key
from tallyframe.profile import Profile


def spread(sums: DataFrame, tasks: int | None, key: str = "pid") -> DataFrame:
    """``sums`` dealt out by ``key`` to that many tasks."""
    return sums.repartition(tasks, key) if tasks else sums


def votes_by_precinct_org(vote_cells: DataFrame, tasks: int | None = None) -> DataFrame:
    """(pid, org, votes, records) per precinct report and organization."""
    sums = vote_cells.groupBy(F.col("inst_url").alias("pid"), F.col("org__nid").alias("org")).agg(
        F.sum("value").alias("votes"), F.count(F.lit(1)).alias("records")
    )
    return spread(sums, tasks)


def votes_by_org_election(per_precinct: DataFrame, precincts: DataFrame) -> DataFrame:
    """Total votes, records and precincts of each organization in each election.

    ``per_precinct`` has one row per (pid, org), as ``votes_by_precinct_org`` gives.
    """
    joined = per_precinct.join(precincts.select("pid", F.col("election__eid").alias("eid")), "pid")
    # (pid, org) is unique and each pid has one eid,
    # so counting rows counts distinct precincts without a distinct aggregation.
    return joined.groupBy("eid", "org").agg(
        F.sum("votes").alias("votes"),
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("precincts"),
    )


def org_vote_share_by_election(by_org: DataFrame) -> DataFrame:
    """Share of each organization in its election's votes and its rank (1, 1, 3 on ties)."""
    per_eid = Window.partitionBy("eid")
    total = F.sum("votes").over(per_eid)
    return by_org.select(
        "eid",
        "org",
        "votes",
        F.when(total != 0, F.col("votes") / total).alias("share"),
        F.rank().over(per_eid.orderBy(F.desc("votes"))).alias("rank"),
    )


def vote_share_by_precinct(vote_cells: DataFrame, tasks: int | None = None) -> DataFrame:
    """Share of each organization in the votes of each precinct report."""
    per_precinct = votes_by_precinct_org(vote_cells, tasks)
    total = F.sum("votes").over(Window.partitionBy("pid"))
    return per_precinct.select("pid", "org", "votes", F.when(total != 0, F.col("votes") / total).alias("share"))


def precinct_winners(shares: DataFrame) -> DataFrame:
    """Organizations with the largest votes of their precinct, ties kept, with the margin
    over the best other organization (0 on ties, the votes when alone)."""
    ordered = Window.partitionBy("pid").orderBy(F.desc("votes"))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = shares.select(
        "pid",
        "org",
        "votes",
        F.max("votes").over(Window.partitionBy("pid")).alias("_top"),
        F.nth_value("votes", 2).over(whole).alias("_second"),
    )
    return ranked.filter(F.col("votes") == F.col("_top")).select(
        "pid", "org", "votes", (F.col("votes") - F.coalesce(F.col("_second"), F.lit(0))).alias("margin")
    )


def party_votes_via_affiliation(by_org: DataFrame) -> DataFrame:
    """Votes credited in full to each member party of every organization, per election.

    The members are the pieces of the organization key, each counted once.
    """
    parties = F.explode(F.array_distinct(F.split("org", "-", -1))).alias("party")
    return by_org.select("eid", "votes", parties).groupBy("eid", "party").agg(
        F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("organizations")
    )


def candidate_totals(vote_cells: DataFrame, precincts: DataFrame, profile: Profile) -> DataFrame:
    """Votes and precinct count of each candidate name in each election."""
    cand = profile.candidate_column
    per_precinct = (
        vote_cells.filter(F.col(cand).isNotNull())
        .groupBy(F.col("inst_url").alias("pid"), F.col(cand).alias("candidate"))
        .agg(F.sum("value").alias("votes"))
    )
    joined = per_precinct.join(precincts.select("pid", F.col("election__eid").alias("eid")), "pid")
    return joined.groupBy("eid", "candidate").agg(F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("precincts"))


def votes_by_county(vote_cells: DataFrame, meta: DataFrame, profile: Profile, tasks: int | None = None) -> DataFrame:
    """Votes of each organization per election and county (county names as stored)."""
    per_precinct = votes_by_precinct_org(vote_cells, tasks)
    reports = with_election_key(distinct_reports(meta), profile).select(F.col("meta_id").alias("pid"), "eid", "region_name")
    return per_precinct.join(reports, "pid").groupBy("eid", "region_name", "org").agg(F.sum("votes").alias("votes"))


def turnout_by_precinct(statistics: DataFrame, profile: Profile) -> DataFrame:
    """Voters who appeared over eligible voters, per report with an eligible-voter count.

    One grouping gives the register measures and the voters who appeared.
    """
    means = pivot_mean(statistics.filter("kept"), "inst_url", "variable", "value", [*profile.measures, profile.turnout_measure])
    *register, appeared = means.columns[1:]
    counted = means.select("inst_url", F.greatest(*register).alias("eligible_voters"), F.col(appeared).alias("appeared"))
    return counted.filter(F.col("eligible_voters").isNotNull()).withColumn(
        "turnout", F.when(F.col("eligible_voters") != 0, F.col("appeared") / F.col("eligible_voters"))
    )


def statistic_identities(statistics: DataFrame, profile: Profile) -> DataFrame:
    """Valid plus invalid ballots against the ballots found in the urn, per report.

    Each number is the mean of the report's kept cells of that name; a missing one
    leaves the difference unknown.  Reports with none of the three have no row.
    """
    names = [profile.valid_ballots_measure, profile.invalid_ballots_measure, *profile.urn_ballots_measures]
    means = pivot_mean(statistics.filter("kept"), "inst_url", "variable", "value", names)
    valid, invalid, *urn = means.columns[1:]
    numbers = means.select("inst_url", F.col(valid).alias("valid"), F.col(invalid).alias("invalid"), F.coalesce(*urn).alias("in_urn"))
    return (
        numbers.filter(F.coalesce("valid", "invalid", "in_urn").isNotNull())
        .withColumn("difference", F.col("valid") + F.col("invalid") - F.col("in_urn"))
        .withColumn("balanced", F.abs("difference") < 1e-6)
    )


def ballot_balance(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Reports' vote-record totals against their valid-ballot statistic.

    One row per report having both: the sum of its vote records, the mean of its
    kept valid-ballot statistic cells, and votes minus valid ballots.  In a
    consistent report the difference is 0; anything else marks a counting or
    melting error.
    """
    sides = votes_beside_statistics(normalized, profile, [profile.valid_ballots_measure])
    return sides.withColumnRenamed("measure_1", "valid_ballots").dropna().withColumn(
        "difference", F.col("votes") - F.col("valid_ballots")
    )


def turnout_by_settlement(turnout: DataFrame, meta: DataFrame, profile: Profile) -> DataFrame:
    """Turnout per election, county and settlement over precincts with both counts.

    Precincts count when they have voters who appeared and a positive eligible
    count; turnout is the ratio of the sums.  County and settlement names are
    used as stored, so same-named settlements of different counties stay apart.
    """
    usable = turnout.filter(F.col("appeared").isNotNull() & (F.col("eligible_voters") > 0))
    reports = with_election_key(distinct_reports(meta), profile).select(
        F.col("meta_id").alias("inst_url"), "eid", "region_name", "main_name"
    )
    sums = usable.join(reports, "inst_url").groupBy("eid", "region_name", "main_name").agg(
        F.count(F.lit(1)).alias("precincts"),
        F.sum("appeared").alias("appeared"),
        F.sum("eligible_voters").alias("eligible_voters"),
    )
    return sums.withColumn("turnout", F.col("appeared") / F.col("eligible_voters"))


def overvote_precincts(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Reports whose vote records add up to more than their (positive) eligible voters."""
    sides = votes_beside_statistics(normalized, profile, profile.measures)
    eligible = F.greatest(*sides.columns[2:])
    return (
        sides.select("pid", "votes", eligible.alias("eligible_voters"))
        .filter((F.col("eligible_voters") > 0) & (F.col("votes") > F.col("eligible_voters")))
        .withColumn("excess", F.col("votes") - F.col("eligible_voters"))
    )


def precincts_without_votes(precincts: DataFrame, vote_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Precincts with no vote record; ``has_cells`` tells whether the report had any cell."""
    voted = vote_cells.select(F.col("inst_url").alias("pid")).distinct()
    melted = cells.select(F.col("inst_url").alias("pid")).distinct().withColumn("has_cells", F.lit(True))
    return (
        precincts.select("pid", "election__eid")
        .join(voted, "pid", "left_anti")
        .join(melted, "pid", "left")
        .select("pid", "election__eid", F.coalesce(F.col("has_cells"), F.lit(False)).alias("has_cells"))
    )


def approx_distinct_candidates(vote_cells: DataFrame, precincts: DataFrame, profile: Profile, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct candidate names per election (rsd 1%)."""
    cand = profile.candidate_column
    pairs = vote_cells.filter(F.col(cand).isNotNull()).select(F.col("inst_url").alias("pid"), F.col(cand).alias("candidate")).distinct()
    joined = pairs.join(precincts.select("pid", F.col("election__eid").alias("eid")), "pid")
    return joined.groupBy("eid").agg(F.approx_count_distinct("candidate", rsd).cast("double").alias("approx_candidates"))


def vote_quantiles(vote_cells: DataFrame, report_elections: DataFrame, quantiles=(0.5, 0.9), tasks: int | None = None) -> DataFrame:
    """Median and 90th percentile of record vote counts per election, with the record count.

    Records are first reduced to a histogram of (precinct, count) -> records,
    partially aggregated before any shuffle, so a precinct with very many
    records reaches the join with reports as one row per distinct count.  The
    quantiles are then read from running sums over the distinct counts of each
    election (a bounded set), which gives exact ranks.
    """
    hist = vote_cells.groupBy(F.col("inst_url").alias("pid"), F.col("value").alias("vote_count")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_eid = (
        spread(hist, tasks).join(report_elections.select("pid", F.col("election__eid").alias("eid")), "pid")
        .groupBy("eid", "vote_count")
        .agg(F.sum("n").alias("n"))
    )
    ordered = Window.partitionBy("eid").orderBy("vote_count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_eid.select(
        "eid",
        "vote_count",
        F.sum("n").over(ordered).alias("_upto"),
        F.sum("n").over(Window.partitionBy("eid")).alias("records"),
    )
    picks = [
        F.min(F.when(F.col("_upto") >= F.ceil(F.col("records") * F.lit(q)), F.col("vote_count"))).alias(f"p{int(q * 100)}")
        for q in quantiles
    ]
    return running.groupBy("eid").agg(F.first("records").alias("records"), *picks)


def alias_rule_audit(normalized: DataFrame, rules: DataFrame, profile: Profile) -> DataFrame:
    """How many names and records each rewrite rule changes, idle rules included.

    Organization rules start from the joined labels of the vote cells, variable rules
    from the statistic names.  Cells are counted per distinct text first, and the
    rules of a set then run in order over those texts alone.
    """
    rules = rules.dropDuplicates(["rule_set", "rule_no"])
    is_variable = F.col("is_statistic")
    texts = (
        normalized.filter(is_variable | ~has_all_org_labels(profile))
        .select(
            F.when(is_variable, F.lit("variable")).otherwise(F.lit("organization")).alias("rule_set"),
            F.when(is_variable, F.col("variable")).otherwise(org_text(profile.org_columns)).alias("text"),
        )
        .groupBy("rule_set", "text")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    ordered = rules.groupBy("rule_set").agg(F.sort_array(F.collect_list(F.struct("rule_no", "find", "replace_with"))).alias("rules"))

    def apply_rule(state, rule):
        text = F.replace(state["text"], rule["find"], rule["replace_with"])
        hits = F.when(text != state["text"], F.concat(state["hits"], F.array(rule["rule_no"]))).otherwise(state["hits"])
        return F.struct(text.alias("text"), hits.alias("hits"))

    start = F.struct(F.col("text"), F.array().cast("array<int>").alias("hits"))
    changed = texts.join(ordered, "rule_set").select(
        "rule_set", "records", F.explode(F.aggregate("rules", start, apply_rule)["hits"]).alias("rule_no")
    )
    counts = changed.groupBy("rule_set", "rule_no").agg(F.count(F.lit(1)).alias("names"), F.sum("records").alias("records"))
    return rules.join(counts, ["rule_set", "rule_no"], "left").select(
        "rule_set", "rule_no", "find", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("names", "records")]
    )


def _votes_by_place(vote_cells: DataFrame, places: DataFrame, tasks: int | None) -> DataFrame:
    """(eid, gid, org) sums over the reports' own settlements; ``places`` is (pid, eid, gid)."""
    return (
        votes_by_precinct_org(vote_cells, tasks)
        .join(places, "pid")
        .groupBy("eid", "gid", "org")
        .agg(F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("precincts"))
    )


def results_by_geo_unit(
    vote_cells: DataFrame, places: DataFrame, units: DataFrame, hierarchy: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Votes of each organization in every geographic unit, at every level.

    Votes are summed per settlement first and then credited to the settlement and to
    each unit above it.  A settlement with two counties counts in full in both.
    """
    above = ancestors(hierarchy, "child__gid", "parent__gid").filter(F.col("child__gid") != F.col("parent__gid"))
    above = above.groupBy(F.col("child__gid").alias("gid")).agg(F.collect_set("parent__gid").alias("_above"))
    lies_in = F.concat(F.array("gid"), F.coalesce("_above", F.array().cast("array<string>")))
    return (
        _votes_by_place(vote_cells, places, tasks)
        .join(above, "gid", "left")
        .select("eid", F.explode(lies_in).alias("gid"), "org", "votes", "precincts")
        .groupBy("eid", "gid", "org")
        .agg(F.sum("votes").alias("votes"), F.sum("precincts").alias("precincts"))
        .join(units, "gid", "left")
        .select("eid", "gid", "org", "name", "level_info", "votes", "precincts")
    )


def org_swing_by_settlement(vote_cells: DataFrame, places: DataFrame, profile: Profile, tasks: int | None = None) -> DataFrame:
    """Change of each organization's share in a settlement since the previous comparable election.

    Elections compare when only the year of their key differs; those in which the
    settlement has no votes are passed over.  Each row of sums serves twice, as the
    result of its own election and as the base of the next one, so nothing is joined.
    """
    year_at = len(profile.key_prefix) + 1
    series = ["gid", F.substring("eid", year_at + 4, 100)]
    year = F.substring("eid", year_at, 4).cast("int")
    total = F.sum("votes").over(Window.partitionBy(*series, year))
    shares = _votes_by_place(vote_cells, places, tasks).withColumn("_total", total).filter(F.col("_total") > 0)
    by_year = Window.partitionBy(*series).orderBy(year)
    shares = shares.select(
        "eid",
        "gid",
        "org",
        (F.col("votes") / F.col("_total")).alias("_share"),
        F.max("eid").over(by_year.rangeBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("eid").over(by_year.rangeBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    none = F.lit(0.0)
    own = F.struct(
        F.col("eid"), F.col("_before").alias("previous_eid"), F.col("_share").alias("share"), none.alias("previous_share")
    )
    base = F.struct(
        F.col("_after").alias("eid"), F.col("eid").alias("previous_eid"), none.alias("share"), F.col("_share").alias("previous_share")
    )
    return (
        shares.select("gid", "org", F.inline(F.array(own, base)))
        .filter(F.col("eid").isNotNull() & F.col("previous_eid").isNotNull())
        .groupBy("eid", "gid", "org", "previous_eid")
        .agg(F.sum("share").alias("share"), F.sum("previous_share").alias("previous_share"))
        .withColumn("swing", F.col("share") - F.col("previous_share"))
    )


BALLOT_ENDING = r"&W=([12])\z"


def split_ticket_votes(vote_cells: DataFrame, tasks: int | None = None) -> DataFrame:
    """Candidate votes against party-list votes of each organization at every polling station.

    A station's two reports differ in the ending of their id; stations with votes in
    one of them only give no row.
    """
    ballot = F.regexp_extract("pid", BALLOT_ENDING, 1)
    station = Window.partitionBy("station")
    votes = votes_by_precinct_org(vote_cells).select(
        F.regexp_replace("pid", BALLOT_ENDING, "").alias("station"), "org", "votes", ballot.alias("ballot")
    )
    both = (
        spread(votes.filter(F.col("ballot") != ""), tasks, "station")
        .withColumns({"_first": F.min("ballot").over(station), "_last": F.max("ballot").over(station)})
        .filter(F.col("_first") != F.col("_last"))
    )
    sums = both.groupBy("station", "org").agg(
        *[
            F.sum(F.when(F.col("ballot") == number, F.col("votes")).otherwise(F.lit(0))).alias(name)
            for number, name in (("1", "candidate_votes"), ("2", "list_votes"))
        ]
    )
    return sums.withColumn("difference", F.col("candidate_votes") - F.col("list_votes"))


def statistics_by_turnout(statistics: DataFrame, profile: Profile) -> DataFrame:
    """(has_turnout, inst_url, variable, value): the mean of each kept statistic of a report,
    with whether the report states its turnout."""
    means = statistics.filter("kept").groupBy("inst_url", "variable").agg(F.avg("value").alias("value"))
    states_turnout = F.max(F.col("variable") == F.lit(profile.turnout_measure)).over(Window.partitionBy("inst_url"))
    return means.select(states_turnout.alias("has_turnout"), "inst_url", "variable", "value")


def station_results(vote_cells: DataFrame, stations: DataFrame) -> DataFrame:
    """Votes of each organization on a report page with the station row that links to it.

    ``stations`` holds one row per link: url, the fetch it was read from and its texts.
    Of several rows linking to one page, the latest fetched counts.
    """
    texts = ["ea", "maz", "taz", "sorsz", "w", "loc", "info"]
    newest = stations.groupBy("url").agg(F.max_by(F.struct(*texts), F.struct("fetched_at", "fetch_id", "row_pos")).alias("_row"))
    votes = votes_by_precinct_org(vote_cells).withColumnRenamed("pid", "url")
    return votes.join(newest, "url").select("url", "org", *[f"_row.{c}" for c in texts], "votes")
