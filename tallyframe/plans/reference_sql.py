"""Reference SQL (DuckDB dialect) over the input tables registered as views.

Each entry states independently what one job returns, with joins and grouped
aggregates where the Spark plans use windows, so tests comparing the two check
the window forms.  Vocabulary and rewrite rules are read from ``profile_terms``
and ``alias_rules`` here too; ordered rules are applied by a recursive CTE.
"""

from __future__ import annotations

# Unicode white space (what Python's str.strip removes), RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = f"^{_WS}+|{_WS}+\\z"

_LABELS = ("sorszam", '"index"', "jelolt_neve", "jelolo_szervezet", "partlista_neve", "lista_neve")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{_STRIP}', '', 'g')"


def _eid(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return (
        f"('hun-' || lpad(CAST(year({a}held_date) AS VARCHAR), 4, '0') || '-' || "
        f"CASE WHEN {a}is_individual THEN 'indiv' ELSE 'party' END || '-' || "
        f"CASE WHEN {a}is_second_round THEN '2' ELSE '1' END)"
    )


def _gid(level: str, expr: str) -> str:
    return f"('hun-{level}' || substr(md5({expr}), 1, 10))"


_TERMS = """
terms AS (SELECT DISTINCT kind, position, term FROM profile_terms),
lbl AS (
  SELECT max(term) FILTER (WHERE position = 1) AS l1, max(term) FILTER (WHERE position = 2) AS l2,
         max(term) FILTER (WHERE position = 3) AS l3, max(term) FILTER (WHERE position = 4) AS l4,
         max(term) FILTER (WHERE position = 5) AS l5, max(term) FILTER (WHERE position = 6) AS l6
  FROM terms WHERE kind = 'label'
)"""

_PROMOTE = """
cells AS (
  SELECT DISTINCT c.inst_url, c.table_no, c.row_no, replace(c.variable, lbl.l1, lbl.l2) AS variable, c.value
  FROM report_cells c, lbl
),
hdr AS (
  SELECT inst_url, table_no, variable, max(value) AS header FROM cells
  WHERE row_no = 0 AND length(variable) <= 3 GROUP BY inst_url, table_no, variable
),
promoted AS (
  SELECT c.inst_url, c.table_no, c.row_no, coalesce(h.header, c.variable) AS variable, c.value
  FROM cells c LEFT JOIN hdr h ON c.inst_url = h.inst_url AND c.table_no = h.table_no AND c.variable = h.variable
  WHERE NOT (c.row_no = 0 AND length(c.variable) <= 3)
)"""

_LIFT = """
rowlab AS (
  SELECT p.inst_url, p.table_no, p.row_no,
    max(p.value) FILTER (WHERE p.variable = lbl.l1) AS sorszam,
    max(p.value) FILTER (WHERE p.variable = lbl.l2) AS "index",
    max(p.value) FILTER (WHERE p.variable = lbl.l3) AS jelolt_neve,
    max(p.value) FILTER (WHERE p.variable = lbl.l4) AS jelolo_szervezet,
    max(p.value) FILTER (WHERE p.variable = lbl.l5) AS partlista_neve,
    max(p.value) FILTER (WHERE p.variable = lbl.l6) AS lista_neve
  FROM promoted p, lbl GROUP BY p.inst_url, p.table_no, p.row_no
),
lifted AS (
  SELECT p.inst_url, p.table_no, p.row_no, p.variable, p.value,
         r.sorszam, r."index", r.jelolt_neve, r.jelolo_szervezet, r.partlista_neve, r.lista_neve
  FROM promoted p JOIN rowlab r ON p.inst_url = r.inst_url AND p.table_no = r.table_no AND p.row_no = r.row_no, lbl
  WHERE p.variable NOT IN (lbl.l1, lbl.l2, lbl.l3, lbl.l4, lbl.l5, lbl.l6)
),
counted AS (
  SELECT *, replace(value, chr(160), '') AS cleaned,
         regexp_full_match(replace(value, chr(160), ''), '-?[0-9]+')
           AND try_cast(replace(value, chr(160), '') AS BIGINT) IS NOT NULL AS readable
  FROM lifted
),
normalized AS (
  SELECT inst_url, table_no, row_no, variable, try_cast(cleaned AS BIGINT) AS value,
         sorszam, "index", jelolt_neve, jelolo_szervezet, partlista_neve, lista_neve,
         (jelolt_neve IS NULL AND jelolo_szervezet IS NULL AND partlista_neve IS NULL AND lista_neve IS NULL) AS is_statistic
  FROM counted WHERE readable
)"""

_VOTES = """
orules AS (
  SELECT row_number() OVER (ORDER BY rule_no) AS k, find, replace_with
  FROM (SELECT DISTINCT rule_set, rule_no, find, replace_with FROM alias_rules) WHERE rule_set = 'organization'
),
votes0 AS (
  SELECT *, upper(coalesce(jelolo_szervezet, '') || coalesce(partlista_neve, '') || coalesce(lista_neve, '')) AS org0
  FROM normalized
  WHERE NOT is_statistic
    AND NOT (jelolo_szervezet IS NOT NULL AND partlista_neve IS NOT NULL AND lista_neve IS NOT NULL)
),
orw(org0, k, s) AS (
  SELECT org0, 0, org0 FROM (SELECT DISTINCT org0 FROM votes0)
  UNION ALL
  SELECT orw.org0, orw.k + 1, replace(orw.s, r.find, r.replace_with) FROM orw JOIN orules r ON r.k = orw.k + 1
),
omap AS (SELECT org0, s AS nid FROM orw WHERE k = (SELECT count(*) FROM orules)),
votes AS (SELECT v.*, m.nid AS org__nid FROM votes0 v JOIN omap m ON v.org0 = m.org0),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY inst_url, table_no, row_no, variable, value) - 1 AS n FROM votes
),
members AS (
  SELECT org__nid, unnest(string_split(org__nid, '-')) AS member,
         unnest(range(0, len(string_split(org__nid, '-')))) AS pos
  FROM (SELECT DISTINCT org__nid FROM votes)
)"""

_STATS = """
vrules AS (
  SELECT row_number() OVER (ORDER BY rule_no) AS k, find, replace_with
  FROM (SELECT DISTINCT rule_set, rule_no, find, replace_with FROM alias_rules) WHERE rule_set = 'variable'
),
svars AS (SELECT DISTINCT variable FROM normalized WHERE is_statistic),
vrw(v0, k, s) AS (
  SELECT variable, 0, variable FROM svars
  UNION ALL
  SELECT vrw.v0, vrw.k + 1, replace(vrw.s, r.find, r.replace_with) FROM vrw JOIN vrules r ON r.k = vrw.k + 1
),
vmap AS (SELECT v0 AS variable, s AS canonical FROM vrw WHERE k = (SELECT count(*) FROM vrules)),
stats AS (
  SELECT n.inst_url, n.table_no, n.row_no, m.canonical AS variable,
         coalesce(n."index", (SELECT term FROM terms WHERE kind = 'section' AND position = 1)) AS section,
         coalesce(n."index", (SELECT term FROM terms WHERE kind = 'section' AND position = 1))
           IN (SELECT term FROM terms WHERE kind = 'section') AS kept,
         n.value
  FROM normalized n JOIN vmap m ON n.variable = m.variable WHERE n.is_statistic
),
wide AS (
  SELECT s.inst_url,
    avg(s.value) FILTER (WHERE s.variable = (SELECT term FROM terms WHERE kind = 'measure' AND position = 1)) AS measure_1,
    avg(s.value) FILTER (WHERE s.variable = (SELECT term FROM terms WHERE kind = 'measure' AND position = 2)) AS measure_2,
    avg(s.value) FILTER (WHERE s.variable = (SELECT term FROM terms WHERE kind = 'measure' AND position = 3)) AS measure_3,
    avg(s.value) FILTER (WHERE s.variable = (SELECT term FROM terms WHERE kind = 'measure' AND position = 4)) AS measure_4,
    avg(s.value) FILTER (WHERE s.variable = (SELECT term FROM terms WHERE kind = 'measure' AND position = 5)) AS measure_5,
    avg(s.value) FILTER (WHERE s.variable = (SELECT term FROM terms WHERE kind = 'measure' AND position = 6)) AS measure_6
  FROM stats s WHERE s.kept
  GROUP BY s.inst_url
),
eligible AS (
  SELECT inst_url, greatest(measure_1, measure_2, measure_3, measure_4, measure_5, measure_6) AS eligible_voters
  FROM wide
  WHERE coalesce(measure_1, measure_2, measure_3, measure_4, measure_5, measure_6) IS NOT NULL
)"""

_REPORTS = f"""
reports AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY meta_id ORDER BY meta_id) AS rn FROM report_meta)
  WHERE rn = 1
),
tokens AS (
  SELECT meta_id, pos - 1 AS pos, {_strip("tok")} AS kw FROM (
    SELECT meta_id,
           unnest(string_split(lower(replace(replace(replace(info, chr(160), ''), '  ', ' '), ' - ', ' + ')), '+')) AS tok,
           unnest(range(1, len(string_split(lower(replace(replace(replace(info, chr(160), ''), '  ', ' '), ' - ', ' + ')), '+')) + 1)) AS pos
    FROM reports WHERE info IS NOT NULL
  )
),
ext AS (
  SELECT r.meta_id, EXISTS (
    SELECT 1 FROM tokens t JOIN terms k ON k.kind = 'keyword' AND t.kw = k.term WHERE t.meta_id = r.meta_id
  ) AS external_votes
  FROM reports r
),
precincts AS (
  SELECT r.meta_id AS pid, coalesce(r.main_name || '-' || r.loc_id, '') AS name, coalesce(r.loc, '') AS geo_info,
         coalesce(e.eligible_voters, 0.0) AS eligible_voters, x.external_votes,
         {_gid("main", "r.main_name")} AS geo_parent__gid, {_eid("r")} AS election__eid
  FROM reports r LEFT JOIN eligible e ON e.inst_url = r.meta_id JOIN ext x ON x.meta_id = r.meta_id
)"""


def _by_value_steps() -> str:
    """Header promotion that drops cells equal to their header, then six lift-and-drop steps."""
    parts = ["""
promoted_bv AS (
  SELECT c.inst_url, c.table_no, c.row_no, coalesce(h.header, c.variable) AS variable, c.value
  FROM cells c LEFT JOIN hdr h ON c.inst_url = h.inst_url AND c.table_no = h.table_no AND c.variable = h.variable
  WHERE c.value IS NULL OR h.header IS NULL OR c.value <> h.header
),
s0 AS (SELECT * FROM promoted_bv)"""]
    for k, col in enumerate(_LABELS, start=1):
        kept = ", ".join(f"s.{c}" for c in _LABELS[: k - 1])
        kept = (kept + ", ") if kept else ""
        parts.append(f"""
lab{k} AS (
  SELECT s.inst_url, s.table_no, s.row_no, max(s.value) FILTER (WHERE s.variable = lbl.l{k}) AS {col}
  FROM s{k - 1} s, lbl GROUP BY s.inst_url, s.table_no, s.row_no
),
s{k} AS (
  SELECT s.inst_url, s.table_no, s.row_no, s.variable, s.value, {kept}l.{col}
  FROM s{k - 1} s JOIN lab{k} l ON s.inst_url = l.inst_url AND s.table_no = l.table_no AND s.row_no = l.row_no
  WHERE s.value IS NULL OR l.{col} IS NULL OR s.value <> l.{col}
)""")
    return ",".join(parts)


def _with(*parts: str) -> str:
    return "WITH RECURSIVE" + ",".join(parts) + "\n"


_CELLS_BASE = _with(_TERMS, _PROMOTE, _LIFT)
_LIFT_BY_VALUE = _LIFT.split("counted AS")[1]
_BY_VALUE_BASE = _with(
    _TERMS,
    _PROMOTE.split("promoted AS")[0].rstrip().rstrip(","),
    _by_value_steps(),
    "\nlifted AS (SELECT * FROM s6),\ncounted AS" + _LIFT_BY_VALUE,
    _VOTES,
)
_VOTES_BASE = _with(_TERMS, _PROMOTE, _LIFT, _VOTES)
_STATS_BASE = _with(_TERMS, _PROMOTE, _LIFT, _STATS)
_MODEL_BASE = _with(_TERMS, _PROMOTE, _LIFT, _VOTES, _STATS, _REPORTS)
_META_BASE = _with(_TERMS, "\nreports AS (SELECT DISTINCT * FROM report_meta)")
_L = ", ".join(_LABELS)

SCAN_CELLS_SQL = "SELECT inst_url AS meta_id, table_no, row_no, variable, value FROM report_cells"

SCAN_REPORT_META_SQL = f"""
SELECT meta_id, held_date AS start_date, is_individual, is_second_round, region_name, main_name, loc, loc_id, info,
       {_eid()} AS eid
FROM report_meta"""

HEADER_CELLS_SQL = _with(_TERMS) + """
SELECT DISTINCT c.inst_url, c.table_no, replace(c.variable, lbl.l1, lbl.l2) AS variable, c.value AS header
FROM report_cells c, lbl
WHERE c.row_no = 0 AND length(replace(c.variable, lbl.l1, lbl.l2)) <= 3"""

PROMOTE_HEADERS_SQL = _with(_TERMS, _PROMOTE) + "SELECT inst_url, table_no, row_no, variable, value FROM promoted"

DROP_EQUAL_VALUES_SQL = _with(_TERMS, _PROMOTE.split("promoted AS")[0].rstrip().rstrip(",")) + """
SELECT c.inst_url, c.table_no, c.row_no, coalesce(h.header, c.variable) AS variable, c.value
FROM cells c LEFT JOIN hdr h ON c.inst_url = h.inst_url AND c.table_no = h.table_no AND c.variable = h.variable
WHERE c.value IS NULL OR h.header IS NULL OR c.value <> h.header"""

LIFT_LABEL_SQL = _with(_TERMS, _PROMOTE) + """
SELECT p.inst_url, p.table_no, p.row_no, p.variable, p.value, r.label
FROM promoted p
JOIN (SELECT q.inst_url, q.table_no, q.row_no, max(q.value) FILTER (WHERE q.variable = lbl.l3) AS label
      FROM promoted q, lbl GROUP BY q.inst_url, q.table_no, q.row_no) r
  ON p.inst_url = r.inst_url AND p.table_no = r.table_no AND p.row_no = r.row_no, lbl
WHERE p.variable <> lbl.l3"""

LIFT_LABELS_SQL = _CELLS_BASE + f"SELECT inst_url, table_no, row_no, variable, value, {_L} FROM lifted"

PARSE_COUNTS_SQL = _CELLS_BASE + "SELECT inst_url, table_no, row_no, variable, value FROM normalized"

QUARANTINE_BAD_COUNTS_SQL = _CELLS_BASE + """
SELECT inst_url, table_no, row_no, variable, value AS raw_value,
       CASE WHEN value IS NULL THEN 'null' WHEN cleaned = '' THEN 'empty' ELSE 'not_integer' END AS reason
FROM counted WHERE NOT coalesce(readable, false)"""

NORMALIZE_CELLS_SQL = _CELLS_BASE + f"SELECT inst_url, table_no, row_no, variable, value, {_L}, is_statistic FROM normalized"

STATISTIC_CELLS_SQL = _STATS_BASE + "SELECT inst_url, table_no, row_no, variable, section, kept, value FROM stats"

CANONICAL_VARIABLE_SQL = _STATS_BASE + "SELECT variable, canonical FROM vmap"

CHECK_EXCLUSIVE_LABELS_SQL = _CELLS_BASE + """
SELECT DISTINCT inst_url, table_no, row_no, jelolo_szervezet AS org1, partlista_neve AS org2, lista_neve AS org3
FROM normalized
WHERE NOT is_statistic AND jelolo_szervezet IS NOT NULL AND partlista_neve IS NOT NULL AND lista_neve IS NOT NULL"""

CANONICAL_ORG_SQL = _with(_TERMS, _PROMOTE, _LIFT, _VOTES.replace(
    "  WHERE NOT is_statistic\n    AND NOT (jelolo_szervezet IS NOT NULL AND partlista_neve IS NOT NULL AND lista_neve IS NOT NULL)",
    "  WHERE NOT is_statistic",
)) + """
SELECT DISTINCT v.jelolo_szervezet AS org1, v.partlista_neve AS org2, v.lista_neve AS org3, m.nid
FROM votes0 v JOIN omap m ON v.org0 = m.org0"""

NORMALIZE_CELLS_BY_VALUE_SQL = _BY_VALUE_BASE + f"SELECT inst_url, table_no, row_no, variable, value, {_L}, is_statistic FROM normalized"

BUILD_VOTE_RECORDS_BY_VALUE_SQL = _BY_VALUE_BASE + """
SELECT 'vi-' || lpad(CAST(n AS VARCHAR), 10, '0') AS vid, value AS vote_count, org__nid, inst_url AS precinct__pid
FROM numbered"""

SEQUENTIAL_VOTE_IDS_SQL = _VOTES_BASE + """
SELECT inst_url, table_no, row_no, variable, 'vi-' || lpad(CAST(n AS VARCHAR), 10, '0') AS vid FROM numbered"""

BUILD_VOTE_RECORDS_SQL = _VOTES_BASE + """
SELECT 'vi-' || lpad(CAST(n AS VARCHAR), 10, '0') AS vid, value AS vote_count, org__nid, inst_url AS precinct__pid
FROM numbered"""

BUILD_RUNS_SQL = _VOTES_BASE + """
SELECT 'vi-' || lpad(CAST(n AS VARCHAR), 10, '0') AS vote__vid, jelolt_neve AS candidate__cid
FROM numbered WHERE jelolt_neve IS NOT NULL"""

BUILD_CANDIDATES_SQL = _VOTES_BASE + "SELECT DISTINCT jelolt_neve AS cid FROM votes WHERE jelolt_neve IS NOT NULL"

BUILD_ORGANIZATIONS_SQL = _VOTES_BASE + "SELECT DISTINCT org__nid AS nid FROM votes"

BUILD_PARTIES_SQL = _VOTES_BASE + "SELECT DISTINCT member AS pid FROM members"

BUILD_AFFILIATIONS_SQL = _VOTES_BASE + "SELECT DISTINCT member AS party__pid, org__nid FROM members"

SPLIT_MEMBERS_SQL = _VOTES_BASE + "SELECT org__nid, CAST(pos AS INTEGER) AS pos, member FROM members"

PIVOT_STATISTICS_SQL = _STATS_BASE + "SELECT * FROM wide"

ELIGIBLE_VOTERS_SQL = _STATS_BASE + "SELECT inst_url, eligible_voters FROM eligible"

BUILD_PRECINCTS_SQL = _MODEL_BASE + "SELECT * FROM precincts"

VOTES_BY_ORG_ELECTION_SQL = _MODEL_BASE + """
SELECT p.election__eid AS eid, v.org__nid AS org, CAST(sum(v.value) AS BIGINT) AS votes,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT v.inst_url) AS BIGINT) AS precincts
FROM votes v JOIN precincts p ON v.inst_url = p.pid
GROUP BY 1, 2"""

ORG_VOTE_SHARE_BY_ELECTION_SQL = f"""
WITH o AS ({VOTES_BY_ORG_ELECTION_SQL}),
t AS (SELECT eid, sum(votes) AS total FROM o GROUP BY eid)
SELECT o.eid, o.org, o.votes, CASE WHEN t.total <> 0 THEN o.votes / t.total END AS share,
       CAST((SELECT count(*) FROM o AS b WHERE b.eid = o.eid AND b.votes > o.votes) + 1 AS INTEGER) AS rank
FROM o JOIN t ON o.eid = t.eid"""

VOTE_SHARE_BY_PRECINCT_SQL = _VOTES_BASE + """,
pv AS (SELECT inst_url AS pid, org__nid AS org, CAST(sum(value) AS BIGINT) AS votes FROM votes GROUP BY 1, 2),
pt AS (SELECT pid, sum(votes) AS total FROM pv GROUP BY pid)
SELECT pv.pid, pv.org, pv.votes, CASE WHEN pt.total <> 0 THEN pv.votes / pt.total END AS share
FROM pv JOIN pt ON pv.pid = pt.pid"""

PRECINCT_WINNERS_SQL = _VOTES_BASE.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + """,
pv AS (SELECT inst_url AS pid, org__nid AS org, CAST(sum(value) AS BIGINT) AS votes FROM votes GROUP BY 1, 2),
top AS (SELECT pid, max(votes) AS best, count(*) AS orgs FROM pv GROUP BY pid),
ties AS (SELECT pv.pid, count(*) AS n FROM pv JOIN top ON pv.pid = top.pid AND pv.votes = top.best GROUP BY pv.pid),
runner AS (SELECT pv.pid, max(pv.votes) AS second FROM pv JOIN top ON pv.pid = top.pid AND pv.votes < top.best GROUP BY pv.pid)
SELECT pv.pid, pv.org, pv.votes,
       CAST(CASE WHEN ties.n > 1 THEN 0 ELSE pv.votes - coalesce(runner.second, 0) END AS BIGINT) AS margin
FROM pv JOIN top ON pv.pid = top.pid AND pv.votes = top.best
JOIN ties ON ties.pid = pv.pid LEFT JOIN runner ON runner.pid = pv.pid"""

PARTY_VOTES_VIA_AFFILIATION_SQL = _MODEL_BASE + """,
o AS (
  SELECT p.election__eid AS eid, v.org__nid AS org, sum(v.value) AS votes
  FROM votes v JOIN precincts p ON v.inst_url = p.pid GROUP BY 1, 2
),
aff AS (SELECT DISTINCT member AS party, org__nid AS org FROM members)
SELECT o.eid, aff.party, CAST(sum(o.votes) AS BIGINT) AS votes, CAST(count(DISTINCT o.org) AS BIGINT) AS organizations
FROM o JOIN aff ON o.org = aff.org GROUP BY 1, 2"""

CANDIDATE_TOTALS_SQL = _MODEL_BASE + """
SELECT p.election__eid AS eid, v.jelolt_neve AS candidate, CAST(sum(v.value) AS BIGINT) AS votes,
       CAST(count(DISTINCT v.inst_url) AS BIGINT) AS precincts
FROM votes v JOIN precincts p ON v.inst_url = p.pid
WHERE v.jelolt_neve IS NOT NULL GROUP BY 1, 2"""

VOTES_BY_COUNTY_SQL = _MODEL_BASE + f"""
SELECT {_eid("r")} AS eid, r.region_name, v.org__nid AS org, CAST(sum(v.value) AS BIGINT) AS votes
FROM votes v JOIN reports r ON v.inst_url = r.meta_id GROUP BY 1, 2, 3"""

TURNOUT_BY_PRECINCT_SQL = _STATS_BASE + """,
appeared AS (
  SELECT inst_url, avg(value) AS appeared FROM stats
  WHERE kept AND variable = 'Szavazóként megjelentek száma összesen' GROUP BY inst_url
)
SELECT e.inst_url, e.eligible_voters, a.appeared,
       CASE WHEN e.eligible_voters <> 0 THEN a.appeared / e.eligible_voters END AS turnout
FROM eligible e LEFT JOIN appeared a ON a.inst_url = e.inst_url"""

TURNOUT_BY_SETTLEMENT_SQL = f"""
WITH t AS ({TURNOUT_BY_PRECINCT_SQL}),
r AS (SELECT DISTINCT meta_id, {_eid()} AS eid, region_name, main_name FROM report_meta)
SELECT r.eid, r.region_name, r.main_name, CAST(count(*) AS BIGINT) AS precincts,
       sum(t.appeared) AS appeared, sum(t.eligible_voters) AS eligible_voters,
       sum(t.appeared) / sum(t.eligible_voters) AS turnout
FROM t JOIN r ON r.meta_id = t.inst_url
WHERE t.appeared IS NOT NULL AND t.eligible_voters > 0
GROUP BY 1, 2, 3"""

OVERVOTE_PRECINCTS_SQL = _with(_TERMS, _PROMOTE, _LIFT, _VOTES, _STATS) + """
SELECT v.inst_url AS pid, CAST(sum(v.value) AS BIGINT) AS votes, e.eligible_voters,
       sum(v.value) - e.eligible_voters AS excess
FROM votes v JOIN eligible e ON e.inst_url = v.inst_url
WHERE e.eligible_voters > 0
GROUP BY v.inst_url, e.eligible_voters HAVING sum(v.value) > e.eligible_voters"""

BALLOT_BALANCE_SQL = _with(_TERMS, _PROMOTE, _LIFT, _VOTES, _STATS) + """,
v AS (SELECT inst_url AS pid, CAST(sum(value) AS BIGINT) AS votes FROM votes GROUP BY 1),
b AS (
  SELECT inst_url AS pid, avg(value) AS valid_ballots FROM stats
  WHERE kept AND variable = 'Érvényes szavazólapok száma' GROUP BY 1
)
SELECT v.pid, v.votes, b.valid_ballots, v.votes - b.valid_ballots AS difference FROM v JOIN b ON v.pid = b.pid"""

PRECINCTS_WITHOUT_VOTES_SQL = _MODEL_BASE + """
SELECT p.pid, p.election__eid,
       EXISTS (SELECT 1 FROM report_cells c WHERE c.inst_url = p.pid) AS has_cells
FROM precincts p WHERE NOT EXISTS (SELECT 1 FROM votes v WHERE v.inst_url = p.pid)"""

BUILD_ELECTIONS_SQL = f"""
SELECT DISTINCT {_eid()} AS eid, is_individual, held_date AS start_date FROM report_meta"""

ELECTION_KEY_SQL = f"""
SELECT DISTINCT held_date, is_individual, is_second_round, {_eid()} AS eid FROM report_meta"""

BUILD_GEO_UNITS_SQL = f"""
WITH cap AS (SELECT max(term) AS capital FROM profile_terms WHERE kind = 'capital')
SELECT {_gid("region", "name")} AS gid, name,
       CASE WHEN contains(name, cap.capital) THEN 'settlement' ELSE 'county' END AS level_info
FROM (SELECT DISTINCT region_name AS name FROM report_meta), cap
UNION ALL
SELECT {_gid("main", "name")} AS gid, name,
       CASE WHEN contains(name, cap.capital) THEN 'district' ELSE 'settlement' END AS level_info
FROM (SELECT DISTINCT main_name AS name FROM report_meta), cap"""

BUILD_GEO_HIERARCHY_SQL = f"""
SELECT DISTINCT {_gid("region", "region_name")} AS parent__gid, {_gid("main", "main_name")} AS child__gid
FROM (SELECT DISTINCT region_name, main_name FROM report_meta)"""

GEO_KEY_SQL = f"""
SELECT DISTINCT meta_id, {_gid("region", "region_name")} AS region_gid, {_gid("main", "main_name")} AS main_gid
FROM report_meta"""

CLEAN_INFO_TEXT_SQL = f"""
SELECT DISTINCT meta_id, {_strip("lower(replace(replace(info, chr(160), ''), '  ', ' '))")} AS clean
FROM report_meta WHERE info IS NOT NULL"""

EXPLODE_KEYWORDS_SQL = _with(_TERMS, _REPORTS.split(",\next AS")[0]) + """
SELECT meta_id, CAST(pos AS INTEGER) AS pos, kw FROM tokens"""

ONE_HOT_KEYWORDS_SQL = _with(_TERMS, _REPORTS.split(",\next AS")[0]) + """
SELECT r.meta_id,
""" + ",\n".join(
    f"  EXISTS (SELECT 1 FROM tokens t WHERE t.meta_id = r.meta_id AND t.kw = "
    f"(SELECT term FROM terms WHERE kind = 'keyword' AND position = {k})) AS kw_{k}"
    for k in range(1, 6)
) + "\nFROM reports r"

EXTERNAL_VOTE_FLAGS_SQL = _with(_TERMS, _REPORTS.split(",\nprecincts AS")[0]) + "SELECT meta_id, external_votes FROM ext"

LATEST_FETCHES_SQL = """
SELECT fetch_id, url, handler, fetched_at, status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM crawled_pages WHERE status = 200 AND html IS NOT NULL
) WHERE rn = 1"""

CHECK_CELL_KEYS_SQL = _with(_TERMS, _PROMOTE) + """
SELECT inst_url, table_no, row_no, variable, CAST(count(*) AS BIGINT) AS cells,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM promoted GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

_VOTES_STATS_BASE = _with(_TERMS, _PROMOTE, _LIFT, _VOTES, _STATS)

ALIAS_RULE_AUDIT_SQL = _VOTES_STATS_BASE + """,
ranked AS (
  SELECT rule_set, rule_no, find, row_number() OVER (PARTITION BY rule_set ORDER BY rule_no) AS k
  FROM (SELECT DISTINCT rule_set, rule_no, find, replace_with FROM alias_rules)
),
changed AS (
  SELECT 'organization' AS rule_set, b.k, b.org0 AS text FROM orw a JOIN orw b ON b.org0 = a.org0 AND b.k = a.k + 1 WHERE a.s <> b.s
  UNION ALL
  SELECT 'variable', b.k, b.v0 FROM vrw a JOIN vrw b ON b.v0 = a.v0 AND b.k = a.k + 1 WHERE a.s <> b.s
),
uses AS (
  SELECT 'organization' AS rule_set, org0 AS text, count(*) AS n FROM votes0 GROUP BY org0
  UNION ALL
  SELECT 'variable', variable, count(*) FROM normalized WHERE is_statistic GROUP BY variable
)
SELECT r.rule_set, r.rule_no, r.find, CAST(count(u.text) AS BIGINT) AS names, CAST(coalesce(sum(u.n), 0) AS BIGINT) AS records
FROM ranked r LEFT JOIN changed c ON c.rule_set = r.rule_set AND c.k = r.k
LEFT JOIN uses u ON u.rule_set = c.rule_set AND u.text = c.text
GROUP BY 1, 2, 3"""

EXTEND_ELECTION_DATASET_SQL = _VOTES_BASE + """,
latest AS (SELECT DISTINCT meta_id FROM report_meta WHERE held_date = (SELECT max(held_date) FROM report_meta)),
renumbered AS (
  SELECT v.*, row_number() OVER (ORDER BY l.meta_id IS NOT NULL, inst_url, table_no, row_no, variable, value) - 1 AS n
  FROM votes v LEFT JOIN latest l ON l.meta_id = v.inst_url
)
SELECT 'vi-' || lpad(CAST(n AS VARCHAR), 10, '0') AS vid, value AS vote_count, org__nid, inst_url AS precinct__pid FROM renumbered"""

FLAT_RESULTS_SQL = _MODEL_BASE + """
SELECT 'vi-' || lpad(CAST(v.n AS VARCHAR), 10, '0') AS vid, p.election__eid AS eid, r.held_date, r.region_name, r.main_name,
       v.inst_url AS pid, p.name AS precinct, p.external_votes, v.org__nid AS org, v.jelolt_neve AS candidate, v.value AS votes
FROM numbered v LEFT JOIN precincts p ON p.pid = v.inst_url LEFT JOIN reports r ON r.meta_id = v.inst_url"""

ORG_SWING_BY_SETTLEMENT_SQL = _MODEL_BASE + """,
sums AS (
  SELECT p.election__eid AS eid, p.geo_parent__gid AS gid, v.org__nid AS org, sum(v.value) AS votes
  FROM votes v JOIN precincts p ON p.pid = v.inst_url GROUP BY 1, 2, 3
),
totals AS (SELECT eid, gid, sum(votes) AS total FROM sums GROUP BY 1, 2 HAVING sum(votes) > 0),
pairs AS (
  SELECT a.eid, a.gid, a.total, max(b.eid) AS previous_eid
  FROM totals a JOIN totals b
    ON a.gid = b.gid AND substr(a.eid, 9) = substr(b.eid, 9) AND substr(b.eid, 5, 4) < substr(a.eid, 5, 4)
  GROUP BY 1, 2, 3
),
orgs AS (
  SELECT p.eid, p.gid, p.previous_eid, s.org FROM pairs p JOIN sums s ON s.gid = p.gid AND s.eid IN (p.eid, p.previous_eid)
  GROUP BY ALL
),
shares AS (SELECT s.eid, s.gid, s.org, s.votes / t.total AS share FROM sums s JOIN totals t ON t.eid = s.eid AND t.gid = s.gid)
SELECT o.eid, o.gid, o.org, o.previous_eid, coalesce(n.share, 0) AS share, coalesce(b.share, 0) AS previous_share,
       coalesce(n.share, 0) - coalesce(b.share, 0) AS swing
FROM orgs o LEFT JOIN shares n ON n.eid = o.eid AND n.gid = o.gid AND n.org = o.org
LEFT JOIN shares b ON b.eid = o.previous_eid AND b.gid = o.gid AND b.org = o.org"""

RESULTS_BY_GEO_UNIT_SQL = _MODEL_BASE + f""",
units AS ({BUILD_GEO_UNITS_SQL}),
edges AS ({BUILD_GEO_HIERARCHY_SQL}),
lies_in(gid, unit) AS (
  SELECT gid, gid FROM units
  UNION
  SELECT l.gid, e.parent__gid FROM lies_in l JOIN edges e ON e.child__gid = l.unit
)
SELECT p.election__eid AS eid, u.gid, v.org__nid AS org, u.name, u.level_info,
       CAST(sum(v.value) AS BIGINT) AS votes, CAST(count(DISTINCT p.pid) AS BIGINT) AS precincts
FROM votes v JOIN precincts p ON p.pid = v.inst_url JOIN lies_in l ON l.gid = p.geo_parent__gid JOIN units u ON u.gid = l.unit
GROUP BY 1, 2, 3, 4, 5"""

SPLIT_STATISTICS_BY_TURNOUT_SQL = _STATS_BASE + """,
held AS (SELECT DISTINCT inst_url, variable FROM stats WHERE kept),
turnout AS (SELECT inst_url, bool_or(variable = 'Szavazóként megjelentek száma összesen') AS has_turnout FROM held GROUP BY 1),
sizes AS (SELECT has_turnout, count(*) AS reports FROM turnout GROUP BY 1)
SELECT t.has_turnout, h.variable, CAST(s.reports AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS filled, count(*) = s.reports AS complete
FROM held h JOIN turnout t ON t.inst_url = h.inst_url JOIN sizes s ON s.has_turnout = t.has_turnout
GROUP BY t.has_turnout, h.variable, s.reports"""

SPLIT_TICKET_VOTES_SQL = _VOTES_BASE + """,
ballots AS (
  SELECT substr(inst_url, 1, length(inst_url) - 4) AS station, right(inst_url, 1) AS w, org__nid AS org, value
  FROM votes WHERE inst_url LIKE '%&W=1' OR inst_url LIKE '%&W=2'
),
both_held AS (SELECT station FROM ballots GROUP BY station HAVING count(DISTINCT w) = 2)
SELECT station, org, CAST(coalesce(sum(value) FILTER (WHERE w = '1'), 0) AS BIGINT) AS candidate_votes,
       CAST(coalesce(sum(value) FILTER (WHERE w = '2'), 0) AS BIGINT) AS list_votes,
       CAST(coalesce(sum(value) FILTER (WHERE w = '1'), 0) - coalesce(sum(value) FILTER (WHERE w = '2'), 0) AS BIGINT) AS difference
FROM ballots JOIN both_held USING (station) GROUP BY 1, 2"""

STATISTIC_IDENTITIES_SQL = _STATS_BASE + """,
numbers AS (
  SELECT inst_url, avg(value) FILTER (WHERE variable = 'Érvényes szavazólapok száma') AS valid,
         avg(value) FILTER (WHERE variable = 'Érvénytelen szavazólapok száma') AS invalid,
         coalesce(avg(value) FILTER (WHERE variable = 'Urnában lévő szavazólapok száma'),
                  avg(value) FILTER (WHERE variable = 'Urnában lévő, le nem pecsételt szavazólapok száma')) AS in_urn
  FROM stats WHERE kept GROUP BY inst_url
)
SELECT *, valid + invalid - in_urn AS difference, abs(valid + invalid - in_urn) < 0.000001 AS balanced
FROM numbers WHERE coalesce(valid, invalid, in_urn) IS NOT NULL"""

# Reference SQL of each job, by job function name in ``tallyframe.plans.jobs``.
ORACLE_SQL: dict[str, str] = {
    "scan_cells": SCAN_CELLS_SQL,
    "scan_report_meta": SCAN_REPORT_META_SQL,
    "header_cells": HEADER_CELLS_SQL,
    "promote_headers": PROMOTE_HEADERS_SQL,
    "drop_equal_values": DROP_EQUAL_VALUES_SQL,
    "lift_label": LIFT_LABEL_SQL,
    "lift_labels": LIFT_LABELS_SQL,
    "parse_counts": PARSE_COUNTS_SQL,
    "quarantine_bad_counts": QUARANTINE_BAD_COUNTS_SQL,
    "normalize_cells": NORMALIZE_CELLS_SQL,
    "normalize_cells_by_value": NORMALIZE_CELLS_BY_VALUE_SQL,
    "build_vote_records_by_value": BUILD_VOTE_RECORDS_BY_VALUE_SQL,
    "statistic_cells": STATISTIC_CELLS_SQL,
    "canonical_variable": CANONICAL_VARIABLE_SQL,
    "check_exclusive_labels": CHECK_EXCLUSIVE_LABELS_SQL,
    "canonical_org": CANONICAL_ORG_SQL,
    "sequential_vote_ids": SEQUENTIAL_VOTE_IDS_SQL,
    "build_vote_records": BUILD_VOTE_RECORDS_SQL,
    "build_runs": BUILD_RUNS_SQL,
    "build_candidates": BUILD_CANDIDATES_SQL,
    "build_organizations": BUILD_ORGANIZATIONS_SQL,
    "build_parties": BUILD_PARTIES_SQL,
    "build_affiliations": BUILD_AFFILIATIONS_SQL,
    "split_members": SPLIT_MEMBERS_SQL,
    "pivot_statistics": PIVOT_STATISTICS_SQL,
    "eligible_voters": ELIGIBLE_VOTERS_SQL,
    "build_precincts": BUILD_PRECINCTS_SQL,
    "votes_by_org_election": VOTES_BY_ORG_ELECTION_SQL,
    "org_vote_share_by_election": ORG_VOTE_SHARE_BY_ELECTION_SQL,
    "vote_share_by_precinct": VOTE_SHARE_BY_PRECINCT_SQL,
    "precinct_winners": PRECINCT_WINNERS_SQL,
    "party_votes_via_affiliation": PARTY_VOTES_VIA_AFFILIATION_SQL,
    "candidate_totals": CANDIDATE_TOTALS_SQL,
    "votes_by_county": VOTES_BY_COUNTY_SQL,
    "turnout_by_precinct": TURNOUT_BY_PRECINCT_SQL,
    "overvote_precincts": OVERVOTE_PRECINCTS_SQL,
    "precincts_without_votes": PRECINCTS_WITHOUT_VOTES_SQL,
    "ballot_balance": BALLOT_BALANCE_SQL,
    "turnout_by_settlement": TURNOUT_BY_SETTLEMENT_SQL,
    "build_elections": BUILD_ELECTIONS_SQL,
    "election_key_query": ELECTION_KEY_SQL,
    "build_geo_units": BUILD_GEO_UNITS_SQL,
    "build_geo_hierarchy": BUILD_GEO_HIERARCHY_SQL,
    "geo_key": GEO_KEY_SQL,
    "clean_info_text": CLEAN_INFO_TEXT_SQL,
    "explode_keywords": EXPLODE_KEYWORDS_SQL,
    "one_hot_keywords": ONE_HOT_KEYWORDS_SQL,
    "external_vote_flags": EXTERNAL_VOTE_FLAGS_SQL,
    "latest_fetches": LATEST_FETCHES_SQL,
    "check_cell_keys": CHECK_CELL_KEYS_SQL,
    "alias_rule_audit": ALIAS_RULE_AUDIT_SQL,
    "extend_election_dataset": EXTEND_ELECTION_DATASET_SQL,
    "flat_results": FLAT_RESULTS_SQL,
    "org_swing_by_settlement": ORG_SWING_BY_SETTLEMENT_SQL,
    "results_by_geo_unit": RESULTS_BY_GEO_UNIT_SQL,
    "split_statistics_by_turnout": SPLIT_STATISTICS_BY_TURNOUT_SQL,
    "split_ticket_votes": SPLIT_TICKET_VOTES_SQL,
    "statistic_identities": STATISTIC_IDENTITIES_SQL,
    # Jobs that write and read back, or stream, end with the rows of a batch job.
    "stream_vote_totals": VOTES_BY_ORG_ELECTION_SQL,
    "stream_latest_fetches": LATEST_FETCHES_SQL,
    "replace_table_roundtrip": BUILD_VOTE_RECORDS_SQL,
    "append_table_roundtrip": BUILD_GEO_UNITS_SQL,
}
