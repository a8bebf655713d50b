"""The loader's vocabulary.

Row labels, register measures, keywords, section names, the capital marker and
the two ordered rewrite-rule lists are configuration, not code: they are read
from the ``profile_terms`` and ``alias_rules`` tables.  Both tables are small and
fixed in size (dozens of rows), so they are collected once on the driver and
compiled into Column expressions; no data rows ever pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Output column names of the six row labels, by label position 1..6.
LABEL_COLUMNS = ("sorszam", "index", "jelolt_neve", "jelolo_szervezet", "partlista_neve", "lista_neve")

# Guard for collecting configuration tables: they must stay configuration-sized.
MAX_CONFIG_ROWS = 10_000


@dataclass(frozen=True)
class Profile:
    """Vocabulary of one results site.

    ``labels`` are the six row-label column names in lifting order: serial
    number, section index, candidate, then the three organization labels.
    """

    labels: tuple[str, ...]
    measures: tuple[str, ...]
    keywords: tuple[str, ...]
    sections: tuple[str, ...]
    capital: str
    org_rules: tuple[tuple[str, str], ...]
    variable_rules: tuple[tuple[str, str], ...]
    label_columns: tuple[str, ...] = LABEL_COLUMNS
    key_prefix: str = "hun-"
    vote_id_prefix: str = "vi-"
    vote_id_digits: int = 10
    max_header_len: int = 3
    turnout_measure: str = "Szavazóként megjelentek száma összesen"
    valid_ballots_measure: str = "Érvényes szavazólapok száma"
    invalid_ballots_measure: str = "Érvénytelen szavazólapok száma"
    # Ballots found in the urn; the second wording counts only where the first is missing.
    urn_ballots_measures: tuple[str, ...] = (
        "Urnában lévő szavazólapok száma",
        "Urnában lévő, le nem pecsételt szavazólapok száma",
    )
    default_section: str = field(default="")

    def __post_init__(self):
        if len(self.labels) != len(self.label_columns):
            raise ValueError(f"expected {len(self.label_columns)} labels, got {len(self.labels)}")
        if not self.default_section and self.sections:
            object.__setattr__(self, "default_section", self.sections[0])

    # Roles of the labels, by position.
    @property
    def serial_label(self) -> str:
        return self.labels[0]

    @property
    def section_label(self) -> str:
        return self.labels[1]

    @property
    def serial_rewrite(self) -> tuple[str, str]:
        """Every serial-label spelling inside a variable becomes the index label."""
        return (self.labels[0], self.labels[1])

    @property
    def candidate_column(self) -> str:
        return self.label_columns[2]

    @property
    def section_column(self) -> str:
        return self.label_columns[1]

    @property
    def serial_column(self) -> str:
        return self.label_columns[0]

    @property
    def identity_columns(self) -> tuple[str, ...]:
        """Candidate and organization labels; all null marks a statistic."""
        return self.label_columns[2:]

    @property
    def org_columns(self) -> tuple[str, ...]:
        return self.label_columns[3:]


@dataclass(frozen=True)
class CrawlProfile:
    """URL layout of the results site."""

    base: str = "https://tally.vote.test/vt/jsp/"
    seed: str = "https://tally.vote.test/vt/jsp/tmd1.jsp?TIP=2"
    letter_template_head: str = "telkiv.jsp?EA="
    letter_template_tail: str = "&TIP=0&URLTIP=1&URL=szavkorval&URLPAR=URL%3D2%26URLPAR%3D2&CH="
    letters: str = "abcdefghijklmnopqrstuvwxyz"
    election_param: str = "EA="
    settlement_param: str = "TAZ="
    station_table_index: int = 2
    report_page_old: str = "szavjkv.jsp"
    report_page_new: str = "szavjkv2014.jsp"
    report_page_threshold: int = 33
    ballot_variants: tuple[int, ...] = (1, 2)


def _collect_config(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


def _first_per_key(rows: list, key: tuple[str, ...]) -> list:
    """Rows sharing a key are copies; keep one of each (the rows are configuration-sized)."""
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


def load_profile(terms: DataFrame, rules: DataFrame, **overrides) -> Profile:
    """Build a Profile from a ``profile_terms`` and an ``alias_rules`` DataFrame.

    Repeated rows are copies and count once; terms and rules are ordered by
    their position and rule number.
    """
    term_rows = _first_per_key(_collect_config(terms.select("kind", "position", "term"), "profile_terms"), ("kind", "position"))
    rule_rows = _first_per_key(
        _collect_config(rules.select("rule_set", "rule_no", "find", "replace_with"), "alias_rules"), ("rule_set", "rule_no")
    )

    def terms_of(kind):
        return tuple(r["term"] for r in sorted((r for r in term_rows if r["kind"] == kind), key=lambda r: r["position"]))

    def rules_of(rule_set):
        return tuple(
            (r["find"], r["replace_with"])
            for r in sorted((r for r in rule_rows if r["rule_set"] == rule_set), key=lambda r: r["rule_no"])
        )

    capital = terms_of("capital")
    return Profile(
        labels=terms_of("label"),
        measures=terms_of("measure"),
        keywords=terms_of("keyword"),
        sections=terms_of("section"),
        capital=capital[0] if capital else "",
        org_rules=rules_of("organization"),
        variable_rules=rules_of("variable"),
        **overrides,
    )


def profile_from_tables(spark, tables_dir: str, **overrides) -> Profile:
    """Profile read from ``profile_terms.parquet`` and ``alias_rules.parquet`` in one folder."""
    from tallyframe.sources.tables import read_table

    return load_profile(read_table(spark, tables_dir, "profile_terms"), read_table(spark, tables_dir, "alias_rules"), **overrides)
