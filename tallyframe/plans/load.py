"""The whole load: report cells and metadata to ten checked, written tables."""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from tallyframe.operators import cells as C
from tallyframe.operators.checks import check_keys, check_references, fail_on_rows
from tallyframe.plans.entities import ElectionModel
from tallyframe.profile import Profile
from tallyframe.sources.tables import replace_table

TABLE_ORDER = (
    "election",
    "geographical_unit",
    "district_hierarchy",
    "election_precinct",
    "vote_record",
    "nominating_organization",
    "party",
    "affiliation",
    "run",
    "candidate",
)


def quarantined_cells(model: ElectionModel) -> DataFrame:
    """Cells left out of every table: unreadable counts and cells of rows with all organization labels."""
    bad_counts = model.quarantine.select(*C.ROW_KEY, "variable", "raw_value", "reason")
    violations = model.label_violations.select(*C.ROW_KEY)
    violating_cells = (
        model.normalized.filter(~F.col("is_statistic"))
        .join(violations, list(C.ROW_KEY), "left_semi")
        .select(*C.ROW_KEY, "variable", F.col("value").cast("string").alias("raw_value"), F.lit("all_org_labels").alias("reason"))
    )
    return bad_counts.unionByName(violating_cells)


# Tables of the load that take more than a projection of the stored cells to compute.
AGGREGATED = tuple(name for name in TABLE_ORDER if name not in ("vote_record", "run"))


def build_checked(model: ElectionModel, problems: str, strict: bool = False) -> dict[str, DataFrame]:
    """The ten tables, after checks whose findings are written below ``problems``.

    Vote records and runs derive from the model's one stored copy of the cells; the
    other tables are kept from the checks to the writes (release them with ``release``).
    """
    if strict:
        fail_on_rows(model.quarantine, "unreadable counts")
        fail_on_rows(model.label_violations, "vote rows with every organization label")
    tables = model.tables()
    for name in AGGREGATED:
        tables[name] = tables[name].persist(StorageLevel.MEMORY_AND_DISK)
    findings = {"keys": check_keys(tables).persist(), "references": check_references(tables).persist()}
    for found in findings.values():
        found.count()
    for name, found in {"quarantine": quarantined_cells(model), **findings}.items():
        replace_table(found, posixpath.join(problems, name))
        found.unpersist()
    return tables


def release(tables: dict[str, DataFrame]) -> None:
    for name in AGGREGATED:
        tables[name].unpersist()


def load_dataset(
    cells: DataFrame, meta: DataFrame, profile: Profile, out_dir: str, drop_equal: bool = False, strict: bool = False
) -> DataFrame:
    """Build, check and write the ten tables under ``out_dir``; one row per table with its row count.

    Checks run as their own jobs before any table is written, and their findings
    are written beside the tables (``problems/keys``, ``problems/references``)
    together with the quarantined cells.  Every table keeps its old rows until the new
    ones are complete, and ids are deterministic, so a rerun -- also after a stop part
    way -- leaves the same tables.  Read them with ``sources.tables.read_stored``.

    ``strict=True`` fails before writing anything when a count cannot be read or
    a vote row carries every organization label, instead of quarantining.
    """
    spark = cells.sparkSession
    model = ElectionModel(cells, meta, profile, drop_equal=drop_equal, shared=True)
    tables = build_checked(model, posixpath.join(out_dir, "problems"), strict)
    stored = {name: replace_table(tables[name], posixpath.join(out_dir, name)) for name in TABLE_ORDER}
    release(tables)
    counts = [(name, table.count()) for name, table in stored.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")
