"""From melted report cells to labelled measure cells.

Input cells follow the cell layout ``(inst_url, table_no, row_no, variable, value)``.
The *column key* is ``(inst_url, table_no, variable)`` and the *row key* is
``(inst_url, table_no, row_no)``.

Partitioning: one shuffle on ``(inst_url, table_no)`` serves everything.  Repeated
rows, column headers and row labels are all found within one table, so each later
step reuses that partitioning.  A table comes from one page and stays small, while a
report can hold a large share of all cells (a report of votes cast abroad has
thousands of tables): no step partitions on the report alone, so it is spread over
many tasks.  The number of tasks follows the number of cells: shuffled cells compress so
well that partitions merged by their size in bytes would need gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyframe.functions.text import canonical_org, count_reject_reason, parse_count, rewrite_ordered
from tallyframe.operators.reshape import keep_different
from tallyframe.profile import Profile
from tallyframe.sources.workspace import tasks_for

CELL_COLUMNS = ("inst_url", "table_no", "row_no", "variable", "value")
TABLE_KEY = ("inst_url", "table_no")
COLUMN_KEY = ("inst_url", "table_no", "variable")
ROW_KEY = ("inst_url", "table_no", "row_no")
CELL_ORDER = ("inst_url", "table_no", "row_no", "variable")
#: Cells that one task holds while their tables are put in order: about 1 to 2 KB of memory each.
CELLS_PER_TASK = 250_000


def with_serial_rewrite(cells: DataFrame, profile: Profile) -> DataFrame:
    """Every serial-label spelling inside a variable becomes the index label."""
    find, replace_with = profile.serial_rewrite
    return cells.withColumn("variable", F.replace(F.col("variable"), F.lit(find), F.lit(replace_with)))


def is_header_cell(profile: Profile) -> Column:
    """A row-0 cell of a placeholder column (a name of at most ``max_header_len`` code points)."""
    return (F.col("row_no") == 0) & (F.length("variable") <= profile.max_header_len)


def filter_cells(cells: DataFrame, profile: Profile, variable: str | None = None) -> DataFrame:
    """The header cells (default) or the cells of one variable."""
    if variable is None:
        return cells.filter(is_header_cell(profile))
    return cells.filter(F.col("variable") == F.lit(variable))


def header_cells(cells: DataFrame, profile: Profile) -> DataFrame:
    """Header cells: distinct row-0 cells of placeholder columns, ``header`` naming the column."""
    rewritten = with_serial_rewrite(cells.select(*CELL_COLUMNS), profile)
    return (
        rewritten.filter(is_header_cell(profile))
        .select("inst_url", "table_no", "variable", F.col("value").alias("header"))
        .dropDuplicates()
    )


def promote_headers(cells: DataFrame, profile: Profile, drop_equal: bool = False, by_range: bool = False) -> DataFrame:
    """Give placeholder columns their header value as variable and drop the header cells.

    With two different header cells for one column the greatest value wins, and
    repeated input rows count once.  With ``drop_equal=True`` every cell whose value
    equals its column header is dropped (a null value, or a column without header,
    keeps the cell), the by-value rule.

    ``by_range=True`` range-partitions on the table key instead of hashing, so the
    output is ordered across partitions (used for gap-free ids).
    """
    rewritten = with_serial_rewrite(cells.select(*CELL_COLUMNS), profile)
    tasks = tasks_for(cells, CELLS_PER_TASK)
    by_table = rewritten.repartitionByRange(tasks, *TABLE_KEY) if by_range else rewritten.repartition(tasks, *TABLE_KEY)
    header = F.max(F.when(is_header_cell(profile), F.col("value"))).over(Window.partitionBy(*COLUMN_KEY))
    headed = by_table.distinct().withColumn("_header", header)
    kept = keep_different(headed, "value", "_header") if drop_equal else headed.filter(~is_header_cell(profile))
    return kept.select(*ROW_KEY, F.coalesce(F.col("_header"), F.col("variable")).alias("variable"), "value")


def drop_equal_values(cells: DataFrame, profile: Profile) -> DataFrame:
    """Header promotion that also drops data cells equal to their column header."""
    return promote_headers(cells, profile, drop_equal=True)


def lift_label(promoted: DataFrame, label: str, name: str = "label") -> DataFrame:
    """Copy one label's value onto every other cell of its row and drop the label cells.

    With two different values in one row the greatest (code-point order) wins.
    """
    row = Window.partitionBy(*ROW_KEY)
    return (
        promoted.withColumn(name, F.max(F.when(F.col("variable") == F.lit(label), F.col("value"))).over(row))
        .filter(F.col("variable") != F.lit(label))
    )


def lift_labels(promoted: DataFrame, profile: Profile, drop_equal: bool = False) -> DataFrame:
    """Lift all row labels onto the remaining measure cells.

    Default: the labels are read from the row at once and every label cell is
    dropped.  ``drop_equal=True``: labels are lifted one at a time in profile
    order; after each, every cell of the row equal to the label value is dropped
    (null on either side keeps it), so a later label is only looked up among the
    cells left.
    """
    df = promoted
    row = Window.partitionBy(*ROW_KEY)
    if not drop_equal:
        lifted = df.withColumns(
            {
                col: F.max(F.when(F.col("variable") == F.lit(label), F.col("value"))).over(row)
                for label, col in zip(profile.labels, profile.label_columns)
            }
        )
        return lifted.filter(~F.col("variable").isin(*profile.labels))
    for label, col in zip(profile.labels, profile.label_columns):
        df = df.withColumn(col, F.max(F.when(F.col("variable") == F.lit(label), F.col("value"))).over(row))
        df = keep_different(df, "value", col)
    return df


def is_statistic(profile: Profile) -> Column:
    """A statistic cell has no candidate and no organization label."""
    cond = None
    for col in profile.identity_columns:
        c = F.col(col).isNull()
        cond = c if cond is None else cond & c
    return cond


def with_parsed_counts(lifted: DataFrame) -> DataFrame:
    """Add ``count`` (bigint or null) and ``reject_reason`` (null when the count reads)."""
    return lifted.withColumns({"count": parse_count("value"), "reject_reason": count_reject_reason("value")})


def parse_counts(lifted: DataFrame) -> DataFrame:
    """Measure cells whose text reads as a whole number, ``value`` as bigint."""
    return with_parsed_counts(lifted).filter(F.col("reject_reason").isNull()).withColumn("value", F.col("count")).drop(
        "count", "reject_reason"
    )


def quarantine_bad_counts(lifted: DataFrame) -> DataFrame:
    """Measure cells whose count cannot be read, with the raw text and the reason."""
    return (
        with_parsed_counts(lifted)
        .filter(F.col("reject_reason").isNotNull())
        .select(*ROW_KEY, "variable", F.col("value").alias("raw_value"), F.col("reject_reason").alias("reason"))
    )


def lifted_cells(cells: DataFrame, profile: Profile, drop_equal: bool = False, by_range: bool = False) -> DataFrame:
    """Header promotion and label lifting: measure cells with text values and label columns."""
    return lift_labels(promote_headers(cells, profile, drop_equal, by_range), profile, drop_equal)


def normalized_from_lifted(lifted: DataFrame, profile: Profile) -> DataFrame:
    return parse_counts(lifted).withColumn("is_statistic", is_statistic(profile)).select(
        *CELL_ORDER, "value", *profile.label_columns, "is_statistic"
    )


def normalize_cells(cells: DataFrame, profile: Profile, drop_equal: bool = False, by_range: bool = False) -> DataFrame:
    """Measure cells with real column names, lifted labels, integer values and a statistic flag.

    Cells whose count does not read are not returned; ``quarantine_bad_counts``
    over ``lifted_cells`` returns them.
    """
    return normalized_from_lifted(lifted_cells(cells, profile, drop_equal, by_range), profile)


def has_all_org_labels(profile: Profile) -> Column:
    cond = None
    for col in profile.org_columns:
        c = F.col(col).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def check_exclusive_labels(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Vote rows that carry every organization label at once; empty means the check passes."""
    orgs = profile.org_columns
    return (
        normalized.filter(~F.col("is_statistic") & has_all_org_labels(profile))
        .select(*ROW_KEY, *[F.col(c).alias(f"org{i + 1}") for i, c in enumerate(orgs)])
        .dropDuplicates(list(ROW_KEY))
    )


def vote_cells(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Non-statistic cells outside rows that break the exclusive-label rule, with their organization key."""
    return normalized.filter(~F.col("is_statistic") & ~has_all_org_labels(profile)).withColumn(
        "org__nid", canonical_org(profile.org_columns, profile.org_rules)
    )


def statistic_section(profile: Profile) -> Column:
    return F.coalesce(F.col(profile.section_column), F.lit(profile.default_section))


def statistic_cells(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Statistic cells with canonical names, their section and whether the section is kept."""
    section = statistic_section(profile)
    return normalized.filter(F.col("is_statistic")).select(
        *ROW_KEY,
        rewrite_ordered("variable", profile.variable_rules).alias("variable"),
        section.alias("section"),
        section.isin(*profile.sections).alias("kept"),
        "value",
    )


def votes_beside_statistics(normalized: DataFrame, profile: Profile, measures: Sequence[str]) -> DataFrame:
    """(pid, votes, measure_1, ...): each report's vote total beside the means of its kept statistics.

    One grouping serves both; a side without cells is null.
    """
    is_statistic = F.col("is_statistic")
    kept = is_statistic & statistic_section(profile).isin(*profile.sections)
    cells = normalized.select(
        F.col("inst_url").alias("pid"),
        "value",
        (~is_statistic & ~has_all_org_labels(profile)).alias("is_vote"),
        F.when(kept, rewrite_ordered("variable", profile.variable_rules)).alias("measure"),
    )
    return cells.groupBy("pid").agg(
        F.sum(F.when(F.col("is_vote"), F.col("value"))).alias("votes"),
        *[F.avg(F.when(F.col("measure") == F.lit(m), F.col("value"))).alias(f"measure_{i}") for i, m in enumerate(measures, 1)],
    )


def canonical_variables(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Each distinct statistic name with its canonical spelling."""
    return (
        normalized.filter(F.col("is_statistic"))
        .select("variable")
        .distinct()
        .withColumn("canonical", rewrite_ordered("variable", profile.variable_rules))
    )


def canonical_orgs(normalized: DataFrame, profile: Profile) -> DataFrame:
    """Each distinct triple of organization labels of vote cells with its canonical key."""
    orgs = profile.org_columns
    return (
        normalized.filter(~F.col("is_statistic"))
        .select(*[F.col(c).alias(f"org{i + 1}") for i, c in enumerate(orgs)])
        .distinct()
        .withColumn("nid", canonical_org([f"org{i + 1}" for i in range(len(orgs))], profile.org_rules))
    )


def check_cell_keys(promoted: DataFrame) -> DataFrame:
    """Cells that share a row and a column name after header promotion."""
    return (
        promoted.groupBy(*ROW_KEY, "variable")
        .agg(F.count(F.lit(1)).alias("cells"), F.countDistinct("value").alias("distinct_values"))
        .filter(F.col("cells") > 1)
    )
