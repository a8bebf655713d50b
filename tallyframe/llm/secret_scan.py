r"""Secret scans with an incremental blob ledger.

Every distinct text is a blob, addressed by its SHA-256.  A ledger table records, for each
blob and rule version, what that rule found.  A scan looks only at pairs of blob and rule
version that the ledger lacks, adds their findings, and joins them back to every row that
holds the blob, so copies and later versions of a table cost nothing.

All of it is DataFrame expressions.  Positions come from splitting a text at a rule's
matches: the pieces' and matches' lengths add up to every match's place.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyframe.llm.text import working_names
from tallyframe.sources.workspace import job_dir


class Rule(NamedTuple):
    """``group`` of a match must have at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Rule("access", 1, "AKIA[A-Z0-9]+", 0, 18)
# A run of at least 16 digits is the same match as a run of any length that has 16, and cheaper to look for.
HEX = Rule("hex", 1, "[0-9a-f]{16,}", 0, 16)
BASE_RULES = (ASSIGN, ACCESS, HEX)
# A key reaches to its END line.  Where that is missing, it reaches over the header and base64 lines that follow.
_BREAK = r"(?:[\s>]|\\[rn])"
_LAST_LINE = rf"{_BREAK}++[A-Za-z0-9+/=]++(?=\s*+(?:\\[rn]|\z)|[^\S\n]*+\n)"
_UNENDED = rf"(?:(?:{_BREAK}*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))++(?:{_LAST_LINE})?+)?+"
PRIVATE_KEY = rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----|{_UNENDED})"
#: Further formats: PEM private keys, JSON web tokens, and tokens of code hosts and chat services.
MORE_RULES = (
    Rule("pem", 2, PRIVATE_KEY),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("host", 1, "gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", 1, "xox[abprs]-[A-Za-z0-9-]+", 0, 20),
)
RULES = (*BASE_RULES, *MORE_RULES)



def _parts(text: Column, rule: Rule) -> Column:
    """A text cut at the rule's leftmost matches: length before each match, of it, and whether it is long enough."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    cut = F.slice(F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), groups.alias("group")), 1, F.size(matches))
    part = lambda x: F.struct(F.length(x["before"]).alias("before"), F.length(x["match"]).alias("size"), (F.length(x["group"]) >= rule.least).alias("valid"))
    return F.when(text.rlike(rule.pattern), F.transform(cut, part))


def findings(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, kind, version, start, end) of every match in (blob, text, missing) rows, for the rules named in ``missing``."""
    scans = [
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.when(F.array_contains("missing", _name(r)), _parts(F.col("text"), r)).alias("parts"))
        for r in rules
    ]
    found = blobs.select("blob", F.explode(F.array(*scans)).alias("scan")).filter("scan.parts is not null")
    parts = found.select("blob", "scan.kind", "scan.version", F.posexplode("scan.parts").alias("at", "part"))
    so_far = Window.partitionBy("blob", "kind", "version").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(F.col("part.before") + F.col("part.size")).over(so_far))
    return placed.filter("part.valid").select("blob", "kind", "version", (F.col("end") - F.col("part.size")).alias("start"), "end")


def _name(rule: Rule) -> str:
    return f"{rule.kind}:{rule.version}"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, empty if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_new_blobs(rows: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (blob, kind, version, start, end) of the (blob, text) rows under these rules.

    Pairs of blob and rule version that the ledger holds are not scanned again.  New findings
    are written before their pairs, so a stopped run scans its blobs again and a repeated
    finding counts once.
    """
    spark = rows.sparkSession
    scanned_dir, findings_dir = posixpath.join(ledger_dir, "scanned"), posixpath.join(ledger_dir, "findings")
    done = _table(spark, scanned_dir, "blob string, rules array<string>").groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    missing = F.array_except(F.array(*[F.lit(_name(r)) for r in rules]), F.coalesce("done", F.array().cast("array<string>")))

    def unseen(blobs: DataFrame) -> DataFrame:
        return blobs.join(done, "blob", "left").withColumn("missing", missing).drop("done").filter(F.size("missing") > 0)

    findings(unseen(rows.dropDuplicates(["blob"])), rules).write.mode("append").parquet(findings_dir)
    unseen(rows.select("blob").distinct()).select("blob", F.col("missing").alias("rules")).write.mode("append").parquet(scanned_dir)
    every = _table(spark, findings_dir, "blob string, kind string, version int, start long, end long")
    return every.filter(F.concat_ws(":", "kind", "version").isin([_name(r) for r in rules])).distinct()


def _blobs(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("blob", F.sha2(text, 256))


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of the spans of these kinds, by start and then by the order of the kinds."""
    mine = F.filter("spans", lambda x: x["kind"].isin(kinds))
    return F.array_join(F.transform(F.array_sort(mine), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every document.

    ``spans`` lists all findings as kind:start:end in code points, end exclusive; base_sha256
    is the digest of those of the three base rules.  Null counts as an empty text and finds
    nothing.  Repeated rows and copies get equal results from one scan.
    """
    rows = _blobs(docs.select("doc_id", "text"))
    order = F.element_at(F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)]), F.col("kind"))
    found = scan_new_blobs(rows.select("blob", "text"), ledger_dir, rules)
    by_blob = found.groupBy("blob").agg(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end")).alias("spans"))
    joined = rows.select("doc_id", "blob").join(by_blob, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(by_blob.schema["spans"].dataType)))
    count = lambda rule: F.size(F.filter("spans", lambda x: x["kind"] == rule.kind)).cast("long")
    return joined.select(
        "doc_id",
        *[count(r).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_listed([r.kind for r in BASE_RULES]), 256).alias("base_sha256"),
        _listed([r.kind for r in rules]).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; the job's ledger keeps what earlier runs over this folder scanned."""
    return secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), job_dir(spark, "secret_ledger", tables_dir))


def mask_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span in ``text`` replaced by ``mask``; overlapping spans become one."""
    names = working_names(docs, "text")
    rows = _blobs(docs.toDF(*names))
    before = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = scan_new_blobs(rows.select("blob", "text"), ledger_dir, rules).withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    by_blob = cuts.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "end", "from"))).alias("cuts"), F.max("end").alias("last"))
    piece = lambda x: F.when((x["start"] >= x["from"]) & ((x["start"] > x["from"]) | (x["from"] == 0)), F.concat(F.substring("text", x["from"].cast("int") + 1, (x["start"] - x["from"]).cast("int")), F.lit(mask))).otherwise("")
    masked = F.concat(F.array_join(F.transform("cuts", piece), ""), F.substring("text", F.col("last").cast("int") + 1, F.length("text")))
    return rows.join(by_blob, "blob", "left").withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(masked)).select(*names).toDF(*docs.columns)
