"""Text cleaning, ordered literal rewriting and count parsing as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, functions as F

NBSP = "\u00a0"

# Characters that Python's str.strip() removes: the Unicode white space characters
# plus the four ASCII information separators.  Written in the regex syntax that both
# Java and RE2 understand.
UNICODE_WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = rf"^{UNICODE_WS_CLASS}+|{UNICODE_WS_CLASS}+\z"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, newlines included).

    Spark's ``trim`` only removes ASCII spaces, hence the regex.
    """
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def remove_nbsp(c) -> Column:
    return F.replace(_col(c), F.lit(NBSP), F.lit(""))


def collapse_double_spaces(c) -> Column:
    """One left-to-right pass turning each two-space run into one: three spaces become two."""
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def clean_text(c) -> Column:
    """Delete NBSP, collapse double spaces once, lower-case, strip Unicode white space."""
    return strip_unicode(F.lower(collapse_double_spaces(remove_nbsp(c))))


def rewrite_ordered(c, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal substring rules in order; each rule sees the previous result.

    Every non-overlapping occurrence is replaced, scanning left to right.  The
    rules become nested ``replace`` calls that codegen into one projection.
    """
    out = _col(c)
    for find, replace_with in rules:
        if find == "":
            continue
        out = F.replace(out, F.lit(find), F.lit(replace_with))
    return out


def org_text(cols: Iterable) -> Column:
    """Organization labels concatenated (null as empty) and upper-cased."""
    return F.upper(F.concat(*[F.coalesce(_col(c), F.lit("")) for c in cols]))


def canonical_org(cols: Iterable, rules: Sequence[tuple[str, str]]) -> Column:
    """Concatenate organization labels (null as empty), upper-case, apply the rules."""
    return rewrite_ordered(org_text(cols), rules)


def is_whole_number(c) -> Column:
    """True when the text, NBSP removed, is an optional '-' and ASCII digits fitting 64 bits."""
    return parse_count(c).isNotNull()


def parse_count(c) -> Column:
    """The count as a bigint, or null when the text is not a whole number."""
    cleaned = remove_nbsp(c)
    return F.when(cleaned.rlike(WHOLE_NUMBER_PATTERN), cleaned.try_cast("bigint"))


def count_reject_reason(c) -> Column:
    """Why a count cannot be read: 'null', 'empty', 'not_integer'; null when it can."""
    cleaned = remove_nbsp(c)
    return (
        F.when(_col(c).isNull(), F.lit("null"))
        .when(cleaned == F.lit(""), F.lit("empty"))
        .when(parse_count(c).isNull(), F.lit("not_integer"))
    )
