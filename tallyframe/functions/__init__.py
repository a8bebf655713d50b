"""Column -> Column helpers; each runs inside a Spark projection (no Python per row)."""

from tallyframe.functions.keys import (
    classify_level,
    compose_name,
    election_key,
    format_sequential_id,
    hashed_key,
)
from tallyframe.functions.text import (
    NBSP,
    canonical_org,
    clean_text,
    collapse_double_spaces,
    count_reject_reason,
    is_whole_number,
    parse_count,
    rewrite_ordered,
    strip_unicode,
)

__all__ = [
    "NBSP",
    "canonical_org",
    "classify_level",
    "clean_text",
    "collapse_double_spaces",
    "compose_name",
    "count_reject_reason",
    "election_key",
    "format_sequential_id",
    "hashed_key",
    "is_whole_number",
    "parse_count",
    "rewrite_ordered",
    "strip_unicode",
]
