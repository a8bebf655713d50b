"""Key builders: election keys, hashed place keys, composed names and sequential ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def election_key(held_date, is_individual, is_second_round, prefix: str = "hun-") -> Column:
    """'<prefix><year>-<indiv|party>-<1|2>'; only the year of the polling day is used."""
    return F.concat(
        F.lit(prefix),
        F.format_string("%04d", F.year(_col(held_date))),
        F.lit("-"),
        F.when(_col(is_individual), F.lit("indiv")).otherwise(F.lit("party")),
        F.lit("-"),
        F.when(_col(is_second_round), F.lit("2")).otherwise(F.lit("1")),
    )


def hashed_key(name, level: str, prefix: str = "hun-") -> Column:
    """'<prefix><level>' and the first ten hex digits of the MD5 of the UTF-8 name."""
    return F.concat(F.lit(prefix + level), F.substring(F.md5(_col(name)), 1, 10))


def classify_level(name, marker: str, if_match: str, otherwise: str) -> Column:
    """A name containing the capital marker moves one level down."""
    return F.when(_col(name).contains(marker), F.lit(if_match)).otherwise(F.lit(otherwise))


def compose_name(first, second, sep: str = "-", default: str = "") -> Column:
    """'<first><sep><second>', or ``default`` when either part is null."""
    return F.coalesce(F.concat(_col(first), F.lit(sep), _col(second)), F.lit(default))


def format_sequential_id(n, prefix: str = "vi-", digits: int = 10) -> Column:
    """Prefix and zero-padded position; ``format_string`` never truncates long numbers."""
    return F.format_string(f"{prefix}%0{digits}d", _col(n))
