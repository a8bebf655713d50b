"""Fingerprints of texts by consistent weighted sampling.

A text's terms are its lower-cased words, weighted by how often they stand in it.  For each of
SAMPLES slots every term draws, from a hash of itself, two gamma variables and an offset that
round its weight to a step; the term with the smallest value takes the slot.  Two texts agree
in a slot with the probability of their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.

All of it is DataFrame expressions.  Words are counted inside each row.  A value tells the term
and its step apart from all others, so a slot's digits are a hash of the smallest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SAMPLES = 64
#: Hexadecimal digits that a slot takes in the fingerprint.
DIGITS = 4
#: Terms whose value exceeds REACH / (words of the text) are passed over.  With probability exp(-REACH), one in nine
#: million, no term of a text is below that; the slot then has the digits of a null.
REACH = 16.0

_SPACE = " \t\n\x0b\x0c\r"


def _terms(words: Column, last: Column) -> Column:
    """(term, first place) of each run of equal values in a sorted array with a closing ``last`` place."""
    new = F.filter(F.sequence(F.lit(0), last - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    return F.transform(new, lambda i: F.struct(F.get(words, i).alias("term"), i.alias("at")))


def _part(bits: Column, shift: int) -> Column:
    """31 bits of a hash as a whole number."""
    return F.shiftrightunsigned(bits, shift).bitwiseAND((1 << 31) - 1)


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 31 bits of a hash."""
    return (_part(bits, shift) + 0.5) * 2.0**-31


def _draw(slot: int) -> Column:
    """The value that a term's row draws for a slot; null if too large to win.

    With c and r the two gamma variables, c exp(-r) over the term's weight is the least value
    possible.  It is the product of an exponential and a uniform variable, so these are drawn
    first, and c and r follow from them and one more exponential only for terms that may win.
    """
    first, second = F.xxhash64("term", F.lit(2 * slot)), F.xxhash64("term", F.lit(2 * slot + 1))
    # -ln(1 - x) >= x spares most terms every logarithm.
    may_win = _part(first, 0) * _part(first, 33) < F.col("reach") * float(1 << 62)
    rest, uniform, other, offset = 1 - _uniform(first, 0), _uniform(first, 33), _uniform(second, 0), _uniform(second, 33)
    step = F.ln(F.ln(rest * other) / (F.ln(rest) * uniform))
    level = F.when(F.col("single"), F.lit(0.0)).otherwise(F.floor(F.col("log_weight") / step + offset))
    return F.when(may_win, F.ln(-F.ln(rest * other)) - step * (level - offset + 1))


def fingerprints(texts: DataFrame, *key: str) -> DataFrame:
    """(key columns, fingerprint), one row for each distinct key and text of ``texts``.

    A fingerprint has DIGITS hexadecimal digits per slot.  Equal texts have equal ones; a null
    text counts as empty, and all texts without words are alike.  If ``texts`` is partitioned
    by some of the key columns, nothing is shuffled; otherwise one small row per text is.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.col(k).alias(f"_key{i}") for i, k in enumerate(key)]
    hashed = F.sort_array(F.transform(F.split(F.btrim(F.lower(text), F.lit(_SPACE)), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    rows = texts.select(*keys, F.xxhash64(text).alias("_text"), hashed.alias("words")).withColumn("n", F.size("words"))
    names = [*(f"_key{i}" for i in range(len(key))), "_text"]
    starts = rows.select(*names, "n", _terms(F.col("words"), F.col("n")).alias("terms"))
    weight = lambda x, i: F.coalesce(F.get("terms", i + 1)["at"], F.col("n")) - x["at"]
    drawing = lambda x, n: F.struct(x["term"].alias("term"), F.ln(n).alias("log_weight"), (n == 1).alias("single"), (REACH * n / F.col("n")).alias("reach"))
    terms = F.transform("terms", lambda x, i: drawing(x, weight(x, i)))
    drawn = starts.select(*names, F.inline(terms)).groupBy(*names).agg(*[F.min(_draw(k)).alias(f"_slot{k}") for k in range(SAMPLES)])
    digits = [F.lpad(F.lower(F.hex(F.xxhash64(f"_slot{k}").bitwiseAND((1 << 4 * DIGITS) - 1))), DIGITS, "0") for k in range(SAMPLES)]
    return drawn.select(*[F.col(f"_key{i}").alias(k) for i, k in enumerate(key)], F.concat(*digits).alias("fingerprint"))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of slots in which two fingerprints agree, an estimate of the generalised Jaccard similarity."""
    slot = lambda c, k: F.substring(c, k * DIGITS + 1, F.lit(DIGITS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: slot(one, k) == slot(other, k))) / SAMPLES
