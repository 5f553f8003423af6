"""Rating parsers as Column expressions.

Two readings of a star rating are used.  The lenient one serves raw exports,
where ratings arrive as free text ("4 stars", "4/5", "-2"); the strict one
serves database input, where only a plain number counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemeter.functions.text import WHITESPACE

# Substrings that mark a rating as an anomaly in the lenient parse, matched
# case-insensitively ("Like", "Dislike", "5 reviews", "NaN").
ANOMALY_WORDS = ("like", "review", "nan")

# First run of ASCII digits, optionally followed by a point and more digits.
LEADING_NUMBER = r"([0-9]+\.?[0-9]*)"

# A whole value that is a plain decimal number, surrounding whitespace allowed.
STRICT_NUMBER = rf"^{WHITESPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+){WHITESPACE}*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anomaly_word(raw: str | Column) -> Column:
    """Index (1-based) of the first anomaly word the rating contains, else 0."""
    low = F.lower(_col(raw))
    expr = F.lit(0)
    for i, word in reversed(list(enumerate(ANOMALY_WORDS, start=1))):
        expr = F.when(low.contains(word), F.lit(i)).otherwise(expr)
    return expr


def leading_number(raw: str | Column) -> Column:
    """The first digit run of the text as a double; null when there is none."""
    return F.regexp_extract(_col(raw), LEADING_NUMBER, 1).try_cast("double")


def lenient_rating(raw: str | Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Parsed rating under the lenient rules, or null when the line is dropped."""
    raw = _col(raw)
    num = leading_number(raw)
    ok = raw.isNotNull() & (anomaly_word(raw) == 0) & num.between(lo, hi)
    return F.when(ok, num)


def is_strict_number(raw: str | Column) -> Column:
    """True when the whole text (surrounding spaces aside) is a decimal number."""
    return F.coalesce(_col(raw).rlike(STRICT_NUMBER), F.lit(False))


def strict_number(raw: str | Column, dtype) -> Column:
    """The strictly parsed number as a double, or null when not numeric.

    ``dtype`` is the input column's Spark type: numeric columns only need NaN
    and infinities turned into null.
    """
    raw = _col(raw)
    if dtype.typeName() == "string":
        value = F.when(is_strict_number(raw), F.trim(F.regexp_replace(raw, WHITESPACE, " "))
                       .try_cast("double"))
    else:
        value = raw.cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def strict_rating(raw: str | Column, dtype, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Strictly parsed rating within [lo, hi], else null."""
    value = strict_number(raw, dtype)
    return F.when(value.between(lo, hi), value)
