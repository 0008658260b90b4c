"""Strict parsing of numbers and dates delivered as text.

Spark's own casts are lenient in ways that corrupt data: they trim whitespace before
converting a number, and a plain date cast reads ``'32154'`` as the year 32154. Each
parser here first checks the exact shape with an anchored pattern (``\\z`` is the true
end of input, unlike ``$`` which also matches before a final line break) and only then
converts with a ``try_`` function, so junk and out-of-range values become NULL instead
of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_SHAPE = r"^-?[0-9]+\z"
COMPACT_DATE_SHAPE = r"^[0-9]{8}\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_bigint(c: Column) -> Column:
    """Optional minus and ASCII digits within BIGINT range, else NULL."""
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


def parse_compact_date(c: Column) -> Column:
    """Exactly eight digits forming a valid ``yyyyMMdd`` calendar date, else NULL."""
    # a cast of the ISO form takes about half the time of a date pattern
    iso = F.concat_ws("-", c.substr(1, 4), c.substr(5, 2), c.substr(7, 2))
    return F.when(c.rlike(COMPACT_DATE_SHAPE), iso.try_cast("date"))


def parse_iso_date(c: Column) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date, else NULL."""
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def integer_or_zero(c: Column) -> Column:
    """The integer value of the text, or 0 when it is missing or not an integer."""
    return F.coalesce(parse_bigint(c), F.lit(0).cast("bigint"))
