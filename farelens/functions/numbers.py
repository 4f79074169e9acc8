"""Numbers from text, and exact decimal means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer text, optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal text: digits with an optional fraction, optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Base-10 integer text to ``type_name``; anything else, or overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def parse_decimal(c: Column | str, type_name: str = "decimal(12,2)") -> Column:
    """Plain decimal text to a decimal, rounded half up to the type's scale."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(type_name))


def parse_double(c: Column | str) -> Column:
    """Plain decimal text to a double; words such as NaN or Infinity are NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def exact_mean(c: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up from the exact mean.

    Values have at most two decimals.  A decimal quotient is cut to a few
    places, which can move a value just under a half across it, so the
    rounded mean is found in whole numbers: with the sum in hundredths, it is
    the whole part of ``mean * 10**scale + 1/2``.  NULL when no value is present.
    """
    c = _col(c)
    n = F.count(c)
    total = F.sum(c.cast("decimal(30,2)"))
    hundredths = (F.abs(total) * 100).cast("decimal(33,0)")
    double = hundredths * F.lit(2 * 10**scale) + n.cast("decimal(20,0)") * 100
    count = n.cast("decimal(20,0)") * 200
    whole = ((double - double % count) / count).cast("decimal(30,0)")
    mean = F.round(whole / 10**scale, scale)
    return F.when(n > 0, F.when(total < 0, -mean).otherwise(mean))
