"""Parsers for the scraped fare text: cities, clocks, dates, stops, lead time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in the scraped fares, as a CSV reader treats them.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>"]

# White space of any Unicode kind: the characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a regular-expression class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
    r"\x{205F}\x{3000}]"
)

DOTTED_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CLOCK_24_PATTERN = r"^([0-9]{1,2}):([0-9]{2})$"
CLOCK_12_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(AM|PM)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space of any Unicode kind (plain ``trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def _spaces_only(c: Column | str) -> Column:
    """Every white-space character turned into a plain space."""
    return F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))


def is_missing(c: Column | str) -> Column:
    """True when a cell is NULL or, stripped, one of :data:`MISSING_TOKENS`."""
    c = _col(c)
    return c.isNull() | strip_whitespace(c).isin(MISSING_TOKENS)


def first_token(c: Column | str) -> Column:
    """The first run of non-white-space characters, ignoring leading white space."""
    return F.substring_index(F.ltrim(_spaces_only(c)), " ", 1)


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; other text or an impossible day is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_dotted_date(c: Column | str) -> Column:
    """``d.M.yyyy`` text (leading zeros optional) to a date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DOTTED_DATE_PATTERN), F.try_to_date(c, "d.M.yyyy"))


def parse_flag(c: Column | str) -> Column:
    """``true``/``false`` in any letter case to a boolean; else NULL."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def _minutes(hours: Column, minutes: Column) -> Column:
    return hours * 60 + minutes


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of a scraped clock.

    Text containing ``Uhr`` is a 24-hour clock: its first token, ``H:mm``.
    Anything else is a 12-hour ``h:mm`` clock followed by am or pm, with case
    and spaces ignored (``6:05 pm`` is 18:05, ``12:10am`` is 00:10).  Text that
    does not fit, or names an impossible time, is NULL.
    """
    c = _col(c)
    token = first_token(c)
    h24 = F.regexp_extract(token, CLOCK_24_PATTERN, 1).try_cast("int")
    m24 = F.regexp_extract(token, CLOCK_24_PATTERN, 2).try_cast("int")
    clock24 = F.when(
        token.rlike(CLOCK_24_PATTERN) & (h24 <= 23) & (m24 <= 59), _minutes(h24, m24)
    )
    squeezed = F.upper(F.translate(c, WHITESPACE_CHARS, ""))
    h12 = F.regexp_extract(squeezed, CLOCK_12_PATTERN, 1).try_cast("int")
    m12 = F.regexp_extract(squeezed, CLOCK_12_PATTERN, 2).try_cast("int")
    pm = F.regexp_extract(squeezed, CLOCK_12_PATTERN, 3) == "PM"
    hour = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    clock12 = F.when(
        squeezed.rlike(CLOCK_12_PATTERN) & (h12 >= 1) & (h12 <= 12) & (m12 <= 59),
        _minutes(hour, m12),
    )
    return F.when(c.contains("Uhr"), clock24).otherwise(clock12)



def stop_count(c: Column | str) -> Column:
    """Number of stops: ``direct`` (any case) is 0, text with ``stop`` gives its first number."""
    c = _col(c)
    lowered = F.lower(c)
    digits = F.regexp_extract(c, "([0-9]+)", 1)
    return F.when(lowered == "direct", F.lit(0)).when(
        lowered.contains("stop"), F.when(digits != "", digits.try_cast("int"))
    )


def lead_time_weeks(c: Column | str) -> Column:
    """Lead time in weeks: ``3 weeks`` is 3, ``6 months`` is 24; case-sensitive, else NULL."""
    c = _col(c)
    number = F.when(first_token(c).rlike(r"^[+-]?[0-9]+$"), first_token(c).try_cast("int"))
    return F.when(c.contains("week"), number).when(
        c.contains("month"), F.try_multiply(number, F.lit(4))
    )


def split_code_name(c: Column | str) -> tuple[Column, Column]:
    """Split stripped city text at its first space into (code, name); name NULL without a space."""
    text = strip_whitespace(c)
    position = F.instr(text, " ")
    code = F.when(position > 0, F.substring(text, F.lit(1), position - 1)).otherwise(text)
    name = F.when(position > 0, F.substring(text, position + 1, F.lit(1 << 30)))
    return code, name
