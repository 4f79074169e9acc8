"""ISO-8601 travel durations to whole minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# P[nD][T[nH][nM]]: days, then an optional time part with hours and minutes.
DURATION_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?\z"
# The strict form: both hours and minutes, no days.
STRICT_DURATION_PATTERN = r"^PT([0-9]+)H([0-9]+)M\z"


def _part(text: Column, pattern: str, group: int) -> Column:
    raw = F.regexp_extract(text, pattern, group)
    return F.when(raw == "", F.lit(0).cast("bigint")).otherwise(raw.try_cast("bigint"))


def duration_minutes(c: Column | str, require_both: bool = False) -> Column:
    """Minutes of an ISO-8601 duration such as ``PT5H30M`` or ``P1DT2H5M``.

    By default any of days, hours and minutes may be given (at least one), so
    ``PT2H`` is 120 and ``P1D`` is 1440.  ``require_both=True`` accepts only
    ``PT<h>H<m>M``.  Text that does not fit, or that overflows an int, is NULL.
    """
    text = F.col(c) if isinstance(c, str) else c
    if require_both:
        hours = _part(text, STRICT_DURATION_PATTERN, 1)
        minutes = _part(text, STRICT_DURATION_PATTERN, 2)
        total = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
        return F.when(text.rlike(STRICT_DURATION_PATTERN), total.try_cast("int"))
    days = _part(text, DURATION_PATTERN, 1)
    hours = _part(text, DURATION_PATTERN, 2)
    minutes = _part(text, DURATION_PATTERN, 3)
    total = F.try_add(
        F.try_add(F.try_multiply(days, F.lit(1440)), F.try_multiply(hours, F.lit(60))),
        minutes,
    )
    valid = text.rlike(DURATION_PATTERN) & text.rlike("[0-9]")
    return F.when(valid, total.try_cast("int"))
