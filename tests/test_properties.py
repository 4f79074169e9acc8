"""Parsers agree with small pure-Python versions on generated text, odd text included."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.functions import clock_minutes, duration_minutes, lead_time_weeks, stop_count

SETTINGS = settings(max_examples=25, deadline=None)


def _duration(text):
    if text is None:
        return None
    m = re.fullmatch(r"P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?", text)
    if not m or not any(m.groups()):
        return None
    d, h, mi = (int(g) if g else 0 for g in m.groups())
    total = 1440 * d + 60 * h + mi
    return total if total < 2**31 else None


def _clock(text):
    if text is None:
        return None
    if "Uhr" in text:
        token = text.split()[0] if text.split() else ""
        m = re.fullmatch(r"(\d{1,2}):(\d{2})", token)
        if m and int(m[1]) <= 23 and int(m[2]) <= 59:
            return int(m[1]) * 60 + int(m[2])
        return None
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(AM|PM)", "".join(text.split()).upper())
    if m and 1 <= int(m[1]) <= 12 and int(m[2]) <= 59:
        return (int(m[1]) % 12 + (12 if m[3] == "PM" else 0)) * 60 + int(m[2])
    return None


def _stops(text):
    if text is None:
        return None
    if text.lower() == "direct":
        return 0
    if "stop" in text.lower():
        digits = re.search(r"\d+", text)
        return int(digits[0]) if digits and int(digits[0]) < 2**31 else None
    return None


def _weeks(text):
    if text is None:
        return None
    parts = text.split()
    first = parts[0] if parts else ""
    n = int(first) if re.fullmatch(r"[+-]?\d+", first) and abs(int(first)) < 2**31 else None
    if "week" in text:
        return n
    if "month" in text:
        return n * 4 if n is not None and abs(n * 4) < 2**31 else None
    return None


def _run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


durations = st.one_of(
    st.none(),
    st.builds(
        lambda d, h, m, t: "P" + (f"{d}D" if d is not None else "") + ("T" if t else "")
        + (f"{h}H" if h is not None and t else "") + (f"{m}M" if m is not None and t else ""),
        st.one_of(st.none(), st.integers(0, 400)),
        st.one_of(st.none(), st.integers(0, 99)),
        st.one_of(st.none(), st.integers(0, 99)),
        st.booleans(),
    ),
    st.text(alphabet="PTDHM0123456789 x", max_size=8),
)

clocks = st.one_of(
    st.none(),
    st.builds(lambda h, m, s: f"{h}:{m:02d}{s}", st.integers(0, 25), st.integers(0, 61),
              st.sampled_from(["am", "PM", " pm", " Am ", " Uhr", "Uhr", ""])),
    st.text(alphabet="0123456789: apmAPMUhr\t", max_size=9),
)

stops = st.one_of(
    st.none(),
    st.sampled_from(["direct", "Direct", "DIRECT", " direct", "nonstop", "1 stop", "2 Stopps", "3 STOPS"]),
    st.text(alphabet="0123456789 stopSTOPdirect", max_size=10),
)

leads = st.one_of(
    st.none(),
    st.builds(lambda n, u: f"{n} {u}", st.integers(-3, 30),
              st.sampled_from(["week", "weeks", "Weeks", "month", "months", "days", "Months"])),
    st.text(alphabet="0123456789 weekmonth\t", max_size=10),
)


@SETTINGS
@given(st.lists(durations, min_size=1, max_size=20))
def test_durations_match_python(spark, values):
    assert _run(spark, values, duration_minutes) == [_duration(v) for v in values]


@SETTINGS
@given(st.lists(clocks, min_size=1, max_size=20))
def test_clocks_match_python(spark, values):
    assert _run(spark, values, clock_minutes) == [_clock(v) for v in values]


@SETTINGS
@given(st.lists(stops, min_size=1, max_size=20))
def test_stops_match_python(spark, values):
    assert _run(spark, values, stop_count) == [_stops(v) for v in values]


@SETTINGS
@given(st.lists(leads, min_size=1, max_size=20))
def test_lead_times_match_python(spark, values):
    assert _run(spark, values, lead_time_weeks) == [_weeks(v) for v in values]
