"""Column expressions.

Each function takes and returns ``Column`` objects built only from Spark's
built-in expressions, so they run inside whole-stage code generation (or, for
higher-order list functions, in the JVM's interpreted evaluator) and never in
Python.
"""

from farelens.functions.durations import duration_minutes
from farelens.functions.lists import (
    first_item,
    split_integers,
    split_items,
    split_strings,
    split_timestamps,
)
from farelens.functions.messages import decode_fare_value, encode_fare_value
from farelens.functions.numbers import (
    exact_mean,
    parse_decimal,
    parse_double,
    parse_integer,
)
from farelens.functions.text import (
    MISSING_TOKENS,
    clock_minutes,
    is_missing,
    lead_time_weeks,
    parse_dotted_date,
    parse_flag,
    parse_iso_date,
    split_code_name,
    stop_count,
    strip_whitespace,
)
from farelens.functions.time import (
    at_minute_of_day,
    local_wall_clock,
    parse_offset_timestamp,
    roll_overnight,
    seconds_between,
    undirected_pair,
    utc_hour,
)

__all__ = [
    "MISSING_TOKENS",
    "at_minute_of_day",
    "clock_minutes",
    "decode_fare_value",
    "duration_minutes",
    "encode_fare_value",
    "exact_mean",
    "first_item",
    "is_missing",
    "lead_time_weeks",
    "local_wall_clock",
    "parse_decimal",
    "parse_dotted_date",
    "parse_double",
    "parse_flag",
    "parse_integer",
    "parse_iso_date",
    "parse_offset_timestamp",
    "roll_overnight",
    "seconds_between",
    "split_code_name",
    "split_integers",
    "split_items",
    "split_strings",
    "split_timestamps",
    "stop_count",
    "strip_whitespace",
    "undirected_pair",
    "utc_hour",
]
