"""Preparation of the scraped German fares and their message encoding.

Cleaning is one projection of native expressions (no Python per row): every
cell is parsed once, rows with a missing or unparsable value are set aside
with a reason, and the kept rows get reproducible keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.messages import encode_fare_value
from farelens.functions.numbers import parse_decimal
from farelens.functions.text import (
    clock_minutes,
    is_missing,
    lead_time_weeks,
    parse_dotted_date,
    split_code_name,
    stop_count,
)
from farelens.functions.time import at_minute_of_day, roll_overnight
from farelens.operators.aggregates import null_profile
from farelens.operators.keys import number_in_shuffled_order
from farelens.operators.sets import union_distinct
from farelens.schemas import FARE_PAYLOAD_COLUMNS, MONEY, SCRAPED_FARE_COLUMNS


def any_missing(columns: list[str] = SCRAPED_FARE_COLUMNS) -> Column:
    """True when any of the columns holds a missing cell (NULL or a missing-value token)."""
    cond = F.lit(False)
    for name in columns:
        cond = cond | is_missing(name)
    return cond


def parse_price(c: Column | str) -> Column:
    """Euro price text with thousands commas to decimal(12,2); NULL when not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return parse_decimal(F.regexp_replace(c, ",", ""), MONEY.simpleString())


PARSED_PREFIX = "__parsed_"


def parsed_fares(raw: DataFrame) -> DataFrame:
    """Raw fare columns, the nine parsed fields (prefixed ``__parsed_``) and two flags.

    ``__missing`` marks a row with a missing cell and ``__parsed`` a row whose
    nine fields all parsed.
    """
    dep_code, _ = split_code_name("departure_city")
    arr_code, _ = split_code_name("arrival_city")
    day = parse_dotted_date("departure_date")
    departure = at_minute_of_day(day, clock_minutes("departure_time"))
    arrival = roll_overnight(departure, at_minute_of_day(day, clock_minutes("arrival_time")))
    fields = [
        dep_code.alias("departure_code"),
        arr_code.alias("arrival_code"),
        parse_dotted_date("scrape_date").alias("scrape_date"),
        lead_time_weeks("departure_date_distance").alias("departure_date_distance"),
        F.col("airline").alias("airline"),
        stop_count("stops").alias("stops"),
        parse_price("price_eur").alias("price"),
        departure.alias("departure"),
        arrival.alias("arrival"),
    ]
    names = [PARSED_PREFIX + n for n in FARE_PAYLOAD_COLUMNS]
    with_fields = raw.select(
        *SCRAPED_FARE_COLUMNS, *[f.alias(n) for f, n in zip(fields, names)]
    )
    parsed = F.lit(True)
    for name in names:
        parsed = parsed & F.col(name).isNotNull()
    return with_fields.withColumn("__missing", any_missing()).withColumn("__parsed", parsed)


def typed_fares(raw: DataFrame) -> DataFrame:
    """The nine typed fields of every complete, parsable fare row, without keys."""
    kept = parsed_fares(raw).where(~F.col("__missing") & F.col("__parsed"))
    return kept.select(*[F.col(PARSED_PREFIX + n).alias(n) for n in FARE_PAYLOAD_COLUMNS])


def clean_fares(raw: DataFrame, seed: int = 0) -> DataFrame:
    """Typed, keyed fare offers from raw scraped fares.

    Rows with a missing cell or an unparsable value are dropped (see
    :func:`fare_row_rejects`).  Cities are stripped and reduced to their code;
    dates are ``d.M.yyyy``; clocks are ``H:mm Uhr`` or 12-hour am/pm; an
    arrival not after the departure is on the next day; stops and lead time
    (weeks, months as 4 weeks) become integers and the price a decimal.
    Keys are distinct and reproducible, and rows come out ordered by scrape
    date, shuffled with ``seed`` inside each date.
    """
    return number_in_shuffled_order(typed_fares(raw), "scrape_date", seed, "key")


def fare_row_rejects(raw: DataFrame) -> DataFrame:
    """Raw fare rows that cleaning drops, unchanged, with ``reason`` missing or unparsable."""
    parsed = parsed_fares(raw)
    rejected = parsed.where(F.col("__missing") | ~F.col("__parsed"))
    reason = F.when(F.col("__missing"), F.lit("missing")).otherwise(F.lit("unparsable"))
    return rejected.select(*SCRAPED_FARE_COLUMNS, reason.alias("reason"))


def fare_null_profile(raw: DataFrame) -> DataFrame:
    """Missing cells per raw fare column, by the cleaning rule, in one pass."""
    return null_profile(raw, SCRAPED_FARE_COLUMNS, is_missing, "column_name", "missing")


def airport_dimension(raw: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs from both city columns of the complete fare rows."""
    complete = raw.where(~any_missing())
    dep = split_code_name("departure_city")
    arr = split_code_name("arrival_city")
    return union_distinct(complete, ["short", "long"], list(dep), list(arr))


def encode_fare_messages(clean: DataFrame) -> DataFrame:
    """Clean fares to messages: the key as UTF-8 decimal text, the nine fields as a JSON object."""
    return clean.select(
        F.col("key").cast("string").cast("binary").alias("key"),
        encode_fare_value(*FARE_PAYLOAD_COLUMNS).alias("value"),
    )
