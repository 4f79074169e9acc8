"""Reference SQL for the scraped-fare jobs, written for DuckDB over the ``scraped_fares`` view.

The parsing rules are restated in SQL independently of the Spark
expressions: missing-value tokens, Unicode white space, dotted dates,
24-hour and am/pm clocks, overnight arrivals, stops, lead time and prices.
Keys of clean fares are not fixed by the rules, so the clean rows are stated
without their key.
"""

from __future__ import annotations

from farelens.functions.text import MISSING_TOKENS
from farelens.schemas import SCRAPED_FARE_COLUMNS

_WS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {_strip(c)} IN ({_TOKENS}))"


def _any_missing() -> str:
    return "(" + " OR ".join(_missing(c) for c in SCRAPED_FARE_COLUMNS) + ")"


def _code(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN strpos({s}, ' ') > 0 THEN substr({s}, 1, strpos({s}, ' ') - 1) ELSE {s} END"


def _name(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN strpos({s}, ' ') > 0 THEN substr({s}, strpos({s}, ' ') + 1) END"


def _dotted_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') "
        f"THEN try_strptime({c}, '%d.%m.%Y')::DATE END"
    )


def _first_token(c: str) -> str:
    return f"regexp_extract({c}, '^{_WS}*([^{_WS[1:-1]}]*)', 1)"


def _clock_minutes(c: str) -> str:
    tok = _first_token(c)
    p24 = "'^([0-9]{1,2}):([0-9]{2})$'"
    h24 = f"TRY_CAST(regexp_extract({tok}, {p24}, 1) AS INTEGER)"
    m24 = f"TRY_CAST(regexp_extract({tok}, {p24}, 2) AS INTEGER)"
    sq = f"upper(regexp_replace({c}, '{_WS}+', '', 'g'))"
    p12 = "'^([0-9]{1,2}):([0-9]{2})(AM|PM)$'"
    h12 = f"TRY_CAST(regexp_extract({sq}, {p12}, 1) AS INTEGER)"
    m12 = f"TRY_CAST(regexp_extract({sq}, {p12}, 2) AS INTEGER)"
    pm = f"(regexp_extract({sq}, {p12}, 3) = 'PM')"
    c24 = f"CASE WHEN regexp_matches({tok}, {p24}) AND {h24} <= 23 AND {m24} <= 59 THEN {h24} * 60 + {m24} END"
    c12 = (
        f"CASE WHEN regexp_matches({sq}, {p12}) AND {h12} BETWEEN 1 AND 12 AND {m12} <= 59 "
        f"THEN (({h12} % 12) + CASE WHEN {pm} THEN 12 ELSE 0 END) * 60 + {m12} END"
    )
    return f"CASE WHEN contains({c}, 'Uhr') THEN {c24} ELSE {c12} END"


def _stops(c: str) -> str:
    digits = f"regexp_extract({c}, '([0-9]+)', 1)"
    return (
        f"CASE WHEN lower({c}) = 'direct' THEN 0 WHEN contains(lower({c}), 'stop') "
        f"THEN TRY_CAST(NULLIF({digits}, '') AS INTEGER) END"
    )


def _weeks(c: str) -> str:
    tok = _first_token(c)
    n = f"CASE WHEN regexp_matches({tok}, '^[+-]?[0-9]+$') THEN TRY_CAST({tok} AS INTEGER) END"
    return f"CASE WHEN contains({c}, 'week') THEN {n} WHEN contains({c}, 'month') THEN {n} * 4 END"


def _price(c: str) -> str:
    t = f"regexp_replace({c}, ',', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END"
    )


_PARSED = f"""
SELECT *,
  {_code('departure_city')} AS p_departure_code,
  {_code('arrival_city')} AS p_arrival_code,
  {_dotted_date('scrape_date')} AS p_scrape_date,
  {_weeks('departure_date_distance')} AS p_departure_date_distance,
  airline AS p_airline,
  {_stops('stops')} AS p_stops,
  {_price('price_eur')} AS p_price,
  {_dotted_date('departure_date')} + {_clock_minutes('departure_time')} * INTERVAL 1 MINUTE AS p_departure,
  {_dotted_date('departure_date')} + {_clock_minutes('arrival_time')} * INTERVAL 1 MINUTE AS p_arrival0,
  {_any_missing()} AS p_missing
FROM scraped_fares"""

_FIELDS = [
    "departure_code",
    "arrival_code",
    "scrape_date",
    "departure_date_distance",
    "airline",
    "stops",
    "price",
    "departure",
]
_PARSED_OK = " AND ".join([f"p_{f} IS NOT NULL" for f in _FIELDS] + ["p_arrival0 IS NOT NULL"])

CLEAN_FARE_ROWS_SQL = f"""
SELECT p_departure_code AS departure_code, p_arrival_code AS arrival_code,
  CAST(p_scrape_date AS DATE) AS scrape_date,
  p_departure_date_distance AS departure_date_distance, p_airline AS airline, p_stops AS stops,
  p_price AS price, CAST(p_departure AS TIMESTAMP) AS departure,
  CAST(CASE WHEN p_arrival0 <= p_departure THEN p_arrival0 + INTERVAL 1 DAY ELSE p_arrival0 END AS TIMESTAMP)
    AS arrival
FROM ({_PARSED}) p
WHERE NOT p_missing AND {_PARSED_OK}"""

FARE_ROW_REJECTS_SQL = f"""
SELECT {', '.join(SCRAPED_FARE_COLUMNS)},
  CASE WHEN p_missing THEN 'missing' ELSE 'unparsable' END AS reason
FROM ({_PARSED}) p
WHERE p_missing OR NOT ({_PARSED_OK})"""

FARE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing FROM scraped_fares"
    for c in SCRAPED_FARE_COLUMNS
)

AIRPORT_DIMENSION_SQL = f"""
SELECT DISTINCT short, long FROM (
  SELECT {_code('departure_city')} AS short, {_name('departure_city')} AS long
  FROM scraped_fares WHERE NOT {_any_missing()}
  UNION ALL
  SELECT {_code('arrival_city')} AS short, {_name('arrival_city')} AS long
  FROM scraped_fares WHERE NOT {_any_missing()}
) s"""
