"""Reference SQL for the fare stream jobs, written for DuckDB over ``fare_messages``.

Windows are epoch-aligned and half-open.  A backfill returns every window;
a stream run over the whole archive in one micro-batch emits, in append
mode, only the windows closed by the final watermark: those ending at or
before the largest event time minus one second (for direct flights, the
largest event time among direct offers).
"""

from __future__ import annotations

from farelens.plans.fare_sql import AIRPORT_DIMENSION_SQL, CLEAN_FARE_ROWS_SQL
from farelens.plans.message_sql import ARCHIVE_FARES_SQL, DECODE_FARE_MESSAGES_SQL, DECODED_RECORDS_SQL

_US = 1_000_000


def _windows(size: int, slide: int, where: str = "TRUE") -> str:
    """Decoded rows, one per window they fall in, with window bounds in microseconds."""
    k = size // slide
    return f"""
SELECT d.*, w_start, w_start + {size * _US} AS w_end FROM (
  SELECT *, (epoch_us(timestamp_received) // {slide * _US}) * {slide * _US} - k * {slide * _US} AS w_start
  FROM ({DECODE_FARE_MESSAGES_SQL}) x, range(0, {k}) r(k)
  WHERE {where}
) d"""


def _closed(where: str = "TRUE") -> str:
    return (
        f"w_end <= (SELECT max(epoch_us(timestamp_received)) FROM ({DECODE_FARE_MESSAGES_SQL}) y "
        f"WHERE {where}) - {_US}"
    )


def _bounds() -> str:
    return "make_timestamp(w_start) AS window_start, make_timestamp(w_end) AS window_end"


def _route_counts(closed: bool) -> str:
    keep = _closed() if closed else "TRUE"
    return f"""
SELECT {_bounds()}, departure_code, arrival_code, count(departure_code) AS "count"
FROM ({_windows(30, 5)}) w WHERE {keep}
GROUP BY w_start, w_end, departure_code, arrival_code"""


def _direct(closed: bool) -> str:
    keep = _closed("stops = 0") if closed else "TRUE"
    return f"""
SELECT {_bounds()}, airline, count(*) AS direct_flights
FROM ({_windows(30, 10, 'stops = 0')}) w WHERE {keep}
GROUP BY w_start, w_end, airline"""


def _max_price(closed: bool) -> str:
    keep = _closed() if closed else "TRUE"
    return f"""
SELECT {_bounds()}, departure_code, max(price) AS max_price
FROM ({_windows(30, 30)}) w WHERE {keep}
GROUP BY w_start, w_end, departure_code"""


def _mean_price(closed: bool) -> str:
    keep = _closed() if closed else "TRUE"
    s = "sum(CAST(price * 100 AS BIGINT))::HUGEINT"
    n = "count(price)::HUGEINT"
    mean = (
        f"CASE WHEN {n} > 0 THEN (CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
        f"ELSE -((-2 * {s} + {n}) // (2 * {n})) END)::DOUBLE / 100 END"
    )
    return f"""
SELECT {_bounds()}, airline, {mean} AS avg_price
FROM ({_windows(30, 30)}) w WHERE {keep}
GROUP BY w_start, w_end, airline"""


ROUTE_COUNTS_SQL = _route_counts(True)
ROUTE_COUNTS_BACKFILL_SQL = _route_counts(False)
DIRECT_FLIGHTS_BY_AIRLINE_SQL = _direct(True)
DIRECT_FLIGHTS_BY_AIRLINE_BACKFILL_SQL = _direct(False)
MAX_PRICE_BY_ORIGIN_SQL = _max_price(True)
MAX_PRICE_BY_ORIGIN_BACKFILL_SQL = _max_price(False)
MEAN_PRICE_BY_AIRLINE_SQL = _mean_price(True)
MEAN_PRICE_BY_AIRLINE_BACKFILL_SQL = _mean_price(False)

TOP_ROUTE_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, departure_code, arrival_code, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end
    ORDER BY "count" DESC, departure_code ASC NULLS FIRST, arrival_code ASC NULLS FIRST) AS rn
  FROM ({ROUTE_COUNTS_SQL}) c
) r WHERE rn = 1"""

TOP_DIRECT_AIRLINE_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, airline, direct_flights FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end
    ORDER BY direct_flights DESC, airline ASC NULLS FIRST) AS rn
  FROM ({DIRECT_FLIGHTS_BY_AIRLINE_SQL}) c
) r WHERE rn = 1"""

SHORTEST_FLIGHTS_SQL = f"""
SELECT DISTINCT departure_code, arrival_code, scrape_date, departure_date_distance, airline, stops,
  price, departure, arrival,
  CAST(epoch(arrival) AS BIGINT) - CAST(epoch(departure) AS BIGINT) AS min_flight_duration
FROM ({DECODE_FARE_MESSAGES_SQL}) d
WHERE departure IS NOT NULL AND arrival IS NOT NULL
ORDER BY min_flight_duration, departure_code NULLS FIRST, arrival_code NULLS FIRST,
  scrape_date NULLS FIRST, departure_date_distance NULLS FIRST, airline NULLS FIRST,
  stops NULLS FIRST, price NULLS FIRST, departure NULLS FIRST, arrival NULLS FIRST
LIMIT 5"""

NEW_LOW_FARE_ALERTS_SQL = f"""
WITH names AS (SELECT short, min(long) AS name FROM ({AIRPORT_DIMENSION_SQL}) a GROUP BY short)
SELECT m.topic, m."partition", m."offset", m.timestamp_received, m.departure_code, x.name AS departure_airport,
       m.arrival_code, y.name AS arrival_airport, m.departure_date_distance, m.airline, m.price, lowest_price
FROM ({DECODED_RECORDS_SQL}) m
JOIN (
    SELECT departure_code, arrival_code, departure_date_distance, min(price) AS lowest_price
    FROM ({CLEAN_FARE_ROWS_SQL}) c GROUP BY ALL
) f USING (departure_code, arrival_code, departure_date_distance)
LEFT JOIN names x ON m.departure_code = x.short
LEFT JOIN names y ON m.arrival_code = y.short
WHERE m.price < lowest_price"""

RUN_STREAM_JOBS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{job}' AS job, count(*) AS rows FROM ({query}) r"
    for job, query in {
        "archive_fares": ARCHIVE_FARES_SQL,
        "route_counts": ROUTE_COUNTS_SQL,
        "direct_flights_by_airline": DIRECT_FLIGHTS_BY_AIRLINE_SQL,
        "max_price_by_origin": MAX_PRICE_BY_ORIGIN_SQL,
        "mean_price_by_airline": MEAN_PRICE_BY_AIRLINE_SQL,
        "shortest_flights": SHORTEST_FLIGHTS_SQL,
    }.items()
)

_LOGGED_OFFERS = DECODED_RECORDS_SQL.replace("FROM fare_messages", "FROM fare_log").replace("SELECT topic", "SELECT received, topic")

LIVE_PRICE_BOARD_SQL = f"""
WITH prices AS (
    SELECT departure_code, arrival_code, airline, departure_date_distance, timestamp_received, min(price) AS price
    FROM ({_LOGGED_OFFERS}) m
    WHERE departure_code IS NOT NULL AND arrival_code IS NOT NULL AND departure_date_distance IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT *, lag(price) OVER w AS previous_price, lead(price) OVER w AS next_price
    FROM prices
    WINDOW w AS (PARTITION BY departure_code, arrival_code, airline, departure_date_distance ORDER BY timestamp_received)
)
SELECT departure_code, arrival_code, airline, departure_date_distance, timestamp_received, price, previous_price
FROM ordered WHERE next_price IS NULL"""

_REPLAYED = f"""
SELECT *, epoch_us(max(timestamp_received) OVER (ORDER BY received ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - {_US} AS watermark
FROM ({_LOGGED_OFFERS}) m"""

REPAIR_LIVE_ROUTE_COUNTS_SQL = f"""
SELECT {_bounds()}, departure_code, arrival_code,
       count(departure_code) FILTER (watermark IS NULL OR w_end > watermark) AS live_count, count(departure_code) AS "count"
FROM (
    SELECT d.*, w_start, w_start + {30 * _US} AS w_end FROM (
        SELECT *, (epoch_us(timestamp_received) // {5 * _US} - k) * {5 * _US} AS w_start FROM ({_REPLAYED}) x, range(0, 6) r(k)
    ) d
) w
GROUP BY w_start, w_end, departure_code, arrival_code
HAVING count(*) FILTER (w_end <= watermark) > 0"""
