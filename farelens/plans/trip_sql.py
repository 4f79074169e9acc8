"""Reference SQL for the trip analyses, written for DuckDB over the raw tables."""

from __future__ import annotations

from farelens.plans.report_sql import normalized_itineraries_sql

_IT = f"WITH it AS ({normalized_itineraries_sql()})"

SELF_TRANSFER_FARES_SQL = f"""
{_IT}, tickets AS (
    SELECT DISTINCT searchDate, flightDate, startingAirport AS a, destinationAirport AS b, totalFare AS fare,
           segmentsDepartureTimeRaw[1] AS leaves, segmentsArrivalTimeRaw[-1] AS arrives
    FROM it
    WHERE searchDate IS NOT NULL AND flightDate IS NOT NULL AND startingAirport IS NOT NULL
      AND destinationAirport IS NOT NULL AND totalFare IS NOT NULL
      AND segmentsDepartureTimeRaw[1] IS NOT NULL AND segmentsArrivalTimeRaw[-1] IS NOT NULL
), trips AS (
    SELECT x.searchDate, x.flightDate, x.a, y.b, x.b AS via, x.fare + y.fare AS fare
    FROM tickets x JOIN tickets y ON x.searchDate = y.searchDate AND x.b = y.a
     AND y.leaves BETWEEN x.arrives + INTERVAL 2 HOUR AND x.arrives + INTERVAL 24 HOUR
    WHERE x.a <> x.b AND y.a <> y.b AND x.a <> y.b
), best AS (
    SELECT *, row_number() OVER (PARTITION BY searchDate, flightDate, a, b ORDER BY fare, via) AS place FROM trips
), single AS (
    SELECT searchDate, flightDate, startingAirport, destinationAirport, min(totalFare) AS fare FROM it GROUP BY ALL
)
SELECT best.searchDate, best.flightDate, a AS startingAirport, b AS destinationAirport, via AS viaAirport,
       best.fare AS transferFare, single.fare AS ticketFare, single.fare - best.fare AS saving
FROM best LEFT JOIN single ON best.searchDate = single.searchDate AND best.flightDate = single.flightDate
 AND a = startingAirport AND b = destinationAirport
WHERE place = 1
"""

BUY_OR_WAIT_SQL = f"""
{_IT}, offers AS (
    SELECT legId, startingAirport, destinationAirport, flightDate, searchDate, min(totalFare) AS fare
    FROM it
    WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND searchDate <= flightDate AND totalFare IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT x.startingAirport, x.destinationAirport, x.flightDate - x.searchDate AS days_ahead, x.searchDate, x.legId,
           x.fare, min(y.fare) AS later
    FROM offers x JOIN offers y ON x.legId = y.legId AND x.startingAirport = y.startingAirport
     AND x.destinationAirport = y.destinationAirport AND x.flightDate = y.flightDate AND y.searchDate > x.searchDate
    GROUP BY ALL
), counted AS (
    SELECT startingAirport, destinationAirport, days_ahead::INTEGER AS days_ahead, count(*) AS offers,
           count(*) FILTER (later < fare) AS cheaper_later, sum(CAST((fare - later) * 100 AS HUGEINT)) AS cents
    FROM compared GROUP BY ALL
)
SELECT startingAirport, destinationAirport, days_ahead, offers, cheaper_later,
       sign(cents) * ((2 * abs(cents) + offers) // (2 * offers)) / 100 AS mean_saving
FROM counted
"""

ROUND_TRIP_FARES_SQL = f"""
{_IT}, offers AS (
    SELECT DISTINCT searchDate, startingAirport AS a, destinationAirport AS b, flightDate, totalFare AS fare FROM it
    WHERE searchDate IS NOT NULL AND flightDate IS NOT NULL AND totalFare IS NOT NULL AND startingAirport <> destinationAirport
), trips AS (
    SELECT x.*, y.flightDate AS returnDate, y.fare AS returnFare,
           row_number() OVER (PARTITION BY x.searchDate, x.a, x.b, x.flightDate ORDER BY x.fare + y.fare, y.flightDate) AS place
    FROM offers x JOIN offers y ON x.searchDate = y.searchDate AND x.a = y.b AND x.b = y.a
     AND y.flightDate - x.flightDate BETWEEN 2 AND 14
)
SELECT searchDate, a AS startingAirport, b AS destinationAirport, flightDate, returnDate, fare AS outwardFare,
       returnFare, fare + returnFare AS roundTripFare
FROM trips WHERE place = 1
"""

MISSED_CONNECTIONS_SQL = f"""
{_IT}, observed AS (SELECT *, row_number() OVER () AS observation FROM it), segments AS (
    SELECT observation, legId, i, segmentsDepartureAirportCode[i] AS a, segmentsArrivalAirportCode[i] AS b,
           segmentsDepartureTimeRaw[i] AS leaves, segmentsArrivalTimeRaw[i] AS arrives
    FROM (SELECT *, unnest(generate_series(1, 40)) AS i FROM observed) o
), connections AS (
    SELECT DISTINCT x.legId, y.a, y.b, x.arrives, y.leaves
    FROM segments x JOIN segments y ON x.observation = y.observation AND y.i = x.i + 1 AND x.b = y.a
    WHERE x.arrives IS NOT NULL AND y.leaves IS NOT NULL AND y.b IS NOT NULL
), flights AS (SELECT DISTINCT a, b, leaves FROM segments)
SELECT *, (epoch_us(next_departure) - epoch_us(departure_time)) // 60000000 AS extra_wait_minutes
FROM (
    SELECT legId, c.a AS airport, c.b AS next_airport, arrives AS arrival_time, c.leaves AS departure_time,
           min(f.leaves) AS next_departure
    FROM connections c LEFT JOIN flights f ON c.a = f.a AND c.b = f.b AND f.leaves > c.leaves
    GROUP BY ALL
) found
"""
