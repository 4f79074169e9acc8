"""Reference SQL for the itinerary reports, written for DuckDB.

Each constant states in plain SQL what one report returns, over the raw
tables registered as views under their own names (``itinerary_rows``,
``airport_coords``).  The typing of the raw text is written independently of
the Spark parsers, and means are computed in integer cents and rounded half
away from zero, so the SQL checks both the parsers and the exact rounding.
"""

from __future__ import annotations

_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_DUR = r"'^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?$'"
_STRICT_DUR = r"'^PT([0-9]+)H([0-9]+)M$'"
_OFFSET_TS = (
    r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}([+-][0-9]{2}:[0-9]{2}|Z)$'"
)


def _date(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DATE}) THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _int(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({c}, {_INT}) THEN TRY_CAST({c} AS {t}) END"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST({c} AS DECIMAL(12,2)) END"


def _flag(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _utc(x: str) -> str:
    local = f"try_strptime(substr({x}, 1, 23), '%Y-%m-%dT%H:%M:%S.%g')"
    offset = (
        f"CASE WHEN {x} LIKE '%Z' THEN 0 ELSE (CASE WHEN substr({x}, 24, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (TRY_CAST(substr({x}, 25, 2) AS INTEGER) * 60 + TRY_CAST(substr({x}, 28, 2) AS INTEGER)) END"
    )
    return f"CASE WHEN regexp_matches({x}, {_OFFSET_TS}) THEN {local} - ({offset}) * INTERVAL 1 MINUTE END"


def _local(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, {_OFFSET_TS}) "
        f"THEN try_strptime(substr({x}, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END"
    )


def _duration(c: str, strict: bool) -> str:
    if strict:
        h = f"TRY_CAST(regexp_extract({c}, {_STRICT_DUR}, 1) AS BIGINT)"
        m = f"TRY_CAST(regexp_extract({c}, {_STRICT_DUR}, 2) AS BIGINT)"
        return f"CASE WHEN regexp_matches({c}, {_STRICT_DUR}) THEN TRY_CAST(60 * {h} + {m} AS INTEGER) END"
    parts = [
        f"COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, {_DUR}, {i}), '') AS BIGINT), 0)"
        for i in (1, 2, 3)
    ]
    total = f"1440 * {parts[0]} + 60 * {parts[1]} + {parts[2]}"
    return (
        f"CASE WHEN regexp_matches({c}, {_DUR}) AND regexp_matches({c}, '[0-9]') "
        f"THEN TRY_CAST({total} AS INTEGER) END"
    )


def _int_list(c: str, t: str) -> str:
    return f"list_transform(string_split({c}, '||'), lambda x: {_int('x', t)})"


def _ts_list(c: str) -> str:
    return f"list_transform(string_split({c}, '||'), lambda x: {_utc('x')})"


def normalized_itineraries_sql(strict: bool = False) -> str:
    """SELECT that types ``itinerary_rows`` exactly as ``normalize_itineraries`` does."""
    first = "string_split(segmentsDepartureTimeRaw, '||')[1]"
    return f"""
SELECT
  legId,
  {_date('searchDate')} AS searchDate,
  {_date('flightDate')} AS flightDate,
  startingAirport,
  destinationAirport,
  fareBasisCode,
  {_duration('travelDuration', strict)} AS travelDurationMinutes,
  {_int('elapsedDays')} AS elapsedDays,
  {_flag('isBasicEconomy')} AS isBasicEconomy,
  {_flag('isRefundable')} AS isRefundable,
  {_flag('isNonStop')} AS isNonStop,
  {_money('baseFare')} AS baseFare,
  {_money('totalFare')} AS totalFare,
  {_int('seatsRemaining')} AS seatsRemaining,
  {_int('totalTravelDistance')} AS totalTravelDistance,
  {_int_list('segmentsDepartureTimeEpochSeconds', 'BIGINT')} AS segmentsDepartureTimeEpochSeconds,
  {_ts_list('segmentsDepartureTimeRaw')} AS segmentsDepartureTimeRaw,
  {_int_list('segmentsArrivalTimeEpochSeconds', 'BIGINT')} AS segmentsArrivalTimeEpochSeconds,
  {_ts_list('segmentsArrivalTimeRaw')} AS segmentsArrivalTimeRaw,
  string_split(segmentsArrivalAirportCode, '||') AS segmentsArrivalAirportCode,
  string_split(segmentsDepartureAirportCode, '||') AS segmentsDepartureAirportCode,
  string_split(segmentsAirlineName, '||') AS segmentsAirlineName,
  string_split(segmentsAirlineCode, '||') AS segmentsAirlineCode,
  string_split(segmentsEquipmentDescription, '||') AS segmentsEquipmentDescription,
  {_int_list('segmentsDurationInSeconds', 'INTEGER')} AS segmentsDurationInSeconds,
  {_int_list('segmentsDistance', 'INTEGER')} AS segmentsDistance,
  string_split(segmentsCabinCode, '||') AS segmentsCabinCode,
  {_local(first)} AS departureLocal
FROM itinerary_rows"""


def _with_it(body: str) -> str:
    return f"WITH it AS ({normalized_itineraries_sql()})\n{body}"


def _half_up(numerator: str, denominator: str, scale: int, unit: int = 1) -> str:
    """round(numerator / denominator, scale) / unit, half away from zero, in exact integers, as DOUBLE."""
    f = 10**scale
    num = f"(({numerator})::HUGEINT * {f})"
    den = f"(({denominator})::HUGEINT)"
    q = (
        f"CASE WHEN {num} >= 0 THEN (2 * {num} + {den}) // (2 * {den}) "
        f"ELSE -((-2 * {num} + {den}) // (2 * {den})) END"
    )
    return f"CASE WHEN {den} > 0 THEN ({q})::DOUBLE / {f * unit} END"


def _mean_money(expr: str) -> str:
    """Exact half-up mean of a DECIMAL(12,2) expression, to 2 places."""
    return _half_up(f"sum(CAST(({expr}) * 100 AS BIGINT))", f"count({expr})", 0, 100)


def _mean_int(expr: str) -> str:
    return _half_up(f"sum({expr})", f"count({expr})", 2)


NORMALIZE_ITINERARIES_SQL = normalized_itineraries_sql()
NORMALIZE_ITINERARIES_STRICT_SQL = normalized_itineraries_sql(strict=True)

AIRPORT_COORDINATES_SQL = f"""
SELECT code,
  CASE WHEN regexp_matches(lat, {_DEC}) THEN TRY_CAST(lat AS DOUBLE) END AS lat,
  CASE WHEN regexp_matches(long, {_DEC}) THEN TRY_CAST(long AS DOUBLE) END AS long
FROM airport_coords"""

MAX_FARE_BY_ORIGIN_SQL = _with_it(f"""
SELECT m.startingAirport, m.totalFare,
  CASE WHEN regexp_matches(c.lat, {_DEC}) THEN TRY_CAST(c.lat AS DOUBLE) END AS lat,
  CASE WHEN regexp_matches(c.long, {_DEC}) THEN TRY_CAST(c.long AS DOUBLE) END AS long
FROM (SELECT startingAirport, max(totalFare) AS totalFare FROM it GROUP BY startingAirport) m
LEFT JOIN airport_coords c ON m.startingAirport = c.code
WHERE m.totalFare IS NOT NULL""")

MEAN_SEATS_TO_DESTINATION_SQL = _with_it(f"""
SELECT startingAirport, {_mean_int('seatsRemaining')} AS avgSeatsRemaining
FROM it WHERE flightDate = DATE '2022-04-17' AND destinationAirport = 'BOS'
GROUP BY startingAirport""")

MEAN_SEATS_BY_DESTINATION_AND_DATE_SQL = _with_it(f"""
SELECT flightDate, destinationAirport, startingAirport,
  {_mean_int('seatsRemaining')} AS avgSeatsRemaining
FROM it GROUP BY flightDate, destinationAirport, startingAirport""")

TOP_RANKED_FARES_SQL = _with_it("""
SELECT * FROM (
  SELECT startingAirport, destinationAirport, totalFare,
    CAST(rank() OVER (ORDER BY totalFare DESC NULLS LAST) AS INTEGER) AS "rank"
  FROM (SELECT DISTINCT startingAirport, destinationAirport, totalFare FROM it) t
) r WHERE "rank" <= 10""")

TOP_FRACTION_FARES_SQL = _with_it("""
SELECT * FROM (
  SELECT startingAirport, destinationAirport, totalFare,
    cume_dist() OVER (ORDER BY totalFare DESC NULLS LAST) AS cume_dist
  FROM it
) c WHERE cume_dist <= 0.1""")

MEAN_TAX_FROM_ORIGIN_SQL = _with_it(f"""
SELECT startingAirport, {_mean_money('totalFare - baseFare')} AS avgTax
FROM it WHERE startingAirport = 'LAX' GROUP BY startingAirport""")

MEAN_TAX_BY_ORIGIN_SQL = _with_it(f"""
SELECT startingAirport, {_mean_money('totalFare - baseFare')} AS avgTax
FROM it GROUP BY startingAirport""")

ARRIVAL_AIRPORT_COUNTS_SQL = _with_it("""
SELECT arrivalAirport, count(*) AS "count"
FROM (SELECT unnest(segmentsArrivalAirportCode) AS arrivalAirport FROM it) a
GROUP BY arrivalAirport""")

BUSIEST_ARRIVAL_AIRPORT_SQL = ARRIVAL_AIRPORT_COUNTS_SQL + '\nORDER BY "count" DESC, arrivalAirport ASC LIMIT 1'


def _night(hour_expr: str, low: int, high: int) -> str:
    return _with_it(f"""
SELECT startingAirport, count(*) AS "count"
FROM it WHERE {hour_expr} BETWEEN {low} AND {high}
GROUP BY startingAirport""")


NIGHT_DEPARTURES_SQL = _night("CAST(hour(segmentsDepartureTimeRaw[1]) AS INTEGER)", 0, 4)
NIGHT_DEPARTURES_BEFORE_FOUR_SQL = _night("CAST(hour(segmentsDepartureTimeRaw[1]) AS INTEGER)", 0, 3)
NIGHT_DEPARTURES_LOCAL_SQL = _night("CAST(hour(departureLocal) AS INTEGER)", 0, 4)

DEPARTURES_BY_HOUR_SQL = _with_it("""
SELECT startingAirport, CAST(hour(segmentsDepartureTimeRaw[1]) AS INTEGER) AS utc_hour,
  CAST(hour(departureLocal) AS INTEGER) AS local_hour, count(*) AS "count"
FROM it GROUP BY ALL""")


def _shortest(op: str) -> str:
    return _with_it(f"""
SELECT DISTINCT list_sort([startingAirport, destinationAirport], 'ASC', 'NULLS LAST') AS flight
FROM it WHERE travelDurationMinutes {op} (SELECT min(travelDurationMinutes) FROM it) + 5""")


SHORTEST_ROUTES_SQL = _shortest("<")
SHORTEST_ROUTES_INCLUSIVE_SQL = _shortest("<=")

UNDIRECTED_ROUTE_COUNTS_SQL = _with_it("""
SELECT list_sort([startingAirport, destinationAirport], 'ASC', 'NULLS LAST') AS flight,
  count(*) AS observations, min(travelDurationMinutes) AS minTravelDurationMinutes
FROM it GROUP BY 1""")


def _fare_changes(keep: str) -> str:
    return _with_it(f"""
SELECT * FROM (
  SELECT legId, searchDate, totalFare, startingAirport, destinationAirport, flightDate,
    segmentsDepartureTimeRaw[1] AS flightDateRaw,
    CAST(totalFare - lag(totalFare) OVER (
      PARTITION BY legId
      ORDER BY searchDate NULLS FIRST, totalFare NULLS FIRST, startingAirport NULLS FIRST,
        destinationAirport NULLS FIRST, flightDate NULLS FIRST,
        segmentsDepartureTimeRaw[1] NULLS FIRST) AS DECIMAL(12,2)) AS priceDiff
  FROM it
) d WHERE {keep}""")


FARE_INCREASES_SQL = _fare_changes("priceDiff > 0")
FARE_CHANGES_ALL_SQL = _fare_changes("priceDiff IS NOT NULL")


def _moving(frame: str) -> str:
    cents = "CAST(totalFare * 100 AS BIGINT)"
    w = f"OVER (PARTITION BY legId ORDER BY searchDate NULLS FIRST, totalFare NULLS FIRST ROWS {frame})"
    s, n = f"sum({cents}) {w}", f"count(totalFare) {w}"
    avg_cents = (
        f"CASE WHEN {n} > 0 THEN CASE WHEN {s} >= 0 THEN (2 * {s} + {n}) // (2 * {n}) "
        f"ELSE -((-2 * {s} + {n}) // (2 * {n})) END END"
    )
    return f"""
SELECT legId, searchDate, totalFare, {cents} AS fare_cents, {avg_cents} AS avg_cents FROM it"""


def _overpayment_rows(frame: str) -> str:
    return _with_it(f"""
SELECT legId, searchDate, totalFare,
  CAST(avg_cents / 100 AS DECIMAL(12,2)) AS movingAvg,
  CAST((fare_cents - avg_cents) / 100 AS DECIMAL(12,2)) AS overpayment
FROM ({_moving(frame)}) m""")


def _overpayment_summary(frame: str) -> str:
    return _with_it(f"""
SELECT {_half_up('sum(fare_cents - avg_cents)', 'count(*)', 0, 100)} AS avgOverpayed,
  CAST(sum(fare_cents - avg_cents) AS DOUBLE) / 100 AS sumOverpayed
FROM ({_moving(frame)}) m WHERE fare_cents - avg_cents > 0""")


OVERPAYMENT_ROWS_SQL = _overpayment_rows("BETWEEN 3 PRECEDING AND CURRENT ROW")
OVERPAYMENT_SUMMARY_SQL = _overpayment_summary("BETWEEN 3 PRECEDING AND CURRENT ROW")
OVERPAYMENT_VS_PRIOR_SEARCHES_SQL = _overpayment_summary("BETWEEN 3 PRECEDING AND 1 PRECEDING")

BASIC_ECONOMY_SHARE_SQL = _with_it(f"""
SELECT startingAirport, isBasicEconomy,
  {_half_up('count(isBasicEconomy)', 'sum(count(*)) OVER (PARTITION BY startingAirport)', 4)} AS ratio
FROM it GROUP BY startingAirport, isBasicEconomy""")

DEAREST_OBSERVATIONS_BY_ORIGIN_SQL = _with_it("""
SELECT legId, searchDate, startingAirport, destinationAirport, flightDate, totalFare FROM (
  SELECT *, max(totalFare) OVER (PARTITION BY startingAirport) AS m FROM it
) x WHERE totalFare = m""")

MEAN_FARE_BY_ROUTE_SQL = _with_it(f"""
SELECT startingAirport, destinationAirport, count(*) AS observations,
  min(totalFare) AS minTotalFare, {_mean_money('totalFare')} AS avgTotalFare,
  max(totalFare) AS maxTotalFare
FROM it GROUP BY startingAirport, destinationAirport""")

FARE_SUMMARY_SQL = _with_it(f"""
SELECT count(*) AS observations, min(totalFare) AS minTotalFare,
  {_mean_money('totalFare')} AS avgTotalFare, CAST(sum(totalFare) AS DECIMAL(22,2)) AS sumTotalFare
FROM it""")

AIRLINE_SEGMENT_COUNTS_SQL = _with_it("""
SELECT airlineCode, count(*) AS segments, count(DISTINCT legId) AS legs
FROM (SELECT legId, unnest(segmentsAirlineCode) AS airlineCode FROM it) s
GROUP BY airlineCode""")

ITINERARY_SEGMENTS_SQL = _with_it("""
SELECT legId, searchDate, CAST(i - 1 AS INTEGER) AS segment_index,
  segmentsDepartureTimeEpochSeconds[i] AS departure_epoch,
  segmentsArrivalTimeEpochSeconds[i] AS arrival_epoch,
  segmentsDepartureTimeRaw[i] AS departure_time,
  segmentsArrivalTimeRaw[i] AS arrival_time,
  segmentsDepartureAirportCode[i] AS departure_airport,
  segmentsArrivalAirportCode[i] AS arrival_airport,
  segmentsAirlineName[i] AS airline_name,
  segmentsAirlineCode[i] AS airline_code,
  segmentsEquipmentDescription[i] AS equipment,
  segmentsCabinCode[i] AS cabin_code,
  segmentsDurationInSeconds[i] AS duration_seconds,
  segmentsDistance[i] AS distance
FROM (
  SELECT *, unnest(generate_series(1, greatest(
    coalesce(len(segmentsDepartureTimeEpochSeconds), 0), coalesce(len(segmentsArrivalTimeEpochSeconds), 0),
    coalesce(len(segmentsDepartureTimeRaw), 0), coalesce(len(segmentsArrivalTimeRaw), 0),
    coalesce(len(segmentsDepartureAirportCode), 0), coalesce(len(segmentsArrivalAirportCode), 0),
    coalesce(len(segmentsAirlineName), 0), coalesce(len(segmentsAirlineCode), 0),
    coalesce(len(segmentsEquipmentDescription), 0), coalesce(len(segmentsCabinCode), 0),
    coalesce(len(segmentsDurationInSeconds), 0), coalesce(len(segmentsDistance), 0)))) AS i
  FROM it
) s""")


def _cell_rejects() -> str:
    from farelens.schemas import ITINERARY_COLUMNS

    typed = {
        "searchDate": _date("searchDate"),
        "flightDate": _date("flightDate"),
        "travelDuration": _duration("travelDuration", False),
        "elapsedDays": _int("elapsedDays"),
        "isBasicEconomy": _flag("isBasicEconomy"),
        "isRefundable": _flag("isRefundable"),
        "isNonStop": _flag("isNonStop"),
        "baseFare": _money("baseFare"),
        "totalFare": _money("totalFare"),
        "seatsRemaining": _int("seatsRemaining"),
        "totalTravelDistance": _int("totalTravelDistance"),
    }
    lists = {
        "segmentsDepartureTimeEpochSeconds": _int_list("segmentsDepartureTimeEpochSeconds", "BIGINT"),
        "segmentsArrivalTimeEpochSeconds": _int_list("segmentsArrivalTimeEpochSeconds", "BIGINT"),
        "segmentsDepartureTimeRaw": _ts_list("segmentsDepartureTimeRaw"),
        "segmentsArrivalTimeRaw": _ts_list("segmentsArrivalTimeRaw"),
        "segmentsDurationInSeconds": _int_list("segmentsDurationInSeconds", "INTEGER"),
        "segmentsDistance": _int_list("segmentsDistance", "INTEGER"),
    }
    parts = []
    for name in ITINERARY_COLUMNS:
        if name in typed:
            invalid = f"count(*) FILTER (WHERE {name} IS NOT NULL AND ({typed[name]}) IS NULL)"
        elif name in lists:
            invalid = (
                f"count(*) FILTER (WHERE {name} IS NOT NULL AND "
                f"list_count({lists[name]}) < len(string_split({name}, '||')))"
            )
        else:
            invalid = "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS null_cells, "
            f"CAST({invalid} AS BIGINT) AS invalid_cells FROM itinerary_rows"
        )
    return "\nUNION ALL\n".join(parts)


ITINERARY_CELL_REJECTS_SQL = _cell_rejects()


def _batch_report_counts() -> str:
    reports = [
        ("max_fare_by_origin", MAX_FARE_BY_ORIGIN_SQL),
        ("mean_seats_to_destination", MEAN_SEATS_TO_DESTINATION_SQL),
        ("top_ranked_fares", TOP_RANKED_FARES_SQL),
        ("top_fraction_fares", TOP_FRACTION_FARES_SQL),
        ("mean_tax_from_origin", MEAN_TAX_FROM_ORIGIN_SQL),
        ("busiest_arrival_airport", BUSIEST_ARRIVAL_AIRPORT_SQL),
        ("night_departures", NIGHT_DEPARTURES_SQL),
        ("shortest_routes", SHORTEST_ROUTES_SQL),
        ("fare_increases", FARE_INCREASES_SQL),
        ("overpayment_summary", OVERPAYMENT_SUMMARY_SQL),
        ("basic_economy_share", BASIC_ECONOMY_SHARE_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql}) r{i}"
        for i, (name, sql) in enumerate(reports)
    )


# Rows each of the eleven published reports holds.
RUN_BATCH_REPORTS_SQL = _batch_report_counts()


ROUTE_FARE_TREND_SQL = _with_it(f"""
SELECT startingAirport, destinationAirport, searchDate, count(*) AS observations,
  min(totalFare) AS minTotalFare, {_mean_money('totalFare')} AS avgTotalFare,
  max(totalFare) AS maxTotalFare
FROM it GROUP BY startingAirport, destinationAirport, searchDate""")

FARE_CHANGE_SUMMARY_SQL = f"""
SELECT startingAirport,
  count(*) FILTER (WHERE priceDiff > 0) AS rises,
  count(*) FILTER (WHERE priceDiff < 0) AS falls,
  count(*) FILTER (WHERE priceDiff = 0) AS unchanged,
  {_mean_money('priceDiff')} AS avgChange
FROM ({FARE_CHANGES_ALL_SQL}) c
GROUP BY startingAirport"""
