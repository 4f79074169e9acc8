"""Reference SQL for decoding the fare message log, written for DuckDB over ``fare_messages``.

A field counts only with its own JSON type: text for codes, airline and
times, integers for stops and lead time, any number for the price.
"""

from __future__ import annotations

_DOC = (
    "CASE WHEN value IS NOT NULL AND json_valid(TRY(decode(value))) "
    "AND json_type(TRY(decode(value))) = 'OBJECT' THEN TRY(decode(value)) END"
)


def _text(f: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{f}') = 'VARCHAR' THEN doc ->> '$.{f}' END"


def _integer(f: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(doc ->> '$.{f}' AS INTEGER) END"
    )


def _number(f: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN COALESCE(TRY_CAST(doc ->> '$.{f}' AS DECIMAL(12,2)), "
        f"TRY_CAST(TRY_CAST(doc ->> '$.{f}' AS DOUBLE) AS DECIMAL(12,2))) END"
    )


def _date(f: str) -> str:
    t = _text(f)
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({t}, '%Y-%m-%d')::DATE END"


def _timestamp(f: str) -> str:
    t = _text(f)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"
    )


DECODED_FIELDS_SQL = f"""
  {_text('departure_code')} AS departure_code,
  {_text('arrival_code')} AS arrival_code,
  {_date('scrape_date')} AS scrape_date,
  {_integer('departure_date_distance')} AS departure_date_distance,
  {_text('airline')} AS airline,
  {_integer('stops')} AS stops,
  {_number('price')} AS price,
  {_timestamp('departure')} AS departure,
  {_timestamp('arrival')} AS arrival"""

DECODE_FARE_MESSAGES_SQL = f"""
SELECT timezone('UTC', "timestamp") AS timestamp_received,{DECODED_FIELDS_SQL}
FROM (SELECT *, {_DOC} AS doc FROM fare_messages) m"""

DECODED_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS timestamp_received,{DECODED_FIELDS_SQL}
FROM (SELECT *, {_DOC} AS doc FROM fare_messages) m"""

ARCHIVE_FARES_SQL = f"""
SELECT{DECODED_FIELDS_SQL}
FROM (SELECT *, {_DOC} AS doc FROM fare_messages) m"""

QUARANTINE_MALFORMED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "key", value, timezone('UTC', "timestamp") AS "timestamp"
FROM fare_messages WHERE ({_DOC}) IS NULL"""
