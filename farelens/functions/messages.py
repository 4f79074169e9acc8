"""Fare offers to and from JSON message values.

Decoding parses the value once into Spark's VARIANT form and then checks each
field's JSON type, so a quoted number where a number is due, a number where
text is due, or a fraction where an integer is due gives NULL for that field
alone, while a value that is not one JSON object gives NULL for all nine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.text import ISO_DATE_PATTERN

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_WALL_CLOCK_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
# Text layout of dates and timestamps inside a message value.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _string_field(value: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def _integer_field(value: Column, kind: Column) -> Column:
    return F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(value, "$", "int"))


def _number_field(value: Column, kind: Column, type_name: str) -> Column:
    is_number = kind.isin(_INTEGER_TYPES + ["FLOAT", "DOUBLE"]) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", type_name))


def parse_message_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def parse_message_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, read as UTC, to a timestamp; anything else NULL."""
    with_offset = F.concat(text, F.lit("+00:00"))
    return F.when(
        text.rlike(_WALL_CLOCK_PATTERN),
        F.try_to_timestamp(with_offset, F.lit(TIMESTAMP_FORMAT + "XXX")),
    )


def _date_field(value: Column, kind: Column) -> Column:
    return parse_message_date(_string_field(value, kind))


def _utc_timestamp_field(value: Column, kind: Column) -> Column:
    return parse_message_timestamp(_string_field(value, kind))


# How each payload field is typed from its JSON value.
_FIELD_READERS = {
    "departure_code": _string_field,
    "arrival_code": _string_field,
    "scrape_date": _date_field,
    "departure_date_distance": _integer_field,
    "airline": _string_field,
    "stops": _integer_field,
    "price": lambda v, k: _number_field(v, k, "decimal(12,2)"),
    "departure": _utc_timestamp_field,
    "arrival": _utc_timestamp_field,
}


def _utf8_text(value: Column | str) -> Column:
    """Message bytes as text; NULL unless they are valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# Each payload field read as a VARIANT, keeping its JSON type for the checks below.
_PAYLOAD_AS_VARIANTS = ", ".join(
    f"{name}: variant"
    for name in [
        "departure_code",
        "arrival_code",
        "scrape_date",
        "departure_date_distance",
        "airline",
        "stops",
        "price",
        "departure",
        "arrival",
    ]
)


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_message(value: Column | str) -> Column:
    """Parse a message value once, for :func:`is_fare_document` and :func:`fare_document`.

    The value is read as the first item of an array that ends in a mark of our
    own.  Text that goes on after its object, or is no strict JSON, leaves
    anything but the object and the mark.
    """
    marked = F.concat(F.lit("["), _utf8_text(value), F.lit(',{"__end":1}]'))
    return F.from_json(marked, f"array<struct<{_PAYLOAD_AS_VARIANTS}, __end: int>>", _STRICT_JSON)


def is_fare_document(parsed: Column | str) -> Column:
    """Whether a message value parsed by :func:`parse_message` is exactly one JSON object; never NULL."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))["__end"] == 1)
    return F.coalesce(whole, F.lit(False))


def fare_document(parsed: Column | str) -> Column:
    """The nine fields of a parsed message value as VARIANTs; NULL unless it is one JSON object."""
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.when(is_fare_document(parsed), F.get(parsed, F.lit(0)))


def fare_field_values(doc: Column | str) -> list[Column]:
    """Each field of a parsed document with its JSON type: ``__v_<name>`` and ``__t_<name>``."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    out = []
    for name in _FIELD_READERS:
        out.append(doc[name].alias(f"__v_{name}"))
        out.append(_json_type(doc[name]).alias(f"__t_{name}"))
    return out


# Fields carried as JSON text and parsed into dates or timestamps afterwards.
_TEXT_PARSERS = {
    "scrape_date": parse_message_date,
    "departure": parse_message_timestamp,
    "arrival": parse_message_timestamp,
}


def typed_fare_fields() -> list[Column]:
    """The nine fields from :func:`fare_field_values`, dates and times still as text."""
    return [
        (_string_field if name in _TEXT_PARSERS else read)(
            F.col(f"__v_{name}"), F.col(f"__t_{name}")
        ).alias(name)
        for name, read in _FIELD_READERS.items()
    ]


def parsed_fare_fields() -> list[Column]:
    """The nine fields with date and time text parsed, from :func:`typed_fare_fields`."""
    return [
        _TEXT_PARSERS[name](F.col(name)).alias(name) if name in _TEXT_PARSERS else F.col(name)
        for name in _FIELD_READERS
    ]


def decode_fare_value(value: Column | str) -> Column:
    """Decode a message value into a struct of the nine fare fields (single-column form)."""
    doc = fare_document(parse_message(value))
    return F.struct(
        *[read(doc[name], _json_type(doc[name])).alias(name) for name, read in _FIELD_READERS.items()]
    )


def encode_fare_value(*fields: Column | str) -> Column:
    """Nine fare fields to a UTF-8 JSON object, as binary.

    Dates are written ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` in UTC
    and the price as a JSON number, so :func:`decode_fare_value` reads them back
    exactly.  NULL fields are left out of the object and decode as NULL.
    """
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    text = F.to_json(
        F.struct(*cols),
        {"dateFormat": DATE_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC"},
    )
    return text.cast("binary")
