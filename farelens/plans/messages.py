"""Decoding of the fare message log, shared by every stream job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.messages import (
    fare_document,
    fare_field_values,
    is_fare_document,
    parse_message,
    parsed_fare_fields,
    typed_fare_fields,
)


def decode_fare_messages(messages: DataFrame, with_receipt_time: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed offers from messages; the message timestamp becomes ``timestamp_received``.

    Works on batch and streaming frames alike.  ``keep`` names message columns
    to return in front.  A value that is not one JSON object gives nine NULL
    fields and the row is kept.  The value is parsed in its own projection, and
    each field's JSON type is found in the next, which Catalyst keeps separate
    because these are costly, so each message is parsed and each field typed
    once.
    """
    carried = [*keep, "timestamp_received"]
    parsed = messages.select(*keep, F.col("timestamp").alias("timestamp_received"), parse_message("value").alias("__parsed"))
    documents = parsed.select(*carried, fare_document("__parsed").alias("__doc"))
    fields = documents.select(*carried, *fare_field_values("__doc"))
    typed = fields.select(*carried, *typed_fare_fields())
    final = typed.select(*carried, *parsed_fare_fields())
    return final if with_receipt_time else final.drop("timestamp_received")


def quarantine_malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is NULL or not one JSON object, copied unchanged."""
    bad = messages.withColumn("__parsed", parse_message("value")).where(~is_fare_document("__parsed"))
    return bad.select("topic", "partition", "offset", "key", "value", "timestamp")
