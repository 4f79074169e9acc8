"""Readers and writers: tables, headed CSV and JSON files, result stores and topics."""

from farelens.sources.sinks import (
    publish_messages,
    publish_result,
    write_csv_table,
    write_exact_csv,
    write_json_table,
    write_table,
)
from farelens.sources.streams import read_csv_stream, read_message_stream, read_table_as_stream
from farelens.sources.tables import (
    read_airport_coords,
    read_exact_csv,
    read_fare_messages,
    read_itinerary_rows,
    read_json_table,
    read_scraped_fares,
    read_text_csv,
    read_typed_csv,
    table_path,
)

__all__ = [
    "publish_messages",
    "publish_result",
    "read_airport_coords",
    "read_csv_stream",
    "read_exact_csv",
    "read_fare_messages",
    "read_itinerary_rows",
    "read_json_table",
    "read_message_stream",
    "read_scraped_fares",
    "read_table_as_stream",
    "read_text_csv",
    "read_typed_csv",
    "table_path",
    "write_csv_table",
    "write_exact_csv",
    "write_json_table",
    "write_table",
]
