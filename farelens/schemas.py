"""Declared schemas of the raw inputs and typed outputs.

Raw inputs are read with these schemas rather than inferred, so a scan never
runs an extra inference job and columns bind in the feed's header order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The itinerary feed's 27 columns, in header order.
ITINERARY_COLUMNS = [
    "legId",
    "searchDate",
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "fareBasisCode",
    "travelDuration",
    "elapsedDays",
    "isBasicEconomy",
    "isRefundable",
    "isNonStop",
    "baseFare",
    "totalFare",
    "seatsRemaining",
    "totalTravelDistance",
    "segmentsDepartureTimeEpochSeconds",
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeEpochSeconds",
    "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode",
    "segmentsDepartureAirportCode",
    "segmentsAirlineName",
    "segmentsAirlineCode",
    "segmentsEquipmentDescription",
    "segmentsDurationInSeconds",
    "segmentsDistance",
    "segmentsCabinCode",
]

RAW_ITINERARY_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ITINERARY_COLUMNS]
)

# Segment lists by the element type they are typed to.
EPOCH_LIST_COLUMNS = ["segmentsDepartureTimeEpochSeconds", "segmentsArrivalTimeEpochSeconds"]
INT_LIST_COLUMNS = ["segmentsDurationInSeconds", "segmentsDistance"]
TIMESTAMP_LIST_COLUMNS = ["segmentsDepartureTimeRaw", "segmentsArrivalTimeRaw"]
STRING_LIST_COLUMNS = [
    "segmentsArrivalAirportCode",
    "segmentsDepartureAirportCode",
    "segmentsAirlineName",
    "segmentsAirlineCode",
    "segmentsEquipmentDescription",
    "segmentsCabinCode",
]

MONEY = T.DecimalType(12, 2)

# Scraped German fares, bound by header name, all text.
SCRAPED_FARE_COLUMNS = [
    "departure_city",
    "arrival_city",
    "scrape_date",
    "departure_date",
    "departure_date_distance",
    "departure_time",
    "arrival_time",
    "airline",
    "stops",
    "price_eur",
]

RAW_FARE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in SCRAPED_FARE_COLUMNS]
)

# The nine payload fields of a fare offer, as carried in a message value.
FARE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("departure_code", T.StringType(), True),
        T.StructField("arrival_code", T.StringType(), True),
        T.StructField("scrape_date", T.DateType(), True),
        T.StructField("departure_date_distance", T.IntegerType(), True),
        T.StructField("airline", T.StringType(), True),
        T.StructField("stops", T.IntegerType(), True),
        T.StructField("price", MONEY, True),
        T.StructField("departure", T.TimestampType(), True),
        T.StructField("arrival", T.TimestampType(), True),
    ]
)
FARE_PAYLOAD_COLUMNS = [f.name for f in FARE_PAYLOAD_SCHEMA.fields]

CLEAN_FARE_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType(), True)] + list(FARE_PAYLOAD_SCHEMA.fields)
)

# A message as a topic delivers it (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Messages of several partitions with the place of each in the order of reading.
FARE_LOG_SCHEMA = T.StructType([T.StructField("received", T.LongType(), True), *MESSAGE_SCHEMA.fields])

AIRPORT_COORDS_RAW_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), True),
        T.StructField("lat", T.StringType(), True),
        T.StructField("long", T.StringType(), True),
    ]
)

# The German airport list derived from the scraped fares.
AIRPORT_NAMES_SCHEMA = T.StructType(
    [T.StructField("short", T.StringType(), True), T.StructField("long", T.StringType(), True)]
)
