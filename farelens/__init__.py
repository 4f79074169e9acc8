"""farelens: air-fare analytics on Spark.

The package turns raw itinerary observations, scraped fare offers and a live
feed of fare messages into typed tables and reports.  Every public function is
a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``) transformation built
from native Spark expressions, so Catalyst can prune, push down and plan the
whole job; nothing here creates a session or collects fact rows to the driver.

Sub-packages
------------
``sources``    readers and writers for tables, files and message topics
``functions``  column expressions: list splitting, durations, clocks, messages
``operators``  reusable relational building blocks (filters, joins, windows)
``plans``      end-to-end batch jobs: preparation and the itinerary reports
``streaming``  windowed and stateful jobs over the fare message stream
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
