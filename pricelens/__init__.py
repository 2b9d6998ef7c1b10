"""pricelens: retail price monitoring on Apache Spark.

The package loads raw price snapshots and exchange rates, cleans and
de-duplicates them, converts prices to USD, builds a star schema of
products, markets and daily prices, checks its quality, and answers the
dashboard and profiling questions of a price monitor.  Every operator is a
plain function over Spark DataFrames or Columns.

Layout:

* ``functions``  - Column -> Column helpers (keys, price parsing, labels).
* ``operators``  - DataFrame -> DataFrame transformations and aggregates.
* ``sources``    - readers and writers for CSV, JSON payloads and tables.
* ``plans``      - jobs that compose operators over a folder of tables.
* ``streaming``  - Structured Streaming upkeep of staging and market means.
"""

__version__ = "0.1.0"
