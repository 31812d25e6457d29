"""tidepool: batch and streaming analytics jobs written on the Spark DataFrame API.

Layers:

* ``sources``   -- readers and writers for tables, CSV, JSON, text, JDBC and topics.
* ``functions`` -- ``Column`` expressions (text matching, dates, JSON messages).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (filters, joins, top-k,
  cleaning, constraint checks, tokenising, message routing).
* ``plans``     -- the ready-made jobs: catalogue, sales, words, cohorts, post feed, flights.
* ``streaming`` -- Structured Streaming sources, sinks, windows and stream joins.

Importing the package has no side effects: no session is created, no logging handler
is installed and no file is opened.
"""

__version__ = "0.1.0"
