"""kestrel: batch and streaming analytics jobs on Spark DataFrames.

The package is organised by layer:

* ``functions`` - column expressions (word splitting, IPv4 conversion, payload
  validation, JSON user parsing, SQL-callable helpers).
* ``sources`` - readers and writers for tables, text and JSON Lines folders and
  JDBC databases.
* ``operators`` - DataFrame-to-DataFrame building blocks (aggregation, ordering,
  joins, set operations, table layout).
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)`` that
  reads the input tables and returns the result DataFrame.
* ``streaming`` - Structured Streaming jobs and their exactly-once sinks.
"""

__version__ = "0.1.0"
