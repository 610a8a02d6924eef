"""tessera: reusable analytic patterns for large tables and streams on Spark.

The library is organised by layer:

* ``sources``   - readers and writers (typed text, JSON lines, partitioned and compacted output).
* ``functions`` - column expressions shared by many jobs (portable hashing, Mercator tiles,
  great-circle distance, tokenising).
* ``operators`` - generic ``DataFrame -> DataFrame`` patterns (grouping, joins, windows, ranking,
  sets, sampling, statistics, graphs, spatial joins).
* ``plans``     - the analytic jobs bound to concrete tables (baseball, web logs, page counts,
  encyclopedia articles, sighting reports, repository activity).
* ``streaming`` - Structured Streaming jobs over file streams.

Every job takes a ``SparkSession`` and the folder holding its parquet tables and returns a
lazy ``DataFrame``; nothing is collected to the Spark driver.
"""

__all__ = ["session"]
