"""sitelens: building location and market features on Apache Spark.

The library turns tables of apartment buildings, vendor records, lease
guarantee deals, points of interest and ZIP / metro statistics into
per-building feature tables and one wide model-development sample.

Layout:

* ``sources``   typed table reads and the unified point-of-interest table
* ``functions`` column expressions (distance, number parsing, rounding, codes)
* ``operators`` reusable DataFrame -> DataFrame operators (latest record,
  skew-safe joins, grid distance join, nearest search, exact medians)
* ``plans``     the jobs, each a function of ``(spark, root)``
* ``streaming`` incremental versions of two jobs on Structured Streaming
"""

__version__ = "0.1.0"
