"""tessera: keyed daily time-series cleaning, profiling, joining and forecasting on Spark.

Every operator takes and returns a Spark DataFrame, so it composes with
``DataFrame.transform``. Column roles (series keys, time column, target) are
arguments; nothing assumes physical row order.

Subpackages:

* ``sources``   - CSV and Parquet readers and writers, declared feed schemas.
* ``functions`` - column-level helpers: strict date parsing, calendar fields,
  hashed noise.
* ``operators`` - DataFrame operators: cleaning, joins, profiling, windows,
  splits, encodings, metrics, regressions and boosted trees.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - incremental versions of the ingest jobs on Structured Streaming.
"""

__all__ = ["session"]
