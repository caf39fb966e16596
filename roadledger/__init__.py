"""Road-fatality star schema on Spark.

Turns yearly incident deliveries (CSV bodies in mixed charsets and header
variants) into a typed, nested, deduplicated fact table, merges new years
into it atomically, generates calendar and clock dimensions, checks data
quality and reports trends -- all as DataFrame plans that Spark distributes.

Subpackages:

* ``functions``  -- Column -> Column rules (missing tokens, lenient numbers,
  Buddhist-Era dates, person keys, clock keys, charset decoding, CSV text).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning,
  dimensions, reports, quality checks, merge, approximate summaries).
* ``sources``    -- readers and writers (input tables, delivery bodies, raw and
  curated zones, staging, the published fact store, load log).
* ``plans``      -- end-to-end loads composed from the above.
* ``streaming``  -- Structured Streaming versions of the loads and monitors.
* ``jobs``       -- one ``(spark, data_dir) -> DataFrame`` entry point per
  named job, reading the input tables from ``data_dir``.
"""

__version__ = "0.1.0"
