"""One ``(spark, data_dir) -> DataFrame`` entry point per named job.

``data_dir`` is the folder that holds the input tables as
``<name>.parquet``.  Jobs that write (zones, staging, the fact store, the
load log) write under a fresh run folder of the shared root (see
``roadledger.sources.workspace``) and return what they published.
"""
