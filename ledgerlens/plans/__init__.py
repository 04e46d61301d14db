"""Jobs: each reads the exports from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the exports as
``payments.parquet``, ``checkout_sessions.parquet``, ``payment_links.parquet``
and ``payment_refresh.parquet``.  Jobs whose result is a table of record also
write it (see :mod:`ledgerlens.sources.tables`) and return the written copy.

Modules that state a job's result in SQL keep that SQL next to the job as a
``*_SQL`` constant (DuckDB dialect, over views named after the exports); the
tests run it and compare.
"""
