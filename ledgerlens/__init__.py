"""ledgerlens: payment and customer-retention analytics on Spark.

The package turns raw payment-processor exports (payments, checkout sessions,
payment links and later payment refreshes) into cleaned tables, a
transaction-level dataset, client-level retention summaries, statistics and
missed-payment classifiers.  Everything is expressed with the DataFrame API so
that Catalyst plans it and the work is spread over the cluster.

Layout:

* ``functions`` -- ``Column -> Column`` expressions (text extraction, dates).
* ``sources``   -- reading exports and writing result tables.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- jobs that read exports from a folder and compose operators.
* ``streaming`` -- the same rollups maintained with Structured Streaming.
* ``jobs``      -- every job by name (also ``python -m ledgerlens JOB DATA_DIR``).
"""

__version__ = "0.1.0"
