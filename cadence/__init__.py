"""Revenue analytics for equipment sold through distributors and billed as subscriptions.

The package turns raw feeds (distributor snapshots, sell-out orders, subscription
contracts, invoices, billing events, machine telemetry and a country lookup) into a
bronze/silver/gold/mart warehouse and recurring-revenue measures, all as Spark
DataFrame plans.

Layout:

* ``cadence.functions``  column expressions (trimming, surrogate keys, UTC dates, JSON fields)
* ``cadence.operators``  generic DataFrame -> DataFrame operators (flatten, keep_first, ...)
* ``cadence.sources``    feed schemas, readers, the country lookup and table writers
* ``cadence.plans``      the warehouse layers, revenue measures, quality checks, analytics
* ``cadence.streaming``  Structured Streaming ingestion and counts
* ``cadence.jobs``       one function per published query, taking ``(spark, root)``
"""

__version__ = "0.1.0"
