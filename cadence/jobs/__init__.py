"""Runnable jobs: each takes a session and the folder holding the feed tables
(``<root>/<feed>.parquet``), with documented defaults for its other parameters.

* :mod:`cadence.jobs.warehouse`   reading, landing, cleaning, gold and mart models
* :mod:`cadence.jobs.revenue`     MRR / ARR measures and the revenue ledger reports
* :mod:`cadence.jobs.quality`     data-quality checks
* :mod:`cadence.jobs.operations`  telemetry and operational analytics
* :mod:`cadence.jobs.subscriptions`  subscriptions and distributors over time
* :mod:`cadence.jobs.pipeline`    full refresh, publishing and merging invoices
* :mod:`cadence.jobs.monthly`     loading new months into an existing warehouse
"""

from cadence.jobs import operations, pipeline, quality, revenue, subscriptions, warehouse

__all__ = ["operations", "pipeline", "quality", "revenue", "subscriptions", "warehouse"]
