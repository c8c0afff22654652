"""keelson: Spark-native analytics and data-loading jobs.

The package is organised in layers, each depending only on the ones above:

* ``functions``  column expressions (CSV splitting, text dates, money rounding).
* ``sources``    readers and writers: Parquet tables, landing-zone CSV lines,
                 broker message dumps, JSON lines, JDBC.
* ``operators``  reusable DataFrame operators: ranking and top-k, shares,
                 data-quality rules, keyed merges, high-water marks,
                 order/payment reconciliation.
* ``plans``      the analytic reports (card spend, medals, music store,
                 patients, movies, products, tracking, messages), each a
                 function of DataFrames plus a ``run_*(spark, data_dir)``
                 entry point that reads the tables and builds the plan.
* ``streaming``  Structured Streaming jobs that keep keyed tables current
                 and the batch jobs that load landing drops.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
