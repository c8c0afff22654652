"""Analytic reports, one module per domain.

Each report is a function of DataFrames; ``run_<report>(spark, data_dir)``
reads the tables it needs from ``data_dir`` and returns the report's plan.
"""
