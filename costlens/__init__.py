"""Compute cost and job-reliability analytics on Apache Spark.

The package turns a cloud data platform's billing and telemetry tables, plus
saved responses of its listing APIs, into priced usage, per-job and
per-creator cost apportionment, and reliability and utilisation reports.
Every operator is a function from DataFrames to a DataFrame; only the
``sources`` and ``streaming`` modules write.
"""

__version__ = "0.1.0"
