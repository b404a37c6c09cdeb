"""Real-time shop analytics on Spark.

App-launch logs, collector requests, a database change feed and a daily
warehouse sale table become daily and hourly active-device counts, revenue
figures next to the day before, and keyword search over sales with paging and
gender and age breakdowns. Every operator is a DataFrame function, so the same
code runs as a batch job and inside Structured Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
