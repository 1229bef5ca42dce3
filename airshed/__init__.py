"""airshed: county air-quality analytics on Spark DataFrames.

The package turns raw AQI exports into typed tables and answers calendar,
ranking, trend, quality and streaming questions about them.  Every operator
is a ``DataFrame -> DataFrame`` function built from Spark's own expressions,
so Catalyst plans, prunes and partitions the work.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
