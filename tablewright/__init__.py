"""tablewright: batch cleaning, profiling, loading and analysis of tables on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so the same code runs on a laptop or a cluster.
Jobs that publish data (cleaning, warehouse loads, streams) take their
target paths as arguments and report what they did as small DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
