"""aerolap: flight on-time analytics on Apache Spark.

Every analysis is a function from DataFrames to a lazy DataFrame; the caller owns
the SparkSession and decides when to run an action.  Importing the package starts
no JVM and reads no data.

Subpackages
-----------
sources    reading, ingesting, validating and rewriting the flight tables
operators  reusable filters, joins, aggregates and rankings
functions  column expressions (scores, indexes, labels)
plans      the analyses themselves, each a composition of the above
streaming  Structured Streaming versions of the incremental jobs
jobs       one entry point per analysis taking (spark, data_dir)
"""

__all__ = ["jobs"]
