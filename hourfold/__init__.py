"""hourfold: keyed hourly time series on Apache Spark.

The library turns landed weather API responses and submitted reading batches into a raw table with
one current row per city and hour, cleans it into staging, rolls it up by UTC day, derives lifetime
city statistics and extreme-day rankings, keeps a Type 2 history of the statistics for point-in-time
questions, and evaluates the declared data checks. Every operator is a DataFrame-to-DataFrame
function built from Spark's own relational operators.
"""

__version__ = "0.1.0"
