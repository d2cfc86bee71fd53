"""Predefined queries. Each takes a SparkSession and a directory of raw Parquet tables, and returns a DataFrame.

Queries that run a job or a stream write to their own directory under ``spark.checkpoint.dir``, which
lasts for the lifetime of the Spark application. To persist the output, call the job with your own ``Store``.
"""
