"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<table>.parquet``), runs one job over the whole tables and returns
its result as a DataFrame.  Outputs that a job must store go under the
session's shared storage root (``spark.checkpoint.dir``)."""
