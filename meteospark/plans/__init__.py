"""Batch jobs.

Each job takes a SparkSession and a data directory, reads its input tables and returns its main result. Jobs
that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory holds independent DuckDB reference queries that the tests compare results against.
"""
