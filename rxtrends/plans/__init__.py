"""Batch jobs.

Each job takes a Spark session and an input directory and returns its result as a DataFrame. Jobs
that write files also take ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` that expresses the same
results in DuckDB SQL.
"""
