"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job writes its output to a new directory under ``spark.checkpoint.dir``. Where
a result is expressible in SQL, the query is tested against DuckDB reference SQL in ``<module>_sql``.
"""
