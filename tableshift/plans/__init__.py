"""Named jobs: each reads the exports under one folder and returns its result as a DataFrame.

Every job has the signature ``job(spark, root, **parameters)`` where ``root`` is the folder that
holds the exports (one Parquet table per name). Parameters have the defaults a migration run uses.
Where a job's result can be stated in SQL, the ``*_sql`` module beside it holds that statement
(DuckDB dialect, exports registered as views under their names) as an independent check.
"""
