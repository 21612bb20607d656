"""The batch jobs. Each takes a session and a data folder and returns its result as a DataFrame.

Jobs that store something also take ``output_dir``. Beside each module, ``<module>_sql.py`` states the same
results in DuckDB's SQL, as an independent check for the tests.
"""
