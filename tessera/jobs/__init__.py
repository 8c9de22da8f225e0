"""Runnable jobs: each takes ``(spark, data_dir)``, reads the warehouse's input
tables from ``data_dir`` and returns the job's result as a DataFrame.

Beside a job whose result SQL can state, a ``*_SQL`` constant holds that SQL
over the input tables by name; the tests run it in DuckDB and compare.
"""
