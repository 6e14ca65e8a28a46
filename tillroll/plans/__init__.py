"""The analyses: functions from DataFrames to lazy DataFrames.

Each module keeps, next to every analysis, a reference SQL statement over
tables named ``purchases``, ``menu``, ``members`` (and the raw feeds) that
states the same result in plain SQL; the tests run that SQL on DuckDB and
compare it with the Spark result.
"""
