"""Job entry points. Each takes a SparkSession and a directory of Parquet tables and returns its result.

Jobs that can be expressed in DuckDB have an equivalent ``<JOB>_SQL`` query defined next to them. These
queries are simple, brute-force reference implementations that the tests compare job output against.
"""
