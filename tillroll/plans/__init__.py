"""Named queries: ``f(spark, data_dir)`` functions that run the library on a directory of source tables.

Queries that can be expressed in SQL come with a reference DuckDB statement. It defines the expected
result without regard to performance, and the tests compare the query against it.
"""
