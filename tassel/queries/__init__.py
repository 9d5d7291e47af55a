"""Named queries: each takes a SparkSession and a directory of tables, and returns one DataFrame.

Queries that wrap a job write to a new subdirectory of the cluster's shared directory. Where a
result can be expressed in SQL, ``sql/<name>.sql`` holds the DuckDB equivalent, and the tests
compare the two.
"""
