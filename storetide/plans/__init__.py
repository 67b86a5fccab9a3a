"""Named queries. Each takes a SparkSession and the directory containing the input tables.

Queries that persist data also take a ``warehouse``. If it is omitted, they create a new one in
the cluster's shared directory and do not clean it up.

Where a query can be expressed in SQL, ``sql/NAME.sql`` holds a DuckDB reference implementation
that the tests compare against.
"""
