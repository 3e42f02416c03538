"""Pipeline jobs, grouped by domain.

Each module contains plain DataFrame transformations and the jobs that wrap them. A job takes a SparkSession
and the `source` directory of raw tables and returns its result. Jobs that write data also take an `output`
directory, which defaults to a new one in the shared scratch space. The accompanying `expected_sql` modules
define the DuckDB reference queries that the tests check job results against.
"""
