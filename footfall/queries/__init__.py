"""Analytical queries over a folder of input tables, each a function of `(spark, data_dir)`.

Where a query can be expressed in SQL, a constant next to it holds a straightforward reference
implementation in DuckDB's dialect. It defines the expected result, and the tests compare the query against it.
"""
