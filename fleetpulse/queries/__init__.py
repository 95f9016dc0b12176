"""Each job exposed as a function, `query(spark, data_dir)`, over a directory of Parquet tables or a store.

Jobs that write output use a new store in the shared scratch directory, and the query returns the stored result. Where a
result can be expressed in SQL, a reference DuckDB statement is defined next to the query and the tests compare the two.
"""
