"""Analysis jobs over the project's tables, one module per subject.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the Parquet tables. Jobs whose result can be stated in plain
SQL carry that SQL as a module constant named after what it computes; the
test suite runs it in DuckDB over the same files and compares.
"""
