"""Built-in queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; most also accept an ``output_dir``.
Where a query can be expressed in plain SQL, the equivalent statement is defined next to it as ``<NAME>_SQL``, in
DuckDB's dialect over views named after the tables. It is the query's specification: the tests compare the two.
"""
