"""Predefined queries over a directory of exported tables.

Each query is a function of ``(spark, data_dir)`` that reads the tables, runs a ``rollbook.plans`` job with its
default parameters and returns the result. Jobs write any output to a new directory under ``spark.checkpoint.dir``.
Queries expressible in SQL have a DuckDB reference implementation in ``sql/<query>.sql``, and tests compare the results.
"""
