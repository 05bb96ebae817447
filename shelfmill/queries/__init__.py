"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each query reads its inputs by name and calls an operator or job with fixed parameters. Queries
that write data use a new directory under ``spark.checkpoint.dir`` and never modify the data
directory.

A module ``name`` may have a companion ``name_sql`` module with equivalent DuckDB SQL, written
independently of the Spark code. The tests compare the results of the two implementations.
"""
