"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

:class:`meterwash.plans.tables.Tables` describes the directory layout. The ``sql`` directory contains
equivalent queries in DuckDB SQL, and the tests compare the results of the two implementations.
"""
