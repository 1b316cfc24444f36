"""Predefined jobs and reports over a folder of input tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables use a new
warehouse in the cluster's shared folder and never modify the inputs. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
