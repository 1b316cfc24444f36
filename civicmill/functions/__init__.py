"""Scalar expression helpers composed entirely of Spark's built-in functions.

Each takes and returns SQL expression strings, so the same definition works in DataFrames
(``selectExpr``, ``F.expr``) and in the catalog views that analysts query.
"""
