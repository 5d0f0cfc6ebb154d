"""Scalar Spark SQL expression builders.

Each function takes SQL expression strings, usually column names, and returns an expression string. The results can
be composed in ``where``, ``selectExpr`` and rule definitions. They use only Spark built-in functions, so there is no
per-row Python UDF overhead.
"""
