"""Scalar expressions.

The helpers take and return Spark SQL expression strings, so they compose inside ``selectExpr``,
``where`` and ``F.expr``. All of them run in the JVM, and none depends on the session's time zone
or ANSI mode.
"""
