"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package, so it can be omitted from an installation.

Operators take DataFrames and read only the columns named in their docstrings, so extra columns
never cause name collisions. Operators that filter or rewrite documents preserve the input columns.
Ids may be null or duplicated, and empty input produces an empty result.
"""
