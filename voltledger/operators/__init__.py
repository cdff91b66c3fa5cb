"""Domain-agnostic DataFrame operators.

Each operator handles data skew, where one key accounts for a large share of the rows.
"""
