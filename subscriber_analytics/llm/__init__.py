"""Operators that prepare text and vectors for training language models.

Row-wise operators are column expressions, so the caller keeps every other
column as it is; the others take a DataFrame with the names of the columns
they read and return a table keyed by the caller's ids. Nothing else in the
library depends on this package.
"""
