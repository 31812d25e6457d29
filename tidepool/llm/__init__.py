"""Operators for preparing text corpora to train language models on.

Each module holds one operator: a general function over DataFrames and a ``*_from_tables``
query that applies it to a whole table. Nothing else in the library depends on this package.
"""
