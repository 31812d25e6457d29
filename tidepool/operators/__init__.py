"""Reusable operators over DataFrames, composed from built-in functions."""
