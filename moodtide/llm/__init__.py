"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies the operators to
the stored tables of a folder. Nothing else in the library imports this package.
"""
