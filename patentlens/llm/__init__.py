"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame
that keeps texts, spans or files as its real output.  ``queries`` applies them
to a folder of Parquet tables.  Nothing else in the library imports this
subpackage.
"""
