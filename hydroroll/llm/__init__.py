"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns a DataFrame; `queries` binds
them to the tables of a data folder. Nothing outside this package imports it.
"""
