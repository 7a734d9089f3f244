"""Operators that turn raw text tables into training data.

Each module holds one operator with a general interface over DataFrames, and
a thin ``*_query`` function of (spark, folder) that runs it over a stored
table. Nothing outside this subpackage imports it.
"""
