"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general interface over DataFrames, and
the query that applies it to a folder of tables. Nothing outside this package
imports it.
"""
