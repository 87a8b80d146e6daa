"""Operators that turn a table of documents into training data for language models.

Each module is one operator on DataFrames; ``jobs`` applies them to a folder of
tables. Nothing else in the package imports this subpackage.
"""
