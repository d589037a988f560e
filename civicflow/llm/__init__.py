"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the tables of a data folder.  Nothing else in the library imports this
subpackage.
"""
