"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame.  ``jobs`` applies
them to the ``documents`` table with production settings.
"""
