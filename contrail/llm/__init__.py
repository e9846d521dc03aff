"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` runs them over a folder of
tables. Nothing else in the library imports this package.
"""
