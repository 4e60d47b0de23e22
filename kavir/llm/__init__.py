"""Operators for preparing text corpora for language-model training.

Nothing else in the library imports this package. Each module holds one operator and the
job that applies it to a stored table.
"""
