"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and, at its end, the query
that applies it to the tables of a dataset folder.
"""
