"""Operators that prepare text corpora for training language models.

Each module holds one operator, usable on any DataFrame with a text column,
and the query that applies it to a folder of landed tables.
"""
