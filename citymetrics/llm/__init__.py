"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``corpus``
holds the queries that apply them to the stored tables.
"""
