"""Preparation of text corpora for language-model training.

One module per operation.  Each takes and returns DataFrames; ``jobs`` applies
them to the stored tables.
"""
