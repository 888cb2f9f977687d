"""Operators for preparing language-model training text: deduplication, classifiers, tokenizers, source mixing, nearest neighbours.

Every operator takes and returns DataFrames.  ``jobs`` applies them to the
tables of a folder.
"""
