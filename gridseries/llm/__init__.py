"""Operators that prepare a text corpus and its embeddings for language model training.

Document DataFrames have ``doc_id`` and ``text`` columns; vector DataFrames have ``vec_id`` and ``embedding`` columns.
Operators that annotate rows overwrite input columns named like their output columns and preserve all others.
Nothing else in the library depends on this package.
"""
