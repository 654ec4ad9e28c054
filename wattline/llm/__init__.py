"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and names of its columns, reads
whole texts, and returns a DataFrame. ``jobs`` applies each operator with
production parameters to a folder of tables.
"""
