"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator: it takes a DataFrame of documents (or pages)
and returns a DataFrame, so operators chain freely.  ``jobs`` applies them to
the tables of a folder.
"""
