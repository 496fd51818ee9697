"""Operators for preparing text corpora: scoring, filtering, de-duplication and
tokenisation of documents.

Each module holds one operator with a general interface and one report function
of (spark, root) that applies it to the tables of a folder.
"""
