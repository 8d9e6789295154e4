"""Operators for preparing text corpora and embeddings: counting, deduplication, mixing, search.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder.
"""
