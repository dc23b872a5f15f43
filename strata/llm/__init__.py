"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and search.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text`` column.
Nothing else in the library depends on this package.
"""
