"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, a document is a row with an integer ``doc_id`` and a ``text`` column.
Nothing else in shelfmill depends on this package.
"""
