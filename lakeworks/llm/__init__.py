"""Operators that turn a web crawl into training data: archiving, filtering, deduplication and mixing.

A *document* is a row with an integer ``doc_id`` and a ``text``. Neither has to be unique or non-null. Operators
that add columns overwrite existing columns of the same name and preserve all others.
"""
