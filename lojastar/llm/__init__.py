"""Corpus operators for preparing language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them
to a folder of tables. Documents are rows with ``doc_id`` and ``text``.
"""
