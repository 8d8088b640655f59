"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over a documents table (``doc_id``, ``text``) or a table of
vectors or conversations; ``queries`` applies them with production parameters to stored tables.
"""
