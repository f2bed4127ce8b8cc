"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is always treated as empty.
Operators read only the columns they specify, so other columns can have any name. ``jobs`` runs each
operator on its input table. The rest of the library doesn't depend on this package.
"""
