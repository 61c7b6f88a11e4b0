"""Operators that turn web pages and raw documents into training data for language models.

A document table has an integer ``doc_id`` and a string ``text``; null text is treated as empty. Words
are delimited by ASCII whitespace. Operators that add columns overwrite any input column with the
same name and preserve all others.
"""
