"""Preparing text for language-model training: sharding, tokenisation, dedup, filtering and redaction.

Every operator takes a DataFrame of documents with at least an integer
``doc_id`` and a string ``text``.  Other columns are never read, so any names
may stand beside them.  Each module also has the job that applies its operator
to the ``documents`` table.
"""
