"""Corpus preparation for language-model training: filtering, deduplication, mixing, sharding, search and tokenization.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Operators that add columns overwrite existing columns
of the same name and pass all others through. Nothing else in the library depends on this package.
"""
