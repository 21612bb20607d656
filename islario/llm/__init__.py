"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore any other columns, regardless of name. No
other part of the library depends on this package.
"""
