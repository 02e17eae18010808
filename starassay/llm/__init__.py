"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and archives.

Operators take a DataFrame with a ``text`` column; cross-document operators also need ``doc_id``.
Nothing else in the library depends on this package.
"""
