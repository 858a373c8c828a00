"""Text preprocessing for LLM training: filtering, deduplication, tokenization and search.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Throughout this package,
null text is treated as empty and each text is processed in full. Operators that report on documents
ignore all other columns; operators that filter or rewrite documents pass them through, regardless
of name. Token IDs are encoded as ``binary``: little-endian unsigned 32-bit integers.

Nothing else in the library imports this package.
"""
