"""Text corpus preparation for language-model training: filtering, deduplication, redaction, mixing and encoding.

The operators take a DataFrame of documents with ``doc_id`` and ``text``, and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Null or duplicate ``doc_id`` values get no special handling. Each input row produces one output row,
  unless an operator documents otherwise, and empty input produces empty output.
- Other columns are never read, regardless of name. Operators that filter documents pass them through unchanged.
"""
