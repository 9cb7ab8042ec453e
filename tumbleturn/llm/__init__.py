"""Prepare a text corpus for language model training: label, score, deduplicate, mix and encode.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- All other columns are ignored, regardless of name.
- Empty input produces an empty result with the usual schema.
"""
