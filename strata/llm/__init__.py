"""Text corpus preprocessing for language model training.

A documents table has an integer ``doc_id`` column and a string ``text`` column. All operators follow these rules:

- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports drop them, and functions that return documents pass them through unchanged.
- Null IDs, null texts and duplicate rows are allowed. Each operator documents how it handles them and breaks ties.

Nothing else in the library depends on this package.
"""
