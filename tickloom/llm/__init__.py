"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns; some operators also use ``lang`` and
``source``. Unless documented otherwise, every operator follows these rules:

- Null text is treated as an empty string, and input text is never truncated.
- Each input row produces one output row. Duplicate rows and rows with duplicate or null IDs are
  each evaluated on their own values.
- Other columns pass through, except that an output column replaces an input of the same name.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in tickloom imports this package.
"""
