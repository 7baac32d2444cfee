"""Operators that turn a document corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Each text is processed in full, so task
  memory scales with the longest text.
- A null or duplicate ``doc_id`` is passed through like any other. Rows with the same id and text are *duplicate rows*.
  Each gets its own result, and they count as duplicates of each other unless an operator documents otherwise.
- Extra columns never affect processing, regardless of their names. Operators that return documents pass them through
  unchanged, and reports omit them.
- Empty input produces an empty result with the usual schema.
"""
