"""Operators that prepare a text corpus for language-model training.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column and follows these rules:

- Null text is treated as an empty string. Text is never truncated.
- Every input row is returned, including duplicates, and other columns are passed through. An input
  column with the same name as an output column is overwritten. (Packing returns document chunks
  instead.)
- Rows with the same id are treated as one document and never count as duplicates of each other.
- A row with a null id is scanned and scored as usual, but is never compared with other rows.
- Empty input produces an empty result with the usual schema.
"""
