"""Operators that turn a raw corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, texts are never truncated, and empty input produces empty output.
- A word is a sequence of characters other than ASCII whitespace.
- Rows with the same id and text count as one document and get the same result. Documents are
  ordered by id, nulls last, with ties broken by a hash of the text.
- Extra columns are preserved, but are overwritten if they share a name with an output column.

The rest of the library does not depend on this package.
"""
