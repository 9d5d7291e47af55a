"""Operators that prepare text for training language models.

Documents are DataFrames with the columns ``doc_id`` (bigint) and ``text``. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- "Earlier" means a smaller ``doc_id``, or a smaller offset within the same document.
- Rows with the same ``doc_id`` are one document ingested more than once. Each gets a result, and
  they do not count as duplicates of each other.
- A row with a null ``doc_id`` gets a result but is excluded from cross-document comparisons.
- Extra columns are ignored. If an operator passes them through, its output columns overwrite
  those with the same name.
- Empty input produces an empty result with the usual schema.

Nothing outside this subpackage imports it.
"""
