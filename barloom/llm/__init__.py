"""Text corpus preprocessing for language-model training. Nothing else in barloom depends on this package.

Every operator takes a DataFrame with integer ``doc_id`` and ``text`` columns and handles edge cases the same way:

* Each input row is one document and produces one output row. Empty input produces empty output.
* Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
* Documents are ordered by ``doc_id`` (nulls last), with ties broken by text.
  Identical rows are therefore ordinary duplicates, and one of them is treated as the first occurrence.
* Other columns may have any name. They are never read, and filters pass them through unchanged.
"""
