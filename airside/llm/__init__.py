"""Prepare a text corpus for training language models.

The operators take a DataFrame with a ``text`` column, plus a ``doc_id`` for cross-document
operations. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, so duplicates are kept and empty input gives empty output;
- other columns pass through, unless a result column with the same name replaces them.

Nothing else in the library depends on this package.
"""
