"""Operators that prepare a text corpus for training language models.

A documents DataFrame has ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Per-document results have one row per input row, so duplicate input rows produce duplicate output rows.
- Per-document results omit the other input columns. Filters preserve all input columns, regardless of name.
- Empty input produces an empty result with the usual schema.
"""
