"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

* It reads only its documented columns, so extra columns are safe regardless of their names.
* Null text is treated as empty, invalid UTF-8 bytes become U+FFFD, and text is never truncated.
  Task memory scales with the longest document, not with the partition size.
* Per-document results have one output row per input row. Duplicate rows get identical results, rows that share an id
  are evaluated on their own text, and null ids are passed through.
* Empty input produces an empty result with the usual schema.
"""
