"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with a ``text`` column, plus an integer ``doc_id`` where documents need to be
identified. Unless an operator documents otherwise:

- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- null text is treated as an empty string, and text is never truncated;
- other columns pass through unchanged, including nulls, but an output column overwrites one with the same name.
"""
