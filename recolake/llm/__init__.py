"""Prepare a text corpus for training a language model: filter, deduplicate, search and encode.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- a document is identified by its id and text, and null is a valid id, so duplicate rows count as
  one document and each receives that document's result;
- empty input produces empty output.
"""
