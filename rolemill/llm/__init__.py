"""Prepare text corpora for training language models.

Document operators read an integer `doc_id` and a string `text`. They share these rules:

- Null text is treated as an empty string, and text is never truncated. Task memory is bounded by
  one block of texts, or by the task's longest text if that is larger.
- Ids may be duplicated or null. Every row is a document, and null ids sort last.
- Other columns are ignored, whatever their names. Operators that filter or repeat documents return
  all input columns unchanged.
- Empty input produces an empty result with the usual schema.
"""
