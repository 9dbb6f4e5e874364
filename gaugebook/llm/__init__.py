"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- A null text is treated as empty, and a null `doc_id` is passed through like any other value.
- Texts are processed whole. A single text must fit in task memory, but no group of texts has to.
- Each input row produces one result, so duplicate rows produce duplicate results, and an empty
  input produces an empty result with the usual schema.
- Other columns are ignored, regardless of their names. Filters return them unchanged.
"""
