"""Text corpus preprocessing for language model training.

The inputs for web pages, embeddings and chat turns are documented in ``warc``, ``sharded_lloyd``
and ``conversations``. All other operators take a DataFrame of *documents*: ``doc_id bigint``,
``text string`` and any other columns. Unless documented otherwise, each follows these rules:

- Texts are never truncated, and a null text is treated as an empty string.
- There is one output row per input row, so duplicate rows are preserved and empty input gives
  empty output.
- A document is a distinct (``doc_id``, ``text``) pair. Ids may be null or non-unique, and
  duplicate rows count as one document.
- Other columns pass through unchanged, including nulls. An input column with the same name as an
  output column is overwritten.
"""
