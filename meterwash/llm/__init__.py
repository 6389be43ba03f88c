"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take documents with an integer
``doc_id`` and a ``text``, or pages with a ``page_id``, ``url`` and ``html``, and share these conventions:

- Empty input produces an empty result with the same output schema.
- Texts are never truncated. A task's memory usage scales only with its longest text.
- IDs may be null or duplicated. Each operator documents how it handles such rows.
- Extra columns never affect a result, regardless of their names. Operators that return the input
  rows pass them through, except that a result column replaces an input column of the same name.
"""
