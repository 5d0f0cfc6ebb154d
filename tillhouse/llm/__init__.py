"""Text preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless its docstring
says otherwise, each operator handles edge cases as follows:

- Null text is treated as an empty string. Texts are always read in full, so each must fit in a task's memory.
- Every row counts as a document, including duplicate rows and rows with a null ``doc_id``. Non-null ids take
  precedence over null ids.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. An added column replaces any existing column of the same name (case-insensitive).
"""
