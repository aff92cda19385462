"""Operators that prepare training text and vectors: language, duplicates, personal data, tokens, packing, search.

Rules that hold for every operator here, unless its own docstring says otherwise:

* Only the id and text (or vector) columns named in the call are read; further columns, whatever
  their names, are ignored.
* A null text counts as an empty text.
* Rows that repeat both id and text count as the same document and get the same result.
* An empty table gives an empty result with the same columns.
"""
