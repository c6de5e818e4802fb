"""Prepare text corpora for language model training. See ``README.md`` in this folder.

All operators handle edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 becomes U+FFFD. Text is never truncated.
* An empty input produces an empty result with the usual schema.
* An operator either reads only its documented columns, or appends its results to the input,
  overwriting columns of the same name. Other columns never affect the result.
"""
