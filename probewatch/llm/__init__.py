"""Prepare text corpora for language-model training: filter, deduplicate, format and pack.

Operators take and return DataFrames. Documents have a long ``doc_id`` and a string ``text``.
Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* other columns pass through unchanged, unless an output column of the same name overwrites them;
* empty input produces an empty result with the usual output schema.
"""
