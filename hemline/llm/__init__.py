"""Operators that prepare text corpora for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as empty, and text of any length is processed without truncation;
* input rows are evaluated independently, so duplicate rows and null ids are preserved;
* other columns are never read, so their names cannot collide, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
