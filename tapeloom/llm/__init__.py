"""Operators that prepare a text corpus for training a language model.

A *documents* DataFrame has the nullable columns ``doc_id`` (long) and ``text``. Duplicate IDs and
duplicate rows are allowed, and other columns are passed through. A column added by an operator
overwrites any input column of the same name. An empty input produces an empty result.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss. The
rest of the library does not depend on this package.
"""
