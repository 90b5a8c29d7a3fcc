"""Preparation of text corpora for training language models.

Operators take documents with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library depends on this package.
"""
