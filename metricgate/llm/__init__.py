"""Operators that prepare text collections for training language models.

Each module holds one operator on a table of documents; nothing else in the
library imports this package. Tables of documents have the columns ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; an operator reads the columns it
names and ignores any others.
"""
